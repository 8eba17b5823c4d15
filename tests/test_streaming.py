"""Streaming jobs across stops and restarts, compared with the batch result over all input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from civicflow.config import REQUEST_FIELDS
from civicflow.operators import current
from civicflow.plans import streams
from civicflow.operators.staging import stage_complaints
from civicflow.schemas import REQUEST_PAGES, REQUESTS_LOADED, REQUESTS_RAW
from civicflow.sinks.epochs import epochs_with
from civicflow.sources import pages as page_ops
from civicflow.streaming import ingest as streaming
from tests.compare import assert_same_rows, run_sql


def _split(table: pa.Table, sort_column: str, parts: int) -> list[pa.Table]:
    table = table.sort_by(sort_column)
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def test_request_page_stream_resumes_and_takes_each_file_once(spark, small_dir):
    table = pq.read_table(os.path.join(small_dir, "request_pages.parquet"))
    first, second = _split(table, "landed_at", 2)
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="stream-")
    store = os.path.join(root, "requests_raw")
    checkpoint = os.path.join(root, "checkpoint")
    history = spark.read.parquet(os.path.join(small_dir, "requests_raw.parquet"))

    def run():
        streaming.start_request_ingest(streaming.page_table_stream(spark, landing, "request_pages"),
                                       store, checkpoint, history).awaitTermination()

    pq.write_table(first, os.path.join(landing, "request_pages-1.parquet"))
    run()
    pq.write_table(second, os.path.join(landing, "request_pages-2.parquet"))
    # The first page lands again after the restart; it must not be loaded twice.
    pq.write_table(first.slice(0, 1), os.path.join(landing, "request_pages-3.parquet"))
    run()
    run()
    got = spark.read.parquet(store).select(*REQUESTS_LOADED.fieldNames()).collect()
    ids = [r.ingest_id for r in got]
    assert len(ids) == len(set(ids))
    pages = spark.read.parquet(os.path.join(small_dir, "request_pages.parquet"))
    expected = page_ops.parse_request_pages(page_ops.latest_landed(pages))
    expected = page_ops.sanitize_request_fields(expected).select(*REQUEST_FIELDS).collect()
    assert_same_rows([tuple(r[f] for f in REQUEST_FIELDS) for r in got], [tuple(r) for r in expected])


def test_daily_borough_counts_stream_equals_staging(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        raw = pq.read_table(os.path.join(d, "requests_raw.parquet"))
        parts = _split(raw, "ingested_at", 3)
        landing = tempfile.mkdtemp(prefix="raw-landing-")
        root = tempfile.mkdtemp(prefix="counts-")
        state = os.path.join(root, "state")
        checkpoint = os.path.join(root, "checkpoint")
        for i, part in enumerate(parts):
            # Rows of one load time may arrive in any order.
            shuffled = part.take(pa.array(list(range(part.num_rows))[::-1]))
            pq.write_table(shuffled, os.path.join(landing, f"requests_raw-{i}.parquet"))
            streaming.start_daily_borough_counts(
                streaming.raw_request_stream(spark, landing, max_files_per_trigger=1),
                state, checkpoint).awaitTermination()
        got = streaming.daily_borough_counts_table(spark, state)
        _, expected = run_sql(d, streams.STREAM_DAILY_BOROUGH_COUNTS_SQL)
        assert_same_rows([tuple(r) for r in got.collect()], expected)


@pytest.mark.parametrize("compact_every", [8, 1])
def test_current_requests_stream_equals_batch_merge(spark, small_dir, compact_every):
    table = pq.read_table(os.path.join(small_dir, "request_pages.parquet"))
    first, second, third = _split(table, "landed_at", 3)
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="current-")
    history = spark.read.parquet(os.path.join(small_dir, "requests_raw.parquet"))
    # The earliest page lands again last; it must not roll its keys back.
    replay = first.filter(pc.equal(pc.field("landed_at"), pc.min(first["landed_at"])))
    for i, part in enumerate((first, second, third, replay)):
        pq.write_table(part, os.path.join(landing, f"request_pages-{i}.parquet"))
        streaming.start_current_requests(streaming.page_table_stream(spark, landing, "request_pages"),
                                         os.path.join(root, "state"), os.path.join(root, "checkpoint"),
                                         history, compact_every=compact_every).awaitTermination()
    got = streaming.current_requests_table(spark, os.path.join(root, "state"))
    bases = epochs_with(spark, os.path.join(root, "state"), "base")
    assert len(bases) == (4 if compact_every == 1 else 1)
    pages = spark.read.parquet(os.path.join(small_dir, "request_pages.parquet"))
    records = page_ops.sanitize_request_fields(page_ops.parse_request_pages(page_ops.latest_landed(pages)))
    expected = current.merge_versions(current.history_versions(history), current.page_versions(records))
    assert_same_rows([tuple(r) for r in got.collect()],
                     [tuple(r) for r in expected.select(*current.CURRENT_COLUMNS).collect()])


def _delivery(ingest_id, minute, key, created, borough, ctype="Noise"):
    return (ingest_id, dt.datetime(2025, 1, 1, 0, minute), key, created, None, ctype, None, borough,
            None, None, None, None, None)


def test_daily_borough_counts_follow_corrections_across_epochs(spark):
    # Made-up deliveries: moves, stale replays, a key that leaves staging, load-time ties.
    epochs = [
        [_delivery(1, 1, "a", "2024-09-01T08:00:00.000", "MANHATTAN"),
         _delivery(2, 1, "b", "2024-09-01T09:00:00.000", "BK"),
         _delivery(3, 1, "c", "2024-09-03T10:00:00.000", "QUEENS"),
         _delivery(4, 1, "d", "2024-07-01T10:00:00.000", "BRONX"),
         _delivery(5, 1, "e", "2024-09-04T10:00:00.000", "BRONX"),
         _delivery(6, 1, "e", "2024-09-05T10:00:00.000", "QUEENS"),
         _delivery(7, 1, None, "2024-09-01T10:00:00.000", "BRONX"),
         _delivery(8, 1, "f", "2024-09-06T10:00:00.000", "SI")],
        [_delivery(9, 2, "a", "2024-09-02T08:00:00.000", "BROOKLYN"),
         _delivery(10, 0, "b", "2024-09-09T09:00:00.000", "QUEENS"),
         _delivery(11, 2, "c", "not a date", "QUEENS"),
         _delivery(12, 2, "d", "2024-09-01T10:00:00.000", "BRONX"),
         _delivery(13, 2, "f", "2024-09-06T11:00:00.000", "si", ctype="Other")],
        [_delivery(1, 1, "a", "2024-09-01T08:00:00.000", "MANHATTAN"),
         _delivery(14, 3, "g", "2024-09-02T08:00:00.000", None)],
    ]
    landing = tempfile.mkdtemp(prefix="raw-landing-")
    root = tempfile.mkdtemp(prefix="counts-")
    for i, rows in enumerate(epochs):
        columns = list(zip(*rows))
        table = pa.table({"ingest_id": pa.array(columns[0], pa.int64()),
                          "ingested_at": pa.array(columns[1], pa.timestamp("us", tz="UTC")),
                          **{name: pa.array(columns[j + 2], pa.string()) for j, name in enumerate(REQUEST_FIELDS)}})
        pq.write_table(table, os.path.join(landing, f"requests_raw-{i}.parquet"))
        streaming.start_daily_borough_counts(streaming.raw_request_stream(spark, landing),
                                             os.path.join(root, "state"),
                                             os.path.join(root, "checkpoint")).awaitTermination()
    got = streaming.daily_borough_counts_table(spark, os.path.join(root, "state"))
    everything = spark.createDataFrame([r for rows in epochs for r in rows], REQUESTS_RAW)
    expected = stage_complaints(everything).groupBy("complaint_date", "borough").count()
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert sorted((str(r.complaint_date), r.borough, r.complaints) for r in got.collect()) == [
        ("2024-09-01", "Bronx", 1), ("2024-09-01", "Brooklyn", 1), ("2024-09-02", "Brooklyn", 1),
        ("2024-09-02", "Unknown", 1), ("2024-09-05", "Queens", 1), ("2024-09-06", "Staten Island", 1)]


def test_daily_borough_counts_of_a_hot_key_over_many_epochs(spark):
    """One key has most deliveries, moves with each epoch and is compacted; no step runs in Python."""
    landing, root = tempfile.mkdtemp(prefix="raw-landing-"), tempfile.mkdtemp(prefix="counts-")
    boroughs, state = ["BRONX", "QUEENS", "SI"], os.path.join(root, "state")
    for epoch in range(5):
        rows = [_delivery(1000 * epoch + n, epoch, "hot" if n % 5 else f"k{epoch}-{n}", "2024-09-01T08:00:00.000", boroughs[(epoch + n) % 3])
                for n in range(300)]
        columns = list(zip(*rows))
        pq.write_table(pa.table({"ingest_id": pa.array(columns[0], pa.int64()), "ingested_at": pa.array(columns[1], pa.timestamp("us", tz="UTC")),
                                 **{name: pa.array(columns[j + 2], pa.string()) for j, name in enumerate(REQUEST_FIELDS)}}),
                       os.path.join(landing, f"requests_raw-{epoch}.parquet"))
        streaming.start_daily_borough_counts(streaming.raw_request_stream(spark, landing), state, os.path.join(root, "checkpoint"),
                                             compact_every=2).awaitTermination()
        expected = stage_complaints(spark.read.parquet(landing)).groupBy("complaint_date", "borough").count()
        assert_same_rows([tuple(r) for r in streaming.daily_borough_counts_table(spark, state).collect()], [tuple(r) for r in expected.collect()])
    assert len(epochs_with(spark, state, "base")) == 2
    plan = streaming.newest_versions(spark.read.parquet(landing))._jdf.queryExecution().toString()
    assert "Python" not in plan and "partial_max_by" in plan


def test_tables_stored_as_folders_are_streamed(spark, tmp_path):
    when = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    pages = [("a.json", when, '[{"unique_key": "1"}]'), ("b.json", when, '[{"unique_key": "2"}]')]
    spark.createDataFrame(pages, REQUEST_PAGES).repartition(2).write.parquet(str(tmp_path / "request_pages.parquet"))
    raw = spark.createDataFrame([], REQUESTS_RAW)
    raw.write.parquet(str(tmp_path / "requests_raw.parquet"))
    assert sorted(row.unique_key for row in streams.stream_current_requests(spark, str(tmp_path)).collect()) == ["1", "2"]
    assert sorted(row.unique_key for row in streams.stream_request_pages(spark, str(tmp_path)).collect()) == ["1", "2"]
