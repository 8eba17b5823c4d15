"""The daily run, snapshot publishing, upserts and late-batch absorption."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from civicflow.operators.mart import daily_mart
from civicflow.operators.staging import stage_complaints
from civicflow.operators.weather import stage_weather
from civicflow.plans import ingest, inputs
from civicflow.sinks.snapshots import committed_snapshots, publish_snapshot, read_current
from tests.compare import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_absorb_equals_full_rebuild_and_replay_is_harmless(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        wh = tempfile.mkdtemp(prefix="absorb-")
        first = _rows(ingest.absorb_late_data(spark, d, warehouse=wh))
        again = _rows(ingest.absorb_late_data(spark, d, warehouse=wh))
        assert_same_rows(again, first)
        cols = inputs.requests_raw(spark, d).columns
        req = ingest.request_store(spark, wh, inputs.requests_raw(spark, d)).read().select(*cols)
        obs = ingest.observation_store(spark, wh, inputs.observations_raw(spark, d)).read()
        rebuild = daily_mart(stage_complaints(req), stage_weather(obs, inputs.stations(spark, d)))
        assert_same_rows(first, _rows(rebuild))


def test_upsert_current_requests(spark, small_dir):
    got = {r.unique_key: r for r in ingest.upsert_current_requests(spark, small_dir).collect()}
    history = {r.unique_key: r for r in inputs.requests_raw(spark, small_dir).filter("unique_key is not null")
               .select("unique_key").distinct().collect()}
    assert set(history) <= set(got)
    assert {r.source for r in got.values()} == {"history", "batch"}


def test_snapshots_switch_atomically(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    publish_snapshot(spark.range(3).toDF("x"), root, "t")
    publish_snapshot(spark.range(5).toDF("x"), root, "t")
    assert read_current(spark, root, "t").count() == 5
    # A write that fails part-way leaves an uncommitted folder that readers ignore.
    broken = os.path.join(root, "t", "v999999999999-broken")
    os.makedirs(broken)
    pq.write_table(pa.table({"x": [1]}), os.path.join(broken, "part-0.parquet"))
    assert read_current(spark, root, "t").count() == 5
    assert len(committed_snapshots(spark, root, "t")) == 2


def test_daily_run_logs_once_and_keeps_mart_on_failure(spark, small_dir):
    wh = tempfile.mkdtemp(prefix="daily-")
    first = ingest.daily_batch_run(spark, small_dir, warehouse=wh).first()
    again = ingest.daily_batch_run(spark, small_dir, warehouse=wh).first()
    assert again.run_id == first.run_id + 1
    assert again.rows_311 == 0 and again.rows_weather == 0
    published = committed_snapshots(spark, wh, ingest.MART_TABLE)

    # Made-up broken input: a copy of the tables whose newest request page is not an array.
    broken_dir = tempfile.mkdtemp(prefix="broken-")
    for name in os.listdir(small_dir):
        shutil.copyfile(os.path.join(small_dir, name), os.path.join(broken_dir, name))
    pages = pq.read_table(os.path.join(small_dir, "request_pages.parquet")).to_pylist()
    pages.append({"file_name": "landing/requests/run_date=2099-01-01/page-x.json",
                  "landed_at": max(p["landed_at"] for p in pages) + dt.timedelta(hours=1),
                  "body": "<html>502</html>"})
    pq.write_table(pa.Table.from_pylist(pages), os.path.join(broken_dir, "request_pages.parquet"))
    with pytest.raises(Exception):
        ingest.daily_batch_run(spark, broken_dir, warehouse=wh)
    log = ingest.RawTable(spark, os.path.join(wh, "run_log"), ingest.RUN_LOG,
                          inputs.run_log(spark, small_dir), time_column="ran_at").read()
    assert log.filter(f"run_id > {again.run_id}").count() == 0
    assert committed_snapshots(spark, wh, ingest.MART_TABLE) == published


def test_incremental_daily_run_equals_rebuild(spark, small_dir):
    wh = tempfile.mkdtemp(prefix="daily-inc-")
    early_dir = tempfile.mkdtemp(prefix="early-")
    for name in os.listdir(small_dir):
        shutil.copyfile(os.path.join(small_dir, name), os.path.join(early_dir, name))
    for table in ("request_pages", "station_pages"):
        pages = pq.read_table(os.path.join(small_dir, f"{table}.parquet")).sort_by("landed_at")
        pq.write_table(pages.slice(0, pages.num_rows // 2), os.path.join(early_dir, f"{table}.parquet"))
    ingest.daily_batch_run(spark, early_dir, warehouse=wh, request_days_back=None, observation_days_back=None)
    second = ingest.daily_batch_run(spark, small_dir, warehouse=wh, request_days_back=None,
                                    observation_days_back=None).first()
    assert second.rows_311 > 0
    cols = inputs.requests_raw(spark, small_dir).columns
    req = ingest.request_store(spark, wh, inputs.requests_raw(spark, small_dir)).read().select(*cols)
    obs = ingest.observation_store(spark, wh, inputs.observations_raw(spark, small_dir)).read()
    rebuild = daily_mart(stage_complaints(req), stage_weather(obs, inputs.stations(spark, small_dir)))
    assert_same_rows(_rows(read_current(spark, wh, ingest.MART_TABLE)), _rows(rebuild))


def _half_of_the_pages(tiny_dir):
    """The tables with only the request and station pages that landed first."""
    early_dir = tempfile.mkdtemp(prefix="half-")
    for name in os.listdir(tiny_dir):
        shutil.copyfile(os.path.join(tiny_dir, name), os.path.join(early_dir, name))
    for table in ("request_pages", "station_pages"):
        pages = pq.read_table(os.path.join(tiny_dir, f"{table}.parquet")).sort_by("landed_at")
        pq.write_table(pages.slice(0, pages.num_rows // 2), os.path.join(early_dir, f"{table}.parquet"))
    return early_dir


def test_second_late_batch_and_its_replay_equal_a_rebuild(spark, tiny_dir):
    wh = tempfile.mkdtemp(prefix="absorb-twice-")
    for d in (_half_of_the_pages(tiny_dir), tiny_dir, tiny_dir):
        mart = _rows(ingest.absorb_late_data(spark, d, warehouse=wh))
        req = ingest.request_store(spark, wh, inputs.requests_raw(spark, d)).read()
        obs = ingest.observation_store(spark, wh, inputs.observations_raw(spark, d)).read()
        assert_same_rows(mart, _rows(daily_mart(stage_complaints(req), stage_weather(obs, inputs.stations(spark, d)))))


def test_batch_repeated_on_a_later_date_replaces_the_first_attempt(spark, tiny_dir):
    wh = tempfile.mkdtemp(prefix="later-date-")
    store = ingest.request_store(spark, wh, inputs.requests_raw(spark, tiny_dir))
    evening = dt.datetime(2025, 1, 4, 23, 59, 50, tzinfo=dt.timezone.utc)
    early = inputs.request_pages(spark, _half_of_the_pages(tiny_dir))
    ingest.append_request_batch(spark, store, early, evening, 7)
    pages = inputs.request_pages(spark, tiny_dir)
    again = ingest.append_request_batch(spark, store, pages, evening + dt.timedelta(seconds=20), 7)
    assert store.batches().count() == again.count() == again.select("ingest_id").distinct().count()
    assert again.select("ingested_at").distinct().count() == 1
