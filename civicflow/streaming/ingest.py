"""Streaming ingestion of landed pages and incrementally maintained tables.

Sources are landed pages as rows (``file_name``, ``landed_at``, ``body``),
either from Parquet page tables dropped into a folder or from raw JSON files
in a landing folder (see ``civicflow.sources.landing``).  Each micro-batch is handled in ``foreachBatch`` by the
same operators as the batch jobs.  Every write of a micro-batch is keyed by
its epoch id and replaces an earlier attempt of that epoch, and the streaming
checkpoint records which input was consumed, so a restart resumes without
losing or doubling rows.  Files already taken by an earlier epoch are skipped
even if they land again.  The current-request table and the key
versions behind the complaint counts are compacted bases plus per-epoch change
logs, so no micro-batch rewrites the whole state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from civicflow.config import DEFAULT, Preset
from civicflow.operators import current
from civicflow.operators.dedup import latest_per_key, rows_for_keys
from civicflow.schemas import OBSERVATIONS_RAW, REQUEST_PAGES, REQUESTS_LOADED, REQUESTS_RAW, STATION_PAGES
from civicflow.session import join_path, session_timezone
from civicflow.sinks.epochs import commit, epochs_with, read_log, read_state, write_state
from civicflow.sinks.raw import FILES_SCHEMA, RawTable
from civicflow.sources import pages as page_ops

CURRENT_STATE_SCHEMA_DDL = (
    "unique_key string, created_date string, closed_date string, complaint_type string, "
    "descriptor string, borough string, incident_zip string, latitude string, longitude string, "
    "agency string, status string, source string, "
    "_order struct<tier:int,time:timestamp,file:string,pos:bigint>")
COUNTS_DDL = "complaint_date date, borough string, complaints bigint"


def _ddl(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def _table_stream(spark: SparkSession, folder: str, table: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(join_path(folder, f"{table}*.parquet"))


def page_table_stream(spark: SparkSession, folder: str, table: str, station: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages stored as Parquet page tables named ``<table>*.parquet`` in ``folder``, each a file or a folder of files."""
    return _table_stream(spark, folder, table, STATION_PAGES if station else REQUEST_PAGES, max_files_per_trigger)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def start_request_ingest(pages: DataFrame, store_path: str, checkpoint: str,
                         history: DataFrame | None = None, as_of: dt.datetime | None = None,
                         available_now: bool = True, schema: StructType = REQUESTS_LOADED) -> StreamingQuery:
    """Append every landed request page, once per file name, to a raw request store.

    ``ingested_at`` is the micro-batch time; ``as_of`` for date flags defaults
    to that time in New York wall-clock.  ``schema`` has the columns to store.
    """
    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        store = RawTable(spark, store_path, schema, history)
        fresh = store.new_files(batch, epoch)
        run_ts = _now()
        rows = page_ops.load_request_pages(fresh, store.id_floor(exclude_batch=epoch), run_ts,
                                           session_timezone(spark), as_of)
        store.append(rows, epoch)
        store.record_files(page_ops.landed_files(fresh), epoch)

    writer = pages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_station_ingest(pages: DataFrame, stations: DataFrame, store_path: str, checkpoint: str,
                         history: DataFrame | None = None, available_now: bool = True,
                         schema: StructType = OBSERVATIONS_RAW) -> StreamingQuery:
    """Append the readings of every landed station page of a configured station, once per file."""
    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        store = RawTable(spark, store_path, schema, history)
        fresh = store.new_files(batch, epoch)
        rows = page_ops.load_station_pages(fresh, stations, store.id_floor(exclude_batch=epoch), _now(),
                                           session_timezone(spark))
        store.append(rows, epoch)
        store.record_files(page_ops.landed_files(fresh), epoch)

    writer = pages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _compacted_epoch(spark: SparkSession, state_root: str, before: int | None) -> int | None:
    bases = epochs_with(spark, state_root, "base", before)
    return bases[-1] if bases else None


def _since_base(spark: SparkSession, state_root: str, base_table: str, log_table: str, schema,
                before: int | None) -> DataFrame | None:
    """A compacted table's latest committed base plus what the log added from that epoch on."""
    base_epoch = _compacted_epoch(spark, state_root, before)
    if base_epoch is None:
        return None
    base = spark.read.schema(schema).parquet(join_path(state_root, base_table, f"epoch={base_epoch}"))
    log = read_log(spark, state_root, log_table, schema, since=base_epoch, before=before)
    return base if log is None else base.unionByName(log)


def _current_state(spark: SparkSession, state_root: str, before: int | None = None) -> DataFrame | None:
    """The winning version per key over the committed base and the change log after it."""
    versions = _since_base(spark, state_root, "base", "changes", _ddl(spark, CURRENT_STATE_SCHEMA_DDL), before)
    return None if versions is None else current.merge_versions(versions)


def start_current_requests(pages: DataFrame, state_root: str, checkpoint: str, history: DataFrame,
                           available_now: bool = True, compact_every: int = 8) -> StreamingQuery:
    """Keep the current version of every request key as landed pages stream in.

    The table is a compacted base plus an append-only change log.  Each epoch
    writes only its new files' winning version per key and the list of files
    it took, so its cost follows the batch, not the table.  Readers take the
    newest version per key over the base and the later changes.  Every
    ``compact_every`` logged epochs the merged table becomes the new base, so
    reads stay bounded.  The first base is the newest history delivery per
    key; page versions always outrank history, a later-landed file wins and,
    within a file, the later record.  Files taken by an earlier epoch are
    skipped, so a replayed file cannot roll a key back.
    """
    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        base_epoch = _compacted_epoch(spark, state_root, epoch)
        taken = None
        if base_epoch is None:
            write_state(current.merge_versions(current.history_versions(history)), state_root, "base", epoch)
            write_state(spark.createDataFrame([], FILES_SCHEMA), state_root, "files_base", epoch)
        else:
            taken = _since_base(spark, state_root, "files_base", "files", FILES_SCHEMA, epoch)
            logged = [e for e in epochs_with(spark, state_root, "changes", epoch) if e >= base_epoch]
            if len(logged) >= compact_every:
                write_state(_current_state(spark, state_root, epoch), state_root, "base", epoch)
                write_state(taken, state_root, "files_base", epoch)
        fresh = batch if taken is None else batch.join(taken.select("file_name"), "file_name", "left_anti")
        files = page_ops.latest_landed(fresh)
        records = page_ops.sanitize_request_fields(page_ops.parse_request_pages(files))
        write_state(current.merge_versions(current.page_versions(records)), state_root, "changes", epoch)
        write_state(files.select("file_name", "landed_at", F.lit(epoch).cast("long").alias("batch_id")),
                    state_root, "files", epoch)
        commit(spark, state_root, epoch)

    writer = pages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_requests_table(spark: SparkSession, state_root: str) -> DataFrame:
    """The committed current-state table: one row per key with its winning version."""
    state = _current_state(spark, state_root)
    if state is None:
        raise FileNotFoundError(f"no committed state under {state_root}")
    return state.select(*current.CURRENT_COLUMNS)


# The newest version of each key, as the complaint-count stream logs it: its load time and id, and the day and
# borough it counts for (NULL if it doesn't survive staging); the latter also of the version before.
VERSIONS_DDL = "unique_key string, t timestamp, id bigint, day date, borough string, old_day date, old_borough string"


def newest_versions(raw_rows: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """The newest delivery of each key with what it counts for; combined before rows are dealt out by key."""
    day, borough = current.staged_outcome(F.col("created_date"), F.col("borough"), preset)
    rows = raw_rows.select("unique_key", F.col("ingested_at").alias("t"), F.col("ingest_id").alias("id"), day.alias("day"), borough.alias("borough"))
    return latest_per_key(rows, "unique_key", order=("t", "id"), columns=("t", "id", "day", "borough"))


def start_daily_borough_counts(raw_rows: DataFrame, state_root: str, checkpoint: str, preset: Preset = DEFAULT,
                               available_now: bool = True, compact_every: int = 8) -> StreamingQuery:
    """Maintain staged complaint counts per day and borough from streaming raw deliveries.

    Each epoch is reduced to the newest delivery of every key.  Those that are newer than what is known of
    their key are logged with the place that it counted for before.  The old places lose a complaint and
    the new ones gain one, so corrections move complaints, and late or repeated rows change nothing.  The known
    versions are a compacted base plus the log after it.  An epoch scans them for its own keys and shuffles
    only those; every ``compact_every`` logged epochs they become the new base.
    """
    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        schema = _ddl(spark, VERSIONS_DDL)
        known = _since_base(spark, state_root, "base", "versions", schema, epoch)
        base_epoch = _compacted_epoch(spark, state_root, epoch)
        if known is None:
            known = read_log(spark, state_root, "versions", schema, before=epoch)
        logged = [e for e in epochs_with(spark, state_root, "versions", epoch) if base_epoch is None or e >= base_epoch]
        if known is not None and len(logged) >= compact_every:
            write_state(latest_per_key(known, "unique_key", order=("t", "id")), state_root, "base", epoch)
        new = newest_versions(batch, preset)
        if known is None:
            changed = new.withColumns({"old_day": F.lit(None).cast("date"), "old_borough": F.lit(None).cast("string")})
        else:
            old = latest_per_key(rows_for_keys(known, new.select("unique_key"), "unique_key"), "unique_key",
                                 order=("t", "id"), columns=("t", "id", "day", "borough"))
            old = old.select("unique_key", F.struct("t", "id").alias("before"), F.col("day").alias("old_day"), F.col("borough").alias("old_borough"))
            newer = F.col("before").isNull() | (F.struct("t", "id") > F.col("before"))
            changed = new.join(old, "unique_key", "left").filter(newer)
        write_state(changed.select(*schema.fieldNames()), state_root, "versions", epoch)
        changed = spark.read.schema(schema).parquet(join_path(state_root, "versions", f"epoch={epoch}"))
        places = F.inline(F.array(F.struct(F.col("day").alias("complaint_date"), "borough", F.lit(1).alias("delta")),
                                  F.struct(F.col("old_day").alias("complaint_date"), F.col("old_borough").alias("borough"), F.lit(-1).alias("delta"))))
        counts = read_state(spark, state_root, "counts", _ddl(spark, COUNTS_DDL), before=epoch)
        deltas = changed.select(places).filter(F.col("complaint_date").isNotNull())
        write_state(current.apply_deltas(counts, deltas), state_root, "counts", epoch)
        commit(spark, state_root, epoch)

    writer = raw_rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def daily_borough_counts_table(spark: SparkSession, state_root: str) -> DataFrame:
    counts = read_state(spark, state_root, "counts", _ddl(spark, COUNTS_DDL))
    if counts is None:
        return spark.createDataFrame([], COUNTS_DDL)
    return counts


def raw_request_stream(spark: SparkSession, folder: str, table: str = "requests_raw",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw request deliveries stored as Parquet tables ``<table>*.parquet`` in ``folder``, each a file or a folder of files."""
    return _table_stream(spark, folder, table, REQUESTS_RAW, max_files_per_trigger)


def store_rows(spark: SparkSession, store_path: str, schema) -> DataFrame:
    """Every row appended to a raw store (empty when nothing was appended)."""
    return RawTable(spark, store_path, schema).batches().select(*schema.fieldNames())


def checkpoint_of(root: str, name: str) -> str:
    return join_path(root, "_checkpoints", name)
