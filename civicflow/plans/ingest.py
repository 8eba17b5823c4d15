"""Loading jobs: landed pages into the raw tables, reports on landed files, the daily run.

Jobs that write take a ``warehouse`` folder holding the raw stores, the
published mart and the run log.  By default each call uses a new folder below
the session's shared checkpoint folder, so separate calls never see each
other's batches; the stored history tables are read from ``data_dir`` and are
never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.config import DEFAULT, FEED_TIMEZONE, REQUEST_FIELDS, TRUNCATED_FIELDS, Preset
from civicflow.plans.oracle import FEED_TIMESTAMP_SQL, UNICODE_SPACE_CLASS, strip_sql
from civicflow.operators.dedup import KEY_FILTER_LIMIT, rows_for_keys
from civicflow.operators.mart import daily_mart
from civicflow.operators.staging import stage_complaints
from civicflow.operators.weather import stage_weather
from civicflow.plans import inputs
from civicflow.schemas import OBSERVATIONS_RAW, REQUESTS_LOADED, REQUESTS_RAW, RUN_LOG
from civicflow.session import join_path, scratch_path, session_timezone
from civicflow.sinks.files import exists
from civicflow.sinks.raw import RawTable
from civicflow.sinks.snapshots import publish_snapshot, read_current
from civicflow.sources import pages as page_ops

MART_TABLE = "mart_complaints_weather"


def _request_field(name: str, cut: bool) -> str:
    value = strip_sql(f"json_extract_string(body, '$[' || pos || '].{name}')")
    return f"substring({value}, 1, 500) AS {name}" if cut else f"{value} AS {name}"


# Every landed request record, sanitized and stamped as one run at the latest landing time.
LOAD_REQUEST_PAGES_SQL = f"""
WITH files AS (
    SELECT file_name, arg_max(body, (landed_at, body)) AS body FROM request_pages GROUP BY file_name),
sized AS (
    SELECT file_name, body, CAST(json_array_length(body) AS BIGINT) AS n,
           sum(json_array_length(body)) OVER (ORDER BY file_name ROWS UNBOUNDED PRECEDING)
             - json_array_length(body) AS off
    FROM files),
records AS (SELECT s.*, r.pos FROM sized s, LATERAL range(CAST(s.n AS BIGINT)) AS r(pos)),
fields AS (
    SELECT off, pos, {", ".join(_request_field(n, n in TRUNCATED_FIELDS) for n in REQUEST_FIELDS)}
    FROM records),
run AS (SELECT max(landed_at) AS t FROM request_pages),
base AS (SELECT coalesce(max(ingest_id), 0) AS b FROM requests_raw),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(created_date, {FEED_TIMESTAMP_SQL})
                   THEN try_cast(created_date AS TIMESTAMP) END AS created_at
    FROM fields)
SELECT CAST(base.b + off + pos + 1 AS BIGINT) AS ingest_id, run.t AS ingested_at,
       {", ".join(REQUEST_FIELDS)},
       CASE WHEN created_date IS NULL OR created_date = '' THEN NULL
            WHEN created_at IS NULL THEN 'UNPARSEABLE_DATE'
            WHEN created_at > timezone('America/New_York', run.t) + INTERVAL 1 DAY THEN 'FUTURE_DATE'
       END AS date_flag
FROM typed, run, base"""

# Readings of configured stations from every landed station file that is a JSON object.
LOAD_STATION_PAGES_SQL = """
WITH latest AS (
    SELECT file_name, arg_max(station_id, (landed_at, body)) AS station_id,
           arg_max(body, (landed_at, body)) AS raw_body
    FROM station_pages GROUP BY file_name),
files AS (SELECT *, CASE WHEN json_valid(raw_body) THEN raw_body END AS body FROM latest),
usable AS (
    SELECT f.file_name, f.station_id, s.station_name, f.body,
           CAST(coalesce(json_array_length(f.body, '$.results'), 0) AS BIGINT) AS n
    FROM files f JOIN stations s ON f.station_id = s.station_id
    WHERE json_type(f.body) = 'OBJECT'),
sized AS (
    SELECT *, sum(n) OVER (ORDER BY file_name ROWS UNBOUNDED PRECEDING) - n AS off
    FROM usable WHERE n > 0),
records AS (SELECT s.*, r.pos FROM sized s, LATERAL range(CAST(s.n AS BIGINT)) AS r(pos)),
run AS (SELECT max(landed_at) AS t FROM station_pages),
base AS (SELECT coalesce(max(ingest_id), 0) AS b FROM observations_raw)
SELECT CAST(base.b + off + pos + 1 AS BIGINT) AS ingest_id, run.t AS ingested_at, station_id, station_name,
       coalesce(substring(json_extract_string(body, '$.results[' || pos || '].date'), 1, 10), '') AS date,
       json_extract_string(body, '$.results[' || pos || '].datatype') AS datatype,
       try_cast(json_extract_string(body, '$.results[' || pos || '].value') AS DECIMAL(12,3)) AS value,
       json_extract_string(body, '$.results[' || pos || '].attributes') AS attributes
FROM records, run, base"""

STATION_LOAD_REPORT_SQL = """
WITH latest AS (
    SELECT file_name, arg_max(station_id, (landed_at, body)) AS station_id,
           arg_max(body, (landed_at, body)) AS raw_body
    FROM station_pages GROUP BY file_name),
files AS (SELECT *, CASE WHEN json_valid(raw_body) THEN raw_body END AS body FROM latest),
checked AS (
    SELECT station_id, NOT coalesce(json_type(body) = 'OBJECT', false) AS failed,
           CASE WHEN json_type(body) = 'OBJECT'
                THEN coalesce(json_array_length(body, '$.results'), 0) ELSE 0 END AS n
    FROM files),
per_station AS (
    SELECT station_id, count(*) AS n_files, count(*) FILTER (WHERE failed) AS n_failed,
           sum(n) FILTER (WHERE NOT failed) AS n_rows
    FROM checked GROUP BY station_id)
SELECT s.station_id, s.station_name AS borough, CAST(coalesce(p.n_files, 0) AS BIGINT) AS n_files,
       CAST(coalesce(p.n_failed, 0) AS BIGINT) AS n_failed, CAST(coalesce(p.n_rows, 0) AS BIGINT) AS n_rows,
       coalesce(p.n_files, 0) > 0 AND coalesce(p.n_failed, 0) = 0 AS ok
FROM stations s LEFT JOIN per_station p ON s.station_id = p.station_id"""


# The current version of every key after merging all landed records into history.
UPSERT_CURRENT_REQUESTS_SQL = f"""
WITH files AS (
    SELECT file_name, arg_max(landed_at, (landed_at, body)) AS landed_at,
           arg_max(body, (landed_at, body)) AS body
    FROM request_pages GROUP BY file_name),
records AS (
    SELECT f.*, r.pos FROM files f, LATERAL range(CAST(json_array_length(f.body) AS BIGINT)) AS r(pos)),
batch AS (
    SELECT {", ".join(_request_field(n, n in TRUNCATED_FIELDS) for n in REQUEST_FIELDS)},
           'batch' AS source, 1 AS tier, landed_at AS t, file_name AS f, pos AS p
    FROM records),
history AS (
    SELECT {", ".join(REQUEST_FIELDS)}, 'history' AS source, 0 AS tier, ingested_at AS t, '' AS f,
           ingest_id AS p
    FROM requests_raw),
versions AS (
    SELECT * FROM batch WHERE unique_key IS NOT NULL
    UNION ALL SELECT * FROM history WHERE unique_key IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY tier DESC, t DESC, f DESC, p DESC) AS rn
    FROM versions)
SELECT {", ".join(REQUEST_FIELDS)}, source FROM ranked WHERE rn = 1"""

_FIELD_LIST = ", ".join(f"'{n}'" for n in REQUEST_FIELDS)
_WS = UNICODE_SPACE_CLASS

# Per landed request file: whether it is an array of objects and counts of suspect records.
VALIDATE_REQUEST_PAGES_SQL = f"""
WITH latest AS (
    SELECT file_name, arg_max(body, (landed_at, body)) AS raw_body FROM request_pages GROUP BY file_name),
files AS (SELECT file_name, CASE WHEN json_valid(raw_body) THEN raw_body END AS body FROM latest),
shaped AS (
    SELECT file_name, body,
           coalesce(json_type(body) = 'ARRAY'
                    AND list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
                                                     lambda e: json_type(e) = 'OBJECT')) IS NOT FALSE,
                    false) AS valid_json
    FROM files),
records AS (
    SELECT s.file_name, CAST(json_extract(s.body, '$[' || r.pos || ']') AS JSON) AS rec
    FROM shaped s, LATERAL range(CAST(json_array_length(s.body) AS BIGINT)) AS r(pos)
    WHERE s.valid_json),
fields AS (
    SELECT r.file_name, r.rec, k.key, json_type(r.rec, '$.' || k.key) AS kind,
           json_extract_string(r.rec, '$.' || k.key) AS text
    FROM records r, LATERAL unnest(json_keys(r.rec)) AS k(key)),
flags AS (
    SELECT file_name, rec,
           bool_or(key IN ({_FIELD_LIST}) AND kind NOT IN ('VARCHAR', 'NULL')) AS nonstring,
           bool_or(key IN ({_FIELD_LIST}) AND kind = 'VARCHAR'
                   AND regexp_matches(text, '^{_WS}|{_WS}$')) AS padded,
           bool_or(key IN ('complaint_type', 'descriptor', 'borough', 'agency', 'status', 'incident_zip')
                   AND length({strip_sql("text")}) > 500) AS overlong,
           bool_or(key NOT IN ({_FIELD_LIST})) AS extra
    FROM fields GROUP BY file_name, rec),
per_record AS (
    SELECT r.file_name,
           coalesce(json_extract_string(r.rec, '$.unique_key') IS NULL
                    OR {strip_sql("json_extract_string(r.rec, '$.unique_key')")} = '', true) AS missing_key,
           coalesce(f.nonstring, false) AS nonstring, coalesce(f.padded, false) AS padded,
           coalesce(f.overlong, false) AS overlong, coalesce(f.extra, false) AS extra
    FROM records r LEFT JOIN flags f ON f.file_name = r.file_name AND f.rec = r.rec),
counts AS (
    SELECT file_name, count(*) AS n_records, count(*) FILTER (WHERE missing_key) AS n_missing_key,
           count(*) FILTER (WHERE nonstring) AS n_nonstring, count(*) FILTER (WHERE padded) AS n_padded,
           count(*) FILTER (WHERE overlong) AS n_overlong, count(*) FILTER (WHERE extra) AS n_extra
    FROM per_record GROUP BY file_name)
SELECT s.file_name, s.valid_json,
       CASE WHEN s.valid_json THEN CAST(coalesce(c.n_records, 0) AS BIGINT) END AS n_records,
       CASE WHEN s.valid_json THEN CAST(coalesce(c.n_missing_key, 0) AS BIGINT) END AS n_missing_key,
       CASE WHEN s.valid_json THEN CAST(coalesce(c.n_nonstring, 0) AS BIGINT) END AS n_nonstring,
       CASE WHEN s.valid_json THEN CAST(coalesce(c.n_padded, 0) AS BIGINT) END AS n_padded,
       CASE WHEN s.valid_json THEN CAST(coalesce(c.n_overlong, 0) AS BIGINT) END AS n_overlong,
       CASE WHEN s.valid_json THEN CAST(coalesce(c.n_extra, 0) AS BIGINT) END AS n_extra
FROM shaped s LEFT JOIN counts c ON s.file_name = c.file_name"""


def _warehouse(spark: SparkSession, warehouse: str | None, purpose: str) -> str:
    return warehouse or scratch_path(spark, purpose)


def latest_instant(*frames_and_columns: tuple[DataFrame, str]) -> dt.datetime:
    """The latest instant among the given timestamp columns, as an aware UTC datetime.

    With no rows at all, the current time stands in.
    """
    latest = None
    for frame, column in frames_and_columns:
        micros = frame.agg(F.unix_micros(F.max(column)).alias("m")).first()["m"]
        if micros is not None and (latest is None or micros > latest):
            latest = micros
    if latest is None:
        return dt.datetime.now(dt.timezone.utc)
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=latest)


def wall_clock_of(instant: dt.datetime, zone: str = FEED_TIMEZONE) -> dt.datetime:
    from zoneinfo import ZoneInfo
    return instant.astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def batch_id_of(instant: dt.datetime) -> int:
    """A batch id derived from the run instant (epoch seconds), stable across reruns."""
    return int(instant.timestamp())


def request_store(spark: SparkSession, warehouse: str, history: DataFrame | None) -> RawTable:
    return RawTable(spark, join_path(warehouse, "requests_raw"), REQUESTS_LOADED, history)


def observation_store(spark: SparkSession, warehouse: str, history: DataFrame | None) -> RawTable:
    return RawTable(spark, join_path(warehouse, "observations_raw"), OBSERVATIONS_RAW, history)


def append_request_batch(spark: SparkSession, store: RawTable, pages: DataFrame, run_ts: dt.datetime,
                         batch_id: int, as_of: dt.datetime | None = None,
                         days_back: int | None = None) -> DataFrame:
    """Load the not-yet-loaded request pages as batch ``batch_id``; return the batch's rows."""
    fresh = store.new_files(pages, batch_id)
    rows = page_ops.load_request_pages(fresh, store.id_floor(exclude_batch=batch_id), run_ts,
                                       session_timezone(spark), as_of, days_back)
    store.append(rows, batch_id)
    store.record_files(page_ops.landed_files(fresh), batch_id)
    return batch_rows(spark, store, batch_id)


def append_observation_batch(spark: SparkSession, store: RawTable, pages: DataFrame,
                             stations: DataFrame, run_ts: dt.datetime, batch_id: int,
                             as_of: dt.date | None = None, days_back: int | None = None) -> DataFrame:
    """Load the not-yet-loaded station pages as batch ``batch_id``; return the batch's rows."""
    fresh = store.new_files(pages, batch_id)
    rows = page_ops.load_station_pages(fresh, stations, store.id_floor(exclude_batch=batch_id), run_ts,
                                       session_timezone(spark), as_of, days_back)
    store.append(rows, batch_id)
    store.record_files(page_ops.landed_files(fresh), batch_id)
    return batch_rows(spark, store, batch_id)


def batch_rows(spark: SparkSession, store: RawTable, batch_id: int) -> DataFrame:
    return store.batches(batch_id).select(*store.schema.fieldNames())


def load_request_pages(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None,
                       as_of: dt.datetime | None = None, days_back: int | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """Parse, sanitize and append the landed request pages to the raw request table.

    The run instant defaults to the time the last page landed.
    """
    pages = inputs.request_pages(spark, data_dir)
    run_ts = run_ts or latest_instant((pages, "landed_at"))
    root = _warehouse(spark, warehouse, "load_request_pages")
    store = request_store(spark, root, inputs.requests_raw(spark, data_dir))
    return append_request_batch(spark, store, pages, run_ts, batch_id_of(run_ts), as_of, days_back)


def load_station_pages(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None,
                       as_of: dt.date | None = None, days_back: int | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """Flatten the landed station responses of configured stations into the raw observation table."""
    pages = inputs.station_pages(spark, data_dir)
    run_ts = run_ts or latest_instant((pages, "landed_at"))
    root = _warehouse(spark, warehouse, "load_station_pages")
    store = observation_store(spark, root, inputs.observations_raw(spark, data_dir))
    return append_observation_batch(spark, store, pages, inputs.stations(spark, data_dir), run_ts,
                                    batch_id_of(run_ts), as_of, days_back)


def station_load_report(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Files, failed files and readings per configured station, written as a report table."""
    report = page_ops.station_load_report(inputs.station_pages(spark, data_dir),
                                          inputs.stations(spark, data_dir))
    root = _warehouse(spark, warehouse, "station_load_report")
    publish_snapshot(report, root, "station_load_report")
    return read_current(spark, root, "station_load_report")


def validate_request_pages(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Schema validation of every landed request file, written as a report table."""
    report = page_ops.validate_request_pages(inputs.request_pages(spark, data_dir))
    root = _warehouse(spark, warehouse, "validate_request_pages")
    publish_snapshot(report, root, "request_page_validation")
    return read_current(spark, root, "request_page_validation")


def rebuild_and_publish_mart(requests: DataFrame, observations: DataFrame, stations: DataFrame,
                             warehouse: str, preset: Preset = DEFAULT) -> str:
    """Recompute the whole mart from raw tables and publish it as the next snapshot."""
    mart = daily_mart(stage_complaints(requests, preset), stage_weather(observations, stations, preset))
    return publish_snapshot(mart, warehouse, MART_TABLE)


def refresh_mart_snapshot(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                          preset: Preset = DEFAULT) -> DataFrame:
    """Recompute the mart from the current raw tables and publish it atomically."""
    root = _warehouse(spark, warehouse, "refresh_mart_snapshot")
    rebuild_and_publish_mart(inputs.requests_raw(spark, data_dir), inputs.observations_raw(spark, data_dir),
                             inputs.stations(spark, data_dir), root, preset)
    return read_current(spark, root, MART_TABLE)


def daily_batch_run(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None,
                    as_of: dt.datetime | None = None, request_days_back: int | None = 2,
                    observation_days_back: int | None = 5, warehouse: str | None = None,
                    preset: Preset = DEFAULT, incremental: bool = True) -> DataFrame:
    """The daily run: load landed pages, rebuild and publish the mart, then log the run.

    The run id is one more than the largest logged id, and every write of the
    run is keyed by it: a rerun after a stop replaces the stopped attempt's
    partial writes instead of appending them again.  A failure raises before
    the log row is written, leaving the previous mart published.

    When the previous run's mart is stored in the warehouse and
    ``incremental`` is set, the new mart is that mart with this run's batch
    folded in by exact per-group changes (see ``absorb_batch``), which equals
    a full rebuild without re-reading all history; otherwise it is rebuilt.
    """
    req_pages = inputs.request_pages(spark, data_dir)
    obs_pages = inputs.station_pages(spark, data_dir)
    stations = inputs.stations(spark, data_dir)
    run_ts = run_ts or latest_instant((req_pages, "landed_at"), (obs_pages, "landed_at"))
    as_of = as_of or wall_clock_of(run_ts)
    root = _warehouse(spark, warehouse, "daily_batch_run")
    log = RawTable(spark, join_path(root, "run_log"), RUN_LOG, inputs.run_log(spark, data_dir),
                   time_column="ran_at")
    run_id = (log.read().agg(F.max("run_id")).first()[0] or 0) + 1
    requests = request_store(spark, root, inputs.requests_raw(spark, data_dir))
    observations = observation_store(spark, root, inputs.observations_raw(spark, data_dir))
    loaded_req = append_request_batch(spark, requests, req_pages, run_ts, run_id, as_of, request_days_back)
    loaded_obs = append_observation_batch(spark, observations, obs_pages, stations, run_ts, run_id,
                                          as_of.date(), observation_days_back)
    previous = join_path(root, "mart_by_run", f"run_id={run_id - 1}")
    if incremental and exists(spark, join_path(previous, "_SUCCESS")):
        history = requests.read(exclude_batch=run_id).select(*REQUESTS_RAW.fieldNames())
        mart = absorb_batch(history, loaded_req.select(*REQUESTS_RAW.fieldNames()), observations.read(),
                            stations, spark.read.parquet(previous), preset)
    else:
        mart = daily_mart(stage_complaints(requests.read(), preset),
                          stage_weather(observations.read(), stations, preset))
    this_run = join_path(root, "mart_by_run", f"run_id={run_id}")
    mart.write.mode("overwrite").parquet(this_run)
    publish_snapshot(spark.read.parquet(this_run), root, MART_TABLE)
    rows_311 = loaded_req.count()
    rows_weather = loaded_obs.count()
    ran_at = max(dt.datetime.now(dt.timezone.utc), run_ts)
    entry = spark.createDataFrame(
        [(run_id, ran_at, rows_311, rows_weather)], RUN_LOG)
    log.append(entry, run_id)
    return batch_rows(spark, log, run_id)


CURRENT_TABLE = "current_requests"


def upsert_current_requests(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge every landed request record into the current-state table keyed by ``unique_key``.

    The batch (each landed file once, sanitized, no lookback) is appended to
    the raw request store, and the current-state table is republished with
    the newest version of every key: history orders by load time, batch
    records are newer than all history, a later-landed file wins and within a
    file the later record wins.
    """
    from civicflow.operators import current

    pages = inputs.request_pages(spark, data_dir)
    raw = inputs.requests_raw(spark, data_dir)
    run_ts = latest_instant((pages, "landed_at"), (raw, "ingested_at"))
    root = _warehouse(spark, warehouse, "upsert_current_requests")
    store = request_store(spark, root, raw)
    append_request_batch(spark, store, pages, run_ts, batch_id_of(run_ts))
    files = page_ops.latest_landed(pages)
    records = page_ops.sanitize_request_fields(page_ops.parse_request_pages(files))
    merged = current.merge_versions(current.history_versions(raw), current.page_versions(records))
    publish_snapshot(merged.select(*current.CURRENT_COLUMNS), root, CURRENT_TABLE)
    return read_current(spark, root, CURRENT_TABLE)


def absorb_batch(requests_history: DataFrame, batch_requests: DataFrame, observations: DataFrame,
                 stations: DataFrame, groups_before: DataFrame, preset: Preset = DEFAULT,
                 key_filter_limit: int = KEY_FILTER_LIMIT) -> DataFrame:
    """The mart after folding a batch of deliveries into it, equal to a full rebuild.

    Only keys present in the batch are re-deduplicated: their old staged
    version is subtracted from its group and their new one added, so a
    request that moved to another date, borough or type leaves its old group,
    and groups left empty disappear.  Weather is recomputed from all readings,
    so every borough-day with new readings gets its new metrics and bands.
    History rows of the batch's keys are found with ``rows_for_keys``: for a
    batch of up to ``key_filter_limit`` keys, history is scanned but only the
    matching rows are shuffled.
    """
    from civicflow.operators.mart import apply_group_changes, group_contributions, mart_from_groups
    from civicflow.operators.staging import STAGED_COLUMNS

    keys = batch_requests.filter(F.col("unique_key").isNotNull()).select("unique_key").distinct()
    touched_history = rows_for_keys(requests_history, keys, "unique_key", key_filter_limit)
    columns = requests_history.columns
    before = stage_complaints(touched_history, preset).select(*STAGED_COLUMNS)
    after = stage_complaints(touched_history.unionByName(batch_requests.select(*columns)), preset)
    changes = group_contributions(before, -1).unionByName(group_contributions(after, 1))
    groups = apply_group_changes(groups_before, changes)
    return mart_from_groups(groups, stage_weather(observations, stations, preset))


def absorb_late_data(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                     preset: Preset = DEFAULT) -> DataFrame:
    """Fold the landed pages into the raw tables and the mart as one late batch.

    The batch is loaded with no lookback at an instant after every history
    row.  It is folded into the mart as the batch before it left it, or into
    that of the history alone; the result is published as a new snapshot.
    Batch ids come from the run instant, so applying the same batch again
    rewrites the same raw rows and starts from the same mart.
    """
    req_pages = inputs.request_pages(spark, data_dir)
    obs_pages = inputs.station_pages(spark, data_dir)
    stations = inputs.stations(spark, data_dir)
    history_req = inputs.requests_raw(spark, data_dir)
    history_obs = inputs.observations_raw(spark, data_dir)
    latest = latest_instant((req_pages, "landed_at"), (obs_pages, "landed_at"),
                            (history_req, "ingested_at"), (history_obs, "ingested_at"))
    run_ts = latest + dt.timedelta(seconds=1)
    batch_id = batch_id_of(run_ts)
    root = _warehouse(spark, warehouse, "absorb_late_data")
    requests = request_store(spark, root, history_req)
    observations = observation_store(spark, root, history_obs)
    batch_req = append_request_batch(spark, requests, req_pages, run_ts, batch_id)
    append_observation_batch(spark, observations, obs_pages, stations, run_ts, batch_id)
    # Each batch leaves its mart under its id, and the next one starts from the last of those before it.
    others = [other for other in requests.batch_ids() if other != batch_id]
    this_batch = join_path(root, "mart_by_batch", f"batch_id={batch_id}")
    previous = join_path(root, "mart_by_batch", f"batch_id={others[-1]}") if others else None
    if previous is None:
        before = daily_mart(stage_complaints(history_req, preset), stage_weather(history_obs, stations, preset))
    elif others[-1] < batch_id and exists(spark, join_path(previous, "_SUCCESS")):
        before = spark.read.parquet(previous)
    else:
        before = None
    history_only = requests.read(exclude_batch=batch_id).select(*history_req.columns)
    if before is None:  # an early batch again, or one after a stop: there is no mart of exactly the other batches
        mart = daily_mart(stage_complaints(requests.read(), preset), stage_weather(observations.read(), stations, preset))
    else:
        mart = absorb_batch(history_only, batch_req.select(*history_only.columns), observations.read(),
                            stations, before, preset)
    mart.write.mode("overwrite").parquet(this_batch)
    publish_snapshot(spark.read.parquet(this_batch), root, MART_TABLE)
    return read_current(spark, root, MART_TABLE)


def export_mart_to_database(spark: SparkSession, data_dir: str, url: str,
                            properties: dict[str, str] | None = None,
                            preset: Preset = DEFAULT) -> DataFrame:
    """Write the staging and mart layers to a database over JDBC and read the mart back.

    ``url`` names a database the cluster can reach (for example a PostgreSQL
    instance the dashboard reads); the mart is read back in parallel ranges of
    its date column.
    """
    from civicflow.sinks import jdbc

    staged = stage_complaints(inputs.requests_raw(spark, data_dir), preset)
    weather = stage_weather(inputs.observations_raw(spark, data_dir), inputs.stations(spark, data_dir), preset)
    mart = daily_mart(staged, weather)
    jdbc.export_layers({"staged_complaints": staged, "staged_weather": weather, "mart": mart}, url, properties)
    bounds = mart.agg(F.min("complaint_date").alias("lo"), F.max("complaint_date").alias("hi")).first()
    return jdbc.read_table(spark, url, jdbc.LAYER_TABLES["mart"], properties, "complaint_date",
                           bounds["lo"], bounds["hi"])
