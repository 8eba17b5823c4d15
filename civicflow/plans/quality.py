"""Quality jobs: checks after each refresh, run health and rejected rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from civicflow.config import DEFAULT, Preset
from civicflow.operators import measures
from civicflow.operators import quality as quality_ops
from civicflow.plans import inputs
from civicflow.plans.oracle import with_staged
from civicflow.session import session_timezone, shared_dir
from civicflow.sinks.snapshots import publish_snapshot, read_current

MART_ROW_COUNT_SQL = with_staged("SELECT CAST(count(*) AS BIGINT) AS row_count FROM mart")

_JOIN_RATE = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(sum(CASE WHEN temp_max_c IS NOT NULL THEN 1 END) AS BIGINT) AS rows_with_weather,
       CAST(round(100.0 * sum(CASE WHEN temp_max_c IS NOT NULL THEN 1 END) / nullif(count(*), 0), 1)
            AS DOUBLE) AS pct_matched
FROM mart"""

WEATHER_JOIN_RATE_SQL = with_staged(_JOIN_RATE)

UNMATCHED_BY_DAY_SQL = with_staged("""
SELECT borough, complaint_date, CAST(count(*) AS BIGINT) AS unmatched
FROM mart WHERE temp_max_c IS NULL GROUP BY borough, complaint_date""")

FIRST_UNMATCHED_SQL = with_staged("""
SELECT borough, complaint_date, CAST(count(*) AS BIGINT) AS unmatched
FROM mart WHERE temp_max_c IS NULL GROUP BY borough, complaint_date
ORDER BY complaint_date, borough LIMIT 20""")

_UNKNOWN_RATE = """
SELECT CAST(count(*) AS BIGINT) AS clean_rows,
       CAST(count(*) FILTER (WHERE borough = 'Unknown') AS BIGINT) AS unknown_rows,
       CAST(100.0 * count(*) FILTER (WHERE borough = 'Unknown') / nullif(count(*), 0) AS DOUBLE)
         AS pct_unknown
FROM stg_complaints"""

UNKNOWN_BOROUGH_RATE_SQL = with_staged(_UNKNOWN_RATE)

CLEAN_ROW_COUNT_SQL = with_staged("SELECT CAST(count(*) AS BIGINT) AS row_count FROM stg_complaints")

QUALITY_REPORT_SQL = with_staged(f"""
, u AS ({_UNKNOWN_RATE}), j AS ({_JOIN_RATE}),
  k AS (SELECT count(*) AS n FROM mart WHERE temp_max_c IS NULL AND borough <> 'Unknown')
SELECT 'unknown_borough_pct' AS metric, pct_unknown AS actual, '< 1' AS target,
       coalesce(pct_unknown < 1, false) AS passed FROM u
UNION ALL SELECT 'weather_join_pct', pct_matched, '> 95', coalesce(pct_matched > 95, false) FROM j
UNION ALL SELECT 'unmatched_known_rows', CAST(n AS DOUBLE), '= 0', n = 0 FROM k
UNION ALL SELECT 'mart_rows', CAST(total_rows AS DOUBLE), NULL, NULL FROM j
UNION ALL SELECT 'clean_rows', CAST(clean_rows AS DOUBLE), NULL, NULL FROM u""")

RECENT_RUNS_SQL = """
SELECT run_id, ran_at, rows_311, rows_weather FROM run_log
ORDER BY ran_at DESC, run_id DESC LIMIT 5"""

_LAST_RUN = "SELECT strftime(max(ran_at) AT TIME ZONE 'UTC', '%m/%d/%Y %H:%M:%S') AS last_run FROM run_log"

LAST_RUN_TIME_SQL = _LAST_RUN

LOAD_HEALTH_SQL = with_staged(f"""
, u AS ({_UNKNOWN_RATE}), j AS ({_JOIN_RATE}), l AS ({_LAST_RUN}),
  r AS (SELECT CAST(count(*) AS BIGINT) AS runs,
               CAST(coalesce(sum(rows_311), 0) AS BIGINT) AS requests_loaded,
               CAST(coalesce(sum(rows_weather), 0) AS BIGINT) AS observations_loaded FROM run_log)
SELECT r.runs, r.requests_loaded, r.observations_loaded, l.last_run, j.total_rows,
       j.rows_with_weather, j.pct_matched, u.clean_rows, u.pct_unknown
FROM r, l, j, u""")

RUN_RECONCILIATION_SQL = """
WITH runs AS (SELECT *, lag(ran_at) OVER (ORDER BY ran_at, run_id) AS prev FROM run_log)
SELECT run_id, ran_at, rows_311,
       CAST((SELECT count(*) FROM requests_raw q WHERE (runs.prev IS NULL OR q.ingested_at > runs.prev)
                                                 AND q.ingested_at <= runs.ran_at) AS BIGINT) AS raw_requests,
       rows_311 - (SELECT count(*) FROM requests_raw q WHERE (runs.prev IS NULL OR q.ingested_at > runs.prev)
                                                       AND q.ingested_at <= runs.ran_at) AS diff_requests,
       rows_weather,
       CAST((SELECT count(*) FROM observations_raw o WHERE (runs.prev IS NULL OR o.ingested_at > runs.prev)
                                                     AND o.ingested_at <= runs.ran_at) AS BIGINT)
         AS raw_observations,
       rows_weather - (SELECT count(*) FROM observations_raw o
                       WHERE (runs.prev IS NULL OR o.ingested_at > runs.prev)
                         AND o.ingested_at <= runs.ran_at) AS diff_observations
FROM runs"""

QUARANTINE_REJECTED_REQUESTS_SQL = r"""
WITH ranked AS (
    SELECT ingest_id, unique_key, created_date,
           row_number() OVER (PARTITION BY unique_key ORDER BY ingested_at DESC, ingest_id DESC) AS rn
    FROM requests_raw),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(created_date,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?)?')
                   THEN try_cast(created_date AS TIMESTAMP) END AS created_at
    FROM ranked),
reasons AS (
    SELECT ingest_id, unique_key,
           CASE WHEN unique_key IS NULL THEN 'NO_KEY'
                WHEN rn > 1 THEN 'SUPERSEDED'
                WHEN created_at IS NULL THEN 'BAD_CREATED_DATE'
                WHEN created_at < TIMESTAMP '2024-08-01 00:00:00' THEN 'BEFORE_SCOPE' END AS reason
    FROM typed)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

FLAG_SUSPECT_DATES_SQL = r"""
WITH typed AS (
    SELECT ingest_id, unique_key, created_date,
           CASE WHEN regexp_full_match(created_date,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?)?')
                THEN try_cast(created_date AS TIMESTAMP) END AS created_at
    FROM requests_raw WHERE created_date IS NOT NULL AND created_date <> '')
SELECT ingest_id, unique_key, created_date,
       CASE WHEN created_at IS NULL THEN 'UNPARSEABLE_DATE' ELSE 'FUTURE_DATE' END AS flag
FROM typed
WHERE created_at IS NULL OR created_at > TIMESTAMP '2025-01-04 05:00:00' + INTERVAL 1 DAY"""


def _publish_report(spark: SparkSession, df: DataFrame, table: str, warehouse: str | None) -> DataFrame:
    root = warehouse or f"{shared_dir(spark)}/warehouse"
    publish_snapshot(df, root, table)
    return read_current(spark, root, table)


def mart_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the daily mart."""
    return quality_ops.mart_row_count(inputs.mart(spark, data_dir))


def weather_join_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of mart rows that found weather."""
    return quality_ops.weather_join_rate(inputs.mart(spark, data_dir))


def unmatched_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows without temperature per borough and day."""
    return quality_ops.unmatched_by_day(inputs.mart(spark, data_dir))


def first_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty earliest borough-days with unmatched weather."""
    return quality_ops.first_unmatched(inputs.mart(spark, data_dir))


def unknown_borough_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of staged complaints with an unknown borough."""
    return quality_ops.unknown_borough_rate(inputs.staged(spark, data_dir))


def clean_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that survive staging."""
    return quality_ops.clean_row_count(inputs.staged(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Quality measures against their targets, written as the ``quality_report`` table."""
    report = quality_ops.quality_report(inputs.mart(spark, data_dir))
    return _publish_report(spark, report, "quality_report", warehouse)


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most recent logged runs."""
    return quality_ops.recent_runs(inputs.run_log(spark, data_dir))


def last_run_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest logged run as display text."""
    return measures.last_pipeline_run(inputs.run_log(spark, data_dir), session_timezone(spark))


def load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row health summary of loads, join rate and clean rows."""
    return quality_ops.load_health(inputs.run_log(spark, data_dir), inputs.mart(spark, data_dir),
                                   session_timezone(spark))


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported counts of each logged run against the raw rows loaded in its window."""
    return quality_ops.run_reconciliation(inputs.run_log(spark, data_dir),
                                          inputs.requests_raw(spark, data_dir),
                                          inputs.observations_raw(spark, data_dir))


def quarantine_rejected_requests(spark: SparkSession, data_dir: str, preset: Preset = DEFAULT,
                                 warehouse: str | None = None) -> DataFrame:
    """Raw rows left out of staging with their reason, written as the ``quarantine`` table."""
    rejected = quality_ops.quarantine_rejected_requests(inputs.requests_raw(spark, data_dir), preset)
    return _publish_report(spark, rejected, "quarantine_requests", warehouse)


def flag_suspect_dates(spark: SparkSession, data_dir: str,
                       as_of: dt.datetime = DEFAULT.as_of) -> DataFrame:
    """Raw rows with unparseable or future created dates, for review."""
    return quality_ops.flag_suspect_dates(inputs.requests_raw(spark, data_dir), as_of)
