"""Jobs that follow complaints over time and fill in what the feeds leave out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.config import DEFAULT, Preset
from civicflow.operators import filling, incidents, lifecycle
from civicflow.operators.mart import daily_mart
from civicflow.operators.staging import stage_complaints
from civicflow.operators.weather import stage_weather_latest_mean
from civicflow.plans import inputs
from civicflow.plans.oracle import with_staged
from civicflow.session import shared_dir
from civicflow.sinks.files import stored
from civicflow.sinks.snapshots import publish_snapshot

FILLED_MART = "mart_with_filled_boroughs"
FILLED_WEATHER = "weather_with_estimates"
FIRST_READING, LAST_READING = dt.date(2024, 6, 1), dt.date(2025, 1, 1)

TIME_TO_CLOSE_CURVES_SQL = with_staged("""
, lasting AS (
    SELECT s.complaint_type, s.closed_at IS NOT NULL AS closed,
           date_diff('microsecond', s.created_at, coalesce(s.closed_at, v.ingested_at AT TIME ZONE 'America/New_York')) AS t
    FROM stg_complaints s JOIN latest_versions v USING (unique_key)),
ended AS (SELECT a.complaint_type, a.t, count(*) FILTER (WHERE a.closed) AS d,
                 (SELECT count(*) FROM lasting b WHERE b.complaint_type IS NOT DISTINCT FROM a.complaint_type AND b.t >= a.t) AS n
          FROM lasting a WHERE a.t > 0 GROUP BY a.complaint_type, a.t),
days AS (SELECT complaint_type, CAST(day AS INT) AS day, day * 86400000000 AS until
         FROM (SELECT DISTINCT complaint_type FROM lasting), range(1, 91) AS r(day))
SELECT complaint_type, day,
       (SELECT count(*) FROM lasting l WHERE l.complaint_type IS NOT DISTINCT FROM days.complaint_type AND l.t >= until) AS at_risk,
       (SELECT count(*) FROM lasting l WHERE l.complaint_type IS NOT DISTINCT FROM days.complaint_type AND l.closed AND l.t > 0 AND l.t <= until) AS closed,
       coalesce((SELECT product(1 - d / n) FROM ended e WHERE e.complaint_type IS NOT DISTINCT FROM days.complaint_type AND e.t <= until), 1) AS open_share
FROM days WHERE at_risk > 0""")

DAILY_COUNT_REVISIONS_SQL = """
WITH known AS (
    SELECT run_id, ran_at, created_date, borough
    FROM run_log JOIN requests_raw ON ingested_at <= ran_at AND unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, unique_key ORDER BY ingested_at DESC, ingest_id DESC) = 1),
figures AS (
    SELECT run_id, CAST(%CREATED% AS DATE) AS complaint_date, %BOROUGH% AS borough, count(*) AS complaints
    FROM known WHERE %CREATED% >= TIMESTAMP '2024-08-01' GROUP BY ALL),
every AS (
    SELECT run_id, ran_at, complaint_date, borough, coalesce(complaints, 0) AS complaints
    FROM run_log CROSS JOIN (SELECT DISTINCT complaint_date, borough FROM figures) LEFT JOIN figures USING (run_id, complaint_date, borough))
SELECT run_id, complaint_date, borough, complaints,
       complaints - lag(complaints, 1, 0) OVER (PARTITION BY complaint_date, borough ORDER BY ran_at, run_id) AS change
FROM every QUALIFY change <> 0""".replace(
    "%CREATED%", r"CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?)?')"
                 " THEN try_cast(created_date AS TIMESTAMP) END").replace(
    "%BOROUGH%", "CASE upper(trim(borough, ' ')) " + " ".join(
        f"WHEN '{alias}' THEN '{name}'" for alias, name in DEFAULT.borough_aliases.items()) + " ELSE 'Unknown' END")

FILL_UNKNOWN_BOROUGHS_SQL = with_staged("""
, placed AS (SELECT *, floor(CAST(lat AS DECIMAL(38,15)) * 100) AS y, floor(CAST(lon AS DECIMAL(38,15)) * 100) AS x FROM stg_complaints),
unknown AS (SELECT * FROM placed WHERE borough = 'Unknown'),
evidence AS (
    SELECT u.unique_key, 'zip' AS source, p.borough FROM unknown u JOIN placed p ON p.zip_code = u.zip_code AND p.borough <> 'Unknown'
    UNION ALL
    SELECT u.unique_key, 'area', p.borough FROM unknown u JOIN placed p ON p.y = u.y AND p.x = u.x AND p.borough <> 'Unknown'),
votes AS (SELECT unique_key, source, borough, count(*) AS votes, count(*) / sum(count(*)) OVER (PARTITION BY unique_key, source) AS share
          FROM evidence GROUP BY unique_key, source, borough),
best AS (SELECT * FROM votes QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY source DESC, votes DESC, borough) = 1)
SELECT u.unique_key, coalesce(b.borough, 'Unknown') AS filled_borough, source, coalesce(votes, 0) AS votes, share
FROM unknown u LEFT JOIN best b USING (unique_key)""")


def daily_count_revisions(spark: SparkSession, data_dir: str, preset: Preset = DEFAULT) -> DataFrame:
    """How each day's complaints per borough changed from run to run, to see when its figures are final."""
    return lifecycle.daily_count_revisions(inputs.requests_raw(spark, data_dir), inputs.run_log(spark, data_dir), preset)


def time_to_close_curves(spark: SparkSession, data_dir: str, preset: Preset = DEFAULT) -> DataFrame:
    """Share of each type's complaints still open after 1 to 90 days, those never seen closed included."""
    staged = stage_complaints(inputs.requests_raw(spark, data_dir), preset, carried=["ingested_at"])
    return lifecycle.time_to_close(staged, spark.conf.get("spark.sql.session.timeZone"))


def fill_unknown_boroughs(spark: SparkSession, data_dir: str, preset: Preset = DEFAULT, warehouse: str | None = None) -> DataFrame:
    """Give complaints of unknown borough the likeliest one, and publish a mart that counts them there.

    The mart is the table ``mart_with_filled_boroughs`` below ``warehouse``, by default a folder below the shared one.
    """
    filled = stored(filling.fill_boroughs(stored(inputs.staged(spark, data_dir, preset), "staged-complaints")), "filled-boroughs")
    mart = daily_mart(filled.withColumn("borough", F.col("filled_borough")), inputs.weather(spark, data_dir, preset))
    publish_snapshot(mart, warehouse or f"{shared_dir(spark)}/warehouse", FILLED_MART)
    return filled.filter("borough = 'Unknown'").select("unique_key", "filled_borough", "source", "votes", "share")


def fill_station_gaps(spark: SparkSession, data_dir: str, first: dt.date = FIRST_READING, last: dt.date = LAST_READING,
                      preset: Preset = DEFAULT, warehouse: str | None = None) -> DataFrame:
    """Readings of the configured stations beside estimates from other stations, and daily weather without the gaps.

    The weather is published as ``weather_with_estimates``, where the filled mart goes as well.
    """
    observations, stations = inputs.observations_raw(spark, data_dir), inputs.stations(spark, data_dir)
    estimates = stored(filling.estimate_readings(observations, stations, first, last), "estimated-readings")
    weather = stage_weather_latest_mean(filling.with_estimates(observations, estimates), stations, preset)
    publish_snapshot(weather, warehouse or f"{shared_dir(spark)}/warehouse", FILLED_WEATHER)
    return estimates


def group_incident_reports(spark: SparkSession, data_dir: str, distance: Decimal = incidents.DISTANCE, hours: int = incidents.HOURS) -> DataFrame:
    """The incident that each complaint reports, so that many reports of one burst main count once."""
    return incidents.incident_reports(inputs.staged(spark, data_dir), distance, hours)
