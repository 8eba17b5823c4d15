"""Staging and mart jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.config import DEFAULT, Preset
from civicflow.operators import staging as staging_ops
from civicflow.operators import weather as weather_ops
from civicflow.plans import inputs
from civicflow.plans.oracle import with_staged
from civicflow.session import shared_dir
from civicflow.sinks.snapshots import publish_snapshot, read_current

MART_TABLE = "mart_complaints_weather"

STAGE_COMPLAINTS_SQL = with_staged("""
SELECT unique_key, created_at, closed_at, complaint_date, borough, complaint_type, zip_code,
       lat, lon, resolution_hours
FROM stg_complaints""")

LATEST_REQUEST_VERSIONS_SQL = """
SELECT ingest_id, ingested_at, unique_key, created_date, closed_date, complaint_type, descriptor,
       borough, incident_zip, latitude, longitude, agency, status, versions
FROM (SELECT *, row_number() OVER (PARTITION BY unique_key
                                   ORDER BY ingested_at DESC, ingest_id DESC) AS rn,
             count(*) OVER (PARTITION BY unique_key) AS versions
      FROM requests_raw WHERE unique_key IS NOT NULL)
WHERE rn = 1"""

STAGE_WEATHER_LATEST_MEAN_SQL = r"""
WITH labelled AS (
    SELECT s.station_name AS borough, o.station_id,
           CASE WHEN regexp_full_match(o.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(o.date AS DATE) END AS obs_date,
           o.datatype, o.value, o.ingested_at, o.ingest_id
    FROM observations_raw o JOIN stations s ON o.station_id = s.station_id
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, obs_date, datatype
                                     ORDER BY ingested_at DESC, ingest_id DESC) AS rn
        FROM labelled WHERE obs_date IS NOT NULL) WHERE rn = 1
),
base AS (
    SELECT borough, obs_date,
           avg(CAST(value AS DECIMAL(18,6))) FILTER (WHERE datatype = 'TMAX') AS tmax,
           avg(CAST(value AS DECIMAL(18,6))) FILTER (WHERE datatype = 'TMIN') AS tmin,
           avg(CAST(value AS DECIMAL(18,6))) FILTER (WHERE datatype = 'PRCP') AS prcp,
           avg(CAST(value AS DECIMAL(18,6))) FILTER (WHERE datatype = 'SNOW') AS snow,
           avg(CAST(value AS DECIMAL(18,6))) FILTER (WHERE datatype = 'AWND') AS awnd
    FROM latest GROUP BY borough, obs_date
),
wide AS (
    SELECT borough, obs_date, CAST(tmax AS DOUBLE) AS temp_max_c, CAST(tmin AS DOUBLE) AS temp_min_c,
           CAST(round(CAST(tmax AS DECIMAL(18,6)) * 0.5 + CAST(tmin AS DECIMAL(18,6)) * 0.5, 1)
                AS DOUBLE) AS temp_avg_c,
           CAST(prcp AS DOUBLE) AS precipitation_mm, CAST(snow AS DOUBLE) AS snowfall_mm,
           CAST(awnd AS DOUBLE) AS wind_speed_ms
    FROM base
)
SELECT * FROM wide
UNION ALL SELECT 'Bronx', obs_date, temp_max_c, temp_min_c, temp_avg_c, precipitation_mm,
                 snowfall_mm, wind_speed_ms FROM wide WHERE borough = 'Manhattan'
UNION ALL SELECT 'Brooklyn', obs_date, temp_max_c, temp_min_c, temp_avg_c, precipitation_mm,
                 snowfall_mm, wind_speed_ms FROM wide WHERE borough = 'Queens'"""


def stage_complaints(spark: SparkSession, data_dir: str, preset: Preset = DEFAULT) -> DataFrame:
    """Clean staged complaints, also exposed to SQL as the view ``stg_complaints``."""
    staged = inputs.staged(spark, data_dir, preset)
    staged.createOrReplaceTempView("stg_complaints")
    return staged


def latest_request_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest raw delivery of every request key with its delivery count."""
    return staging_ops.latest_request_versions(inputs.requests_raw(spark, data_dir))


def stage_weather(spark: SparkSession, data_dir: str, preset: Preset = DEFAULT) -> DataFrame:
    """Daily weather per borough, also exposed to SQL as the view ``stg_weather_daily``."""
    weather = inputs.weather(spark, data_dir, preset)
    weather.createOrReplaceTempView("stg_weather_daily")
    return weather


def stage_weather_latest_mean(spark: SparkSession, data_dir: str,
                              preset: Preset = DEFAULT) -> DataFrame:
    """Daily borough weather from the latest delivery of each reading, averaged over stations."""
    return weather_ops.stage_weather_latest_mean(
        inputs.observations_raw(spark, data_dir), inputs.stations(spark, data_dir), preset)


def build_mart(spark: SparkSession, data_dir: str, preset: Preset = DEFAULT,
               warehouse: str | None = None) -> DataFrame:
    """Build the daily mart and store it as a published snapshot for dashboard reads.

    ``warehouse`` is the folder holding published tables; by default a
    ``warehouse`` folder below the session's shared checkpoint folder.
    """
    root = warehouse or f"{shared_dir(spark)}/warehouse"
    publish_snapshot(inputs.mart(spark, data_dir, preset), root, MART_TABLE)
    return read_current(spark, root, MART_TABLE)


__all__ = [
    "LATEST_REQUEST_VERSIONS_SQL", "MART_TABLE", "STAGE_COMPLAINTS_SQL", "STAGE_WEATHER_LATEST_MEAN_SQL", "build_mart",
    "latest_request_versions", "stage_complaints", "stage_weather", "stage_weather_latest_mean",
]
