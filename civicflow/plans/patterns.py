"""Jobs on how requests change and where, when and why complaints pile up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from civicflow.config import DEFAULT, Preset
from civicflow.operators import patterns as pattern_ops
from civicflow.operators.forecast import forecast_daily_volume as forecast_volume
from civicflow.operators.history import change_history, tracked_values
from civicflow.plans import inputs
from civicflow.plans.oracle import FEED_TIMESTAMP_SQL, TITLE_CASE_SQL, with_staged

FIRST_FORECAST = dt.date(2024, 12, 4)
FORECAST_DAYS = 28

REQUEST_CHANGE_HISTORY_SQL = f"""
WITH tracked AS (
    SELECT unique_key, ingested_at, ingest_id, upper(trim(status, ' ')) AS status,
           CASE WHEN regexp_full_match(closed_date, {FEED_TIMESTAMP_SQL}) THEN try_cast(closed_date AS TIMESTAMP) END AS closed_at,
           CASE upper(trim(borough, ' '))
                {' '.join(f"WHEN '{alias}' THEN '{name}'" for alias, name in DEFAULT.borough_aliases.items())} ELSE 'Unknown' END AS borough,
           {TITLE_CASE_SQL} AS complaint_type
    FROM requests_raw WHERE unique_key IS NOT NULL),
compared AS (
    SELECT *, lag(ingest_id) OVER w IS NULL OR (status, closed_at, borough, complaint_type) IS DISTINCT FROM
           lag((status, closed_at, borough, complaint_type)) OVER w AS starts
    FROM tracked WINDOW w AS (PARTITION BY unique_key ORDER BY ingested_at, ingest_id)),
numbered AS (
    SELECT *, CAST(count(*) FILTER (WHERE starts) OVER (PARTITION BY unique_key ORDER BY ingested_at, ingest_id) AS BIGINT) AS version FROM compared)
SELECT unique_key, version, min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER (PARTITION BY unique_key ORDER BY version) AS valid_to, count(*) AS deliveries,
       status, closed_at, borough, complaint_type
FROM numbered GROUP BY unique_key, version, status, closed_at, borough, complaint_type"""

COMPLAINT_HOTSPOTS_SQL = with_staged("""
, counts AS (SELECT coalesce(complaint_type, '(none)') AS complaint_type, CAST(floor(CAST(lat AS DECIMAL(38,15)) * 100) AS INT) AS y,
                    CAST(floor(CAST(lon AS DECIMAL(38,15)) * 100) AS INT) AS x,
                    count(*) AS n FROM stg_complaints WHERE lat IS NOT NULL GROUP BY ALL),
cells AS (SELECT DISTINCT y, x FROM counts),
near AS (SELECT a.y, a.x, b.y AS ny, b.x AS nx FROM cells a JOIN cells b ON abs(a.y - b.y) <= 1 AND abs(a.x - b.x) <= 1),
every AS (SELECT t.complaint_type, c.y, c.x, coalesce(n, 0) AS n
          FROM (SELECT DISTINCT complaint_type FROM counts) t CROSS JOIN cells c LEFT JOIN counts USING (complaint_type, y, x)),
level AS (SELECT complaint_type, avg(n) AS m, stddev_pop(n) AS s, count(*) AS cells FROM every GROUP BY complaint_type),
around AS (SELECT e.complaint_type, near.y, near.x, sum(e.n) AS nearby, count(*) AS k
           FROM near JOIN every e ON e.y = near.ny AND e.x = near.nx GROUP BY ALL)
SELECT nullif(complaint_type, '(none)') AS complaint_type, CAST(y / 100.0 AS DECIMAL(5,2)) AS south, CAST(x / 100.0 AS DECIMAL(5,2)) AS west,
       n AS complaints, CAST(nearby AS BIGINT) AS nearby,
       CASE WHEN cells > 1 AND s > 0 AND cells > k THEN (nearby - k * m) / (s * sqrt((cells * k - k * k) / (cells - 1))) END AS z_score
FROM counts JOIN around USING (complaint_type, y, x) JOIN level USING (complaint_type)""")


COMPLAINT_SURGES_SQL = with_staged("""
, daily AS (SELECT complaint_type, borough, complaint_date, count(*) AS n FROM stg_complaints WHERE complaint_type IS NOT NULL GROUP BY ALL),
levels AS (
    SELECT d.*, (SELECT coalesce(sum(b.n), 0) FROM daily b WHERE b.complaint_type = d.complaint_type AND b.borough = d.borough
                 AND b.complaint_date BETWEEN d.complaint_date - 28 AND d.complaint_date - 1) AS s,
           (SELECT coalesce(sum(b.n * b.n), 0) FROM daily b WHERE b.complaint_type = d.complaint_type AND b.borough = d.borough
            AND b.complaint_date BETWEEN d.complaint_date - 28 AND d.complaint_date - 1) AS q
    FROM daily d WHERE n >= 5 AND complaint_date >= (SELECT min(complaint_date) FROM stg_complaints) + 28)
SELECT complaint_type, l.borough, complaint_date, n AS complaints, s / 28 AS usual, sqrt(q / 28 - (s / 28) * (s / 28)) AS spread,
       n - s / 28 AS excess, temp_max_c, precipitation_mm
FROM levels l LEFT JOIN stg_weather_daily w ON w.borough = l.borough AND w.obs_date = l.complaint_date
WHERE 28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s)""")

RAIN_AFTERMATH_BY_TYPE_SQL = with_staged("""
, wet AS (SELECT borough, obs_date FROM stg_weather_daily WHERE precipitation_mm > 5),
population AS (
    SELECT w.borough, w.obs_date, w.obs_date - (SELECT max(obs_date) FROM wet WHERE wet.borough = w.borough AND wet.obs_date <= w.obs_date) AS since
    FROM stg_weather_daily w WHERE precipitation_mm IS NOT NULL
     AND obs_date BETWEEN (SELECT min(complaint_date) FROM stg_complaints) AND (SELECT max(complaint_date) FROM stg_complaints)),
types AS (SELECT DISTINCT complaint_type FROM stg_complaints WHERE complaint_type IS NOT NULL),
counts AS (
    SELECT t.complaint_type, since, count(s.unique_key) AS n
    FROM types t CROSS JOIN population p LEFT JOIN stg_complaints s
      ON s.complaint_type = t.complaint_type AND s.borough = p.borough AND s.complaint_date = p.obs_date
    GROUP BY t.complaint_type, p.borough, p.obs_date, since),
dry AS (SELECT complaint_type, avg(n) FILTER (WHERE since IS NULL OR since > 7) AS dry_mean FROM counts GROUP BY complaint_type)
SELECT complaint_type, CAST(since AS INT) AS days_since_rain, count(*) AS days, avg(n) AS mean_count, any_value(dry_mean) AS dry_mean,
       avg(n) / nullif(any_value(dry_mean), 0) AS uplift
FROM counts JOIN dry USING (complaint_type) WHERE since BETWEEN 0 AND 7 GROUP BY complaint_type, since""")


def request_change_history(spark: SparkSession, data_dir: str, preset: Preset = DEFAULT) -> DataFrame:
    """Each request's versions: what its status, close time, borough and type were, and from when to when."""
    return change_history(tracked_values(inputs.requests_raw(spark, data_dir), preset.borough_aliases))


def complaint_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells where a complaint type clusters, with a score against its city-wide level."""
    return pattern_ops.complaint_hotspots(inputs.staged(spark, data_dir))


def complaint_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a complaint type ran far above its usual level in a borough, with that day's weather."""
    return pattern_ops.complaint_surges(inputs.staged(spark, data_dir), inputs.weather(spark, data_dir))


def rain_aftermath_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each complaint type rises on the days after rain."""
    return pattern_ops.rain_aftermath(inputs.staged(spark, data_dir), inputs.weather(spark, data_dir))


def forecast_daily_volume(spark: SparkSession, data_dir: str, first: dt.date = FIRST_FORECAST, days: int = FORECAST_DAYS,
                          preset: Preset = DEFAULT) -> DataFrame:
    """Forecast of each borough's daily complaints, beside what came and the plain mean of the past."""
    since = dt.date.fromisoformat(str(preset.min_created)[:10])
    return forecast_volume(inputs.staged(spark, data_dir, preset), inputs.weather(spark, data_dir, preset), first, days, since)
