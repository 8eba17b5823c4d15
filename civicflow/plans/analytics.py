"""Analysis jobs: approximate counts, quantiles, heavy hitters, weather models and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators import analytics as analytics_ops
from civicflow.plans import inputs
from civicflow.plans.oracle import STAGED_COMPLAINTS_CTE, with_staged

# Exact distinct keys per creation day; the job's estimate must stay within 10% of it.
EXACT_DISTINCT_REQUESTS_PER_DAY_SQL = r"""
SELECT CAST(try_cast(created_date AS TIMESTAMP) AS DATE) AS created_date,
       CAST(count(DISTINCT unique_key) AS BIGINT) AS exact_keys
FROM requests_raw
WHERE unique_key IS NOT NULL
  AND regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?)?')
  AND try_cast(created_date AS TIMESTAMP) IS NOT NULL
GROUP BY 1"""

# Sorted resolution hours per type, for checking the rank error of the quantile sketch.
RESOLUTION_HOURS_BY_TYPE_SQL = with_staged("""
SELECT complaint_type, list(resolution_hours ORDER BY resolution_hours) AS hours
FROM stg_complaints WHERE resolution_hours IS NOT NULL GROUP BY complaint_type""")

FREQUENT_TYPES_PER_BOROUGH_SQL = with_staged("""
, c AS (SELECT borough, complaint_type, count(*) AS n FROM stg_complaints
        WHERE complaint_type IS NOT NULL GROUP BY borough, complaint_type),
  s AS (SELECT *, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY borough) AS share FROM c)
SELECT borough, complaint_type, CAST(n AS BIGINT) AS est_count, share AS est_share
FROM s WHERE share >= 0.05""")

WEATHER_EFFECT_REGRESSION_SQL = with_staged("""
, bd AS (SELECT borough, complaint_date, CAST(sum(complaint_count) AS DOUBLE) AS y,
                CAST(max(temp_max_c) AS DOUBLE) AS x1, CAST(max(precipitation_mm) AS DOUBLE) AS x2
         FROM mart GROUP BY borough, complaint_date),
  m AS (SELECT borough,
               count(*) FILTER (WHERE x1 IS NOT NULL AND x2 IS NOT NULL) AS n,
               covar_pop(x1, x1) FILTER (WHERE x1 IS NOT NULL AND x2 IS NOT NULL) AS c11,
               covar_pop(x2, x2) FILTER (WHERE x1 IS NOT NULL AND x2 IS NOT NULL) AS c22,
               covar_pop(x1, x2) FILTER (WHERE x1 IS NOT NULL AND x2 IS NOT NULL) AS c12,
               covar_pop(x1, y) FILTER (WHERE x1 IS NOT NULL AND x2 IS NOT NULL) AS c1y,
               covar_pop(x2, y) FILTER (WHERE x1 IS NOT NULL AND x2 IS NOT NULL) AS c2y,
               covar_pop(y, y) FILTER (WHERE x1 IS NOT NULL AND x2 IS NOT NULL) AS cyy,
               avg(y) FILTER (WHERE x1 IS NOT NULL AND x2 IS NOT NULL) AS my,
               avg(x1) FILTER (WHERE x1 IS NOT NULL AND x2 IS NOT NULL) AS m1,
               avg(x2) FILTER (WHERE x1 IS NOT NULL AND x2 IS NOT NULL) AS m2
        FROM bd GROUP BY borough),
  f AS (SELECT *, (c22 * c1y - c12 * c2y) / (c11 * c22 - c12 * c12) AS b1,
                  (c11 * c2y - c12 * c1y) / (c11 * c22 - c12 * c12) AS b2,
               n >= 4 AND c11 > 0 AND c22 > 0 AND abs(c11 * c22 - c12 * c12) > 1e-9 * c11 * c22 AS ok
        FROM m)
SELECT borough, CAST(n AS BIGINT) AS n_days,
       CASE WHEN ok THEN my - b1 * m1 - b2 * m2 END AS intercept,
       CASE WHEN ok THEN b1 END AS coef_temp, CASE WHEN ok THEN b2 END AS coef_precip,
       CASE WHEN ok AND cyy > 0 THEN 1 - (cyy - b1 * c1y - b2 * c2y) / cyy END AS r2
FROM f""")

TYPE_TEMPERATURE_CORRELATION_SQL = f"""
WITH {STAGED_COMPLAINTS_CTE},
span AS (SELECT min(complaint_date) AS lo, max(complaint_date) AS hi FROM stg_complaints),
pop AS (SELECT w.borough, w.obs_date, CAST(w.temp_max_c AS DOUBLE) AS t FROM stg_weather_daily w, span
        WHERE w.temp_max_c IS NOT NULL AND w.borough <> 'Unknown' AND w.obs_date BETWEEN span.lo AND span.hi),
types AS (SELECT DISTINCT complaint_type FROM stg_complaints WHERE complaint_type IS NOT NULL),
grid AS (SELECT t.complaint_type, p.borough, p.obs_date, p.t FROM types t, pop p),
counts AS (SELECT complaint_type, borough, complaint_date, count(*) AS c FROM stg_complaints
           WHERE complaint_type IS NOT NULL GROUP BY ALL),
filled AS (SELECT g.complaint_type, g.t, CAST(coalesce(c.c, 0) AS DOUBLE) AS c FROM grid g
           LEFT JOIN counts c ON c.complaint_type = g.complaint_type AND c.borough = g.borough
                              AND c.complaint_date = g.obs_date)
SELECT ty.complaint_type, CAST(coalesce(count(f.t), 0) AS BIGINT) AS n_days,
       CAST(coalesce(sum(f.c), 0) AS BIGINT) AS complaints,
       CASE WHEN count(f.t) >= 2 AND var_pop(f.c) > 0 AND var_pop(f.t) > 0 THEN corr(f.c, f.t) END AS r_temp
FROM types ty LEFT JOIN filled f ON f.complaint_type = ty.complaint_type
GROUP BY ty.complaint_type"""

OPEN_BACKLOG_BY_DAY_SQL = with_staged("""
, days AS (SELECT CAST(unnest(generate_series(min(complaint_date), max(complaint_date), INTERVAL 1 DAY))
                       AS DATE) AS date FROM stg_complaints HAVING count(*) > 0),
  boroughs AS (SELECT DISTINCT borough FROM stg_complaints)
SELECT d.date, b.borough,
       CAST((SELECT count(*) FROM stg_complaints s WHERE s.borough = b.borough
             AND s.complaint_date = d.date) AS BIGINT) AS opened,
       CAST((SELECT count(*) FROM stg_complaints s WHERE s.borough = b.borough
             AND s.created_at < d.date + INTERVAL 1 DAY
             AND (s.closed_at IS NULL OR s.closed_at >= d.date + INTERVAL 1 DAY)) AS BIGINT) AS open
FROM days d, boroughs b""")


def approx_distinct_requests_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct request keys per creation day over all raw deliveries."""
    return analytics_ops.approx_distinct_requests_per_day(inputs.requests_raw(spark, data_dir))


def resolution_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of resolution hours per complaint type."""
    return analytics_ops.resolution_hours_quantiles(inputs.staged(spark, data_dir))


def frequent_types_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint types making up at least five percent of a borough's complaints."""
    return analytics_ops.frequent_types_per_borough(inputs.staged(spark, data_dir))


def weather_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough, a linear model of daily volume on temperature and rainfall."""
    return analytics_ops.weather_effect_regression(inputs.mart(spark, data_dir))


def type_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complaint type, correlation of borough-day counts with maximum temperature."""
    return analytics_ops.type_temperature_correlation(inputs.staged(spark, data_dir),
                                                      inputs.weather(spark, data_dir))


def open_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints opened and still open at the end of each day per borough."""
    return analytics_ops.open_backlog_by_day(inputs.staged(spark, data_dir))
