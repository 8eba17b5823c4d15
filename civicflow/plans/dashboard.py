"""Dashboard jobs: measures over the daily mart built from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators import measures
from civicflow.plans import inputs
from civicflow.plans.oracle import with_staged

TOTAL_COMPLAINTS_SQL = with_staged(
    "SELECT CAST(coalesce(sum(complaint_count), 0) AS BIGINT) AS total FROM mart")

DAILY_TREND_SQL = with_staged("""
SELECT complaint_date, CAST(sum(complaint_count) AS BIGINT) AS total
FROM mart GROUP BY complaint_date""")

CALENDAR_DAILY_TOTALS_SQL = with_staged("""
, daily AS (SELECT complaint_date, CAST(sum(complaint_count) AS BIGINT) AS total
            FROM mart GROUP BY complaint_date),
  calendar AS (SELECT CAST(unnest(generate_series(min(complaint_date), max(complaint_date),
                                                  INTERVAL 1 DAY)) AS DATE) AS date
               FROM mart HAVING count(*) > 0)
SELECT c.date, d.total FROM calendar c LEFT JOIN daily d ON c.date = d.complaint_date""")

ROLLING_7D_AVERAGE_SQL = with_staged("""
, daily AS (SELECT complaint_date, CAST(sum(complaint_count) AS BIGINT) AS total
            FROM mart GROUP BY complaint_date)
SELECT a.complaint_date, a.total, CAST(avg(b.total) AS DOUBLE) AS avg_7d,
       CAST(count(*) AS BIGINT) AS days_in_window
FROM daily a JOIN daily b
  ON b.complaint_date BETWEEN a.complaint_date - INTERVAL 6 DAY AND a.complaint_date
GROUP BY a.complaint_date, a.total""")

WEATHER_COMPLAINT_INDEX_SQL = with_staged("""
SELECT temp_category, CAST(sum(complaint_count) AS BIGINT) AS total,
       CAST(avg(complaint_count) AS DOUBLE) AS mean_count,
       CAST(sum(complaint_count) AS DOUBLE) / avg(complaint_count) AS weather_index
FROM mart GROUP BY temp_category""")

BAND_BASELINE_INDEX_SQL = with_staged("""
, g AS (SELECT borough, temp_category, avg(complaint_count) AS group_mean FROM mart
        GROUP BY borough, temp_category),
  b AS (SELECT temp_category, avg(complaint_count) AS band_mean FROM mart GROUP BY temp_category)
SELECT g.borough, g.temp_category, CAST(g.group_mean AS DOUBLE) AS group_mean,
       CAST(b.band_mean AS DOUBLE) AS band_mean,
       CAST(g.group_mean / b.band_mean AS DOUBLE) AS weather_index
FROM g JOIN b USING (temp_category)""")

BOROUGH_BREAKDOWN_SQL = with_staged("""
SELECT borough, CAST(sum(complaint_count) AS BIGINT) AS total,
       100.0 * sum(complaint_count) / (SELECT sum(complaint_count) FROM mart) AS pct_of_total
FROM mart GROUP BY borough""")

VOLUME_BY_TEMPERATURE_SQL = with_staged("""
SELECT temp_category, CAST(sum(complaint_count) AS BIGINT) AS total,
       CAST(count(DISTINCT (complaint_date, borough)) AS BIGINT) AS borough_days,
       CAST(sum(complaint_count) AS DOUBLE) / count(DISTINCT (complaint_date, borough)) AS per_borough_day
FROM mart GROUP BY temp_category""")

VOLUME_BY_PRECIPITATION_SQL = with_staged("""
SELECT precip_category, CAST(sum(complaint_count) AS BIGINT) AS total,
       CAST(count(DISTINCT (complaint_date, borough)) AS BIGINT) AS borough_days,
       CAST(sum(complaint_count) AS DOUBLE) / count(DISTINCT (complaint_date, borough)) AS per_borough_day
FROM mart GROUP BY precip_category""")

TYPE_MIX_BY_WEATHER_SQL = with_staged("""
SELECT temp_category, complaint_type, CAST(sum(complaint_count) AS BIGINT) AS total,
       CAST(sum(complaint_count) AS DOUBLE)
         / sum(sum(complaint_count)) OVER (PARTITION BY temp_category) AS share_in_band
FROM mart GROUP BY temp_category, complaint_type""")

_BOROUGH_DAYS = """
, bd AS (SELECT borough, complaint_date, CAST(sum(complaint_count) AS DOUBLE) AS total,
                CAST(max(temp_max_c) AS DOUBLE) AS temp_max_c,
                CAST(max(precipitation_mm) AS DOUBLE) AS precipitation_mm,
                max(precip_category) AS precip_category
         FROM mart GROUP BY borough, complaint_date)"""

WEATHER_CORRELATION_SQL = with_staged(_BOROUGH_DAYS + """
SELECT borough,
       CAST(count(temp_max_c) AS BIGINT) AS n_temp,
       CASE WHEN count(temp_max_c) >= 2 AND var_pop(CASE WHEN temp_max_c IS NOT NULL THEN total END) > 0
                 AND var_pop(temp_max_c) > 0
            THEN corr(total, temp_max_c) END AS r_temp,
       CAST(count(precipitation_mm) AS BIGINT) AS n_precip,
       CASE WHEN count(precipitation_mm) >= 2
                 AND var_pop(CASE WHEN precipitation_mm IS NOT NULL THEN total END) > 0
                 AND var_pop(precipitation_mm) > 0
            THEN corr(total, precipitation_mm) END AS r_precip
FROM bd GROUP BY borough""")

BOROUGH_RESOLUTION_SQL = with_staged("""
SELECT borough, CAST(sum(complaint_count) AS BIGINT) AS complaints,
       CAST(sum(resolved_count) AS BIGINT) AS resolved,
       CASE WHEN sum(resolved_count) > 0
            THEN CAST(sum(resolution_micros_sum) AS DOUBLE) / sum(resolved_count) / 3600000000.0 END
         AS avg_hours
FROM mart GROUP BY borough""")

DAY_OF_WEEK_PROFILE_SQL = with_staged("""
SELECT CAST(isodow(complaint_date) - 1 AS INTEGER) AS weekday, dayname(complaint_date) AS day_name,
       CAST(sum(complaint_count) AS BIGINT) AS total,
       CAST(count(DISTINCT complaint_date) AS BIGINT) AS days,
       CAST(sum(complaint_count) AS DOUBLE) / count(DISTINCT complaint_date) AS avg_per_day
FROM mart GROUP BY 1, 2""")

TYPE_BOROUGH_MATRIX_SQL = with_staged("""
SELECT complaint_type,
       CAST(coalesce(sum(complaint_count) FILTER (WHERE borough = 'Manhattan'), 0) AS BIGINT) AS manhattan,
       CAST(coalesce(sum(complaint_count) FILTER (WHERE borough = 'Bronx'), 0) AS BIGINT) AS bronx,
       CAST(coalesce(sum(complaint_count) FILTER (WHERE borough = 'Brooklyn'), 0) AS BIGINT) AS brooklyn,
       CAST(coalesce(sum(complaint_count) FILTER (WHERE borough = 'Queens'), 0) AS BIGINT) AS queens,
       CAST(coalesce(sum(complaint_count) FILTER (WHERE borough = 'Staten Island'), 0) AS BIGINT)
         AS staten_island,
       CAST(sum(complaint_count) AS BIGINT) AS total
FROM mart WHERE borough IN ('Manhattan', 'Bronx', 'Brooklyn', 'Queens', 'Staten Island')
GROUP BY complaint_type""")

SLOWEST_TYPES_SQL = with_staged("""
, t AS (SELECT complaint_type, CAST(sum(resolved_count) AS BIGINT) AS resolved,
               CAST(sum(resolution_micros_sum) AS DOUBLE) / sum(resolved_count) / 3600000000.0 AS avg_hours
        FROM mart WHERE complaint_type IS NOT NULL GROUP BY complaint_type
        HAVING sum(resolved_count) > 0)
SELECT CAST(row_number() OVER (ORDER BY avg_hours DESC, complaint_type) AS INTEGER) AS rank,
       complaint_type, resolved, avg_hours
FROM t ORDER BY avg_hours DESC, complaint_type LIMIT 10""")

TOP_TYPE_PER_BOROUGH_SQL = with_staged("""
, t AS (SELECT borough, complaint_type, CAST(sum(complaint_count) AS BIGINT) AS total
        FROM mart WHERE complaint_type IS NOT NULL GROUP BY borough, complaint_type),
  r AS (SELECT *, row_number() OVER (PARTITION BY borough ORDER BY total DESC, complaint_type) AS rn,
               sum(total) OVER (PARTITION BY borough) AS bt FROM t)
SELECT borough, complaint_type, total, CAST(total AS DOUBLE) / bt AS share FROM r WHERE rn = 1""")

MONTHLY_TREND_BY_BOROUGH_SQL = with_staged("""
SELECT CAST(date_trunc('month', complaint_date) AS DATE) AS month, borough,
       CAST(sum(complaint_count) AS BIGINT) AS total, CAST(sum(resolved_count) AS BIGINT) AS resolved,
       CASE WHEN sum(resolved_count) > 0
            THEN CAST(sum(resolution_micros_sum) AS DOUBLE) / sum(resolved_count) / 3600000000.0 END
         AS avg_hours
FROM mart GROUP BY 1, 2""")

PRECIP_UPLIFT_BY_BOROUGH_SQL = with_staged(_BOROUGH_DAYS + """
, m AS (SELECT borough, avg(total) AS borough_mean FROM bd GROUP BY borough)
SELECT bd.borough, precip_category, CAST(count(*) AS BIGINT) AS days,
       CAST(avg(total) AS DOUBLE) AS mean_total, CAST(any_value(m.borough_mean) AS DOUBLE) AS borough_mean,
       CAST(avg(total) / any_value(m.borough_mean) AS DOUBLE) AS uplift
FROM bd JOIN m USING (borough) GROUP BY bd.borough, precip_category""")


def total_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline number of staged complaints."""
    return measures.total_complaints(inputs.mart(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide complaints per day."""
    return measures.daily_trend(inputs.mart(spark, data_dir))


def calendar_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals on a gap-free calendar."""
    return measures.calendar_daily_totals(inputs.mart(spark, data_dir))


def rolling_7d_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling mean of daily totals over days with data."""
    return measures.rolling_7d_average(inputs.mart(spark, data_dir))


def weather_complaint_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's weather complaint index per temperature band, as written."""
    return measures.weather_complaint_index(inputs.mart(spark, data_dir))


def band_baseline_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough volume in a band relative to the band's city-wide mean row volume."""
    return measures.band_baseline_index(inputs.mart(spark, data_dir))


def borough_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints and share of the city total per borough."""
    return measures.borough_breakdown(inputs.mart(spark, data_dir))


def volume_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per temperature band and per borough-day in the band."""
    return measures.volume_by_temperature(inputs.mart(spark, data_dir))


def volume_by_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per rainfall band and per borough-day in the band."""
    return measures.volume_by_precipitation(inputs.mart(spark, data_dir))


def type_mix_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint-type shares within each temperature band."""
    return measures.type_mix_by_weather(inputs.mart(spark, data_dir))


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough, correlation of daily volume with temperature and rainfall."""
    return measures.weather_correlation(inputs.mart(spark, data_dir))


def borough_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean resolution hours per borough, weighted by resolved complaints."""
    return measures.borough_resolution(inputs.mart(spark, data_dir))


def day_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints by weekday."""
    return measures.day_of_week_profile(inputs.mart(spark, data_dir))


def type_borough_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint types by the five named boroughs."""
    return measures.type_borough_matrix(inputs.mart(spark, data_dir))


def slowest_types(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k complaint types slowest to resolve."""
    return measures.slowest_types(inputs.mart(spark, data_dir), k)


def top_type_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent complaint type of each borough."""
    return measures.top_type_per_borough(inputs.mart(spark, data_dir))


def monthly_trend_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume and mean resolution per borough."""
    return measures.monthly_trend_by_borough(inputs.mart(spark, data_dir))


def precip_uplift_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume uplift of each rainfall band over a borough's average day."""
    return measures.precip_uplift_by_borough(inputs.mart(spark, data_dir))
