"""Audit jobs over the raw feeds and landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.config import DEFAULT, Preset
from civicflow.operators import audits as audit_ops
from civicflow.plans import inputs
from civicflow.plans.oracle import with_staged
from civicflow.session import session_timezone

_FEED_TS = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?)?'"

BOROUGH_SPELLING_AUDIT_SQL = """
SELECT borough AS raw_borough,
       CASE upper(trim(borough, ' '))
            WHEN 'MANHATTAN' THEN 'Manhattan' WHEN 'MN' THEN 'Manhattan'
            WHEN 'BRONX' THEN 'Bronx' WHEN 'BX' THEN 'Bronx'
            WHEN 'BROOKLYN' THEN 'Brooklyn' WHEN 'BK' THEN 'Brooklyn'
            WHEN 'QUEENS' THEN 'Queens' WHEN 'QN' THEN 'Queens'
            WHEN 'STATEN ISLAND' THEN 'Staten Island' WHEN 'SI' THEN 'Staten Island'
            ELSE 'Unknown' END AS borough,
       CAST(count(*) AS BIGINT) AS rows
FROM requests_raw GROUP BY borough"""

COMPLAINT_TYPE_VARIANTS_SQL = r"""
WITH n AS (
    SELECT complaint_type AS raw,
           CASE WHEN complaint_type IS NOT NULL THEN array_to_string(list_transform(
               regexp_extract_all(trim(complaint_type, ' '), '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'),
               lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{Nd}]')
                              THEN upper(substring(x, 1, 1)) || lower(substring(x, 2)) ELSE x END), '')
           END AS complaint_type
    FROM requests_raw)
SELECT complaint_type, CAST(count(DISTINCT raw) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS rows
FROM n GROUP BY complaint_type"""

LOCATION_VALIDITY_BY_BOROUGH_SQL = with_staged("""
SELECT borough, CAST(count(*) AS BIGINT) AS complaints, CAST(count(zip_code) AS BIGINT) AS valid_zip,
       CAST(count(lat) AS BIGINT) AS valid_coords
FROM stg_complaints GROUP BY borough""")

DELIVERY_VERSIONS_PROFILE_SQL = """
WITH k AS (SELECT unique_key, count(*) AS versions FROM requests_raw
           WHERE unique_key IS NOT NULL GROUP BY unique_key)
SELECT CAST(versions AS BIGINT) AS versions, CAST(count(*) AS BIGINT) AS keys,
       CAST(sum(versions) AS BIGINT) AS rows
FROM k GROUP BY versions"""

LATE_ARRIVALS_BY_DAY_SQL = f"""
WITH firsts AS (
    SELECT unique_key,
           arg_min_null(created_date, (ingested_at, ingest_id)) AS created_date,
           min(ingested_at) AS first_ingested
    FROM requests_raw WHERE unique_key IS NOT NULL GROUP BY unique_key),
typed AS (
    SELECT CASE WHEN regexp_full_match(created_date, {_FEED_TS})
                THEN try_cast(created_date AS TIMESTAMP) END AS created,
           timezone('America/New_York', first_ingested) AS first_ny
    FROM firsts)
SELECT CAST(created AS DATE) AS created_date, CAST(count(*) AS BIGINT) AS keys,
       CAST(count(*) FILTER (WHERE date_diff('microsecond', created, first_ny) / 3600000000.0 > 48)
            AS BIGINT) AS late_keys,
       max(date_diff('microsecond', created, first_ny) / 3600000000.0) AS max_lag_hours
FROM typed WHERE created IS NOT NULL GROUP BY 1"""

STATION_COVERAGE_GAPS_SQL = r"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-06-01', DATE '2025-01-01', INTERVAL 1 DAY))
                          AS DATE) AS obs_date),
types AS (SELECT unnest(['TMAX', 'TMIN', 'PRCP']) AS datatype),
grid AS (SELECT s.station_id, s.station_name AS borough, d.obs_date, t.datatype
         FROM stations s, days d, types t),
have AS (SELECT DISTINCT station_id, date, datatype FROM observations_raw WHERE value IS NOT NULL)
SELECT g.station_id, g.borough, g.obs_date, g.datatype FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.station_id = g.station_id
                  AND h.date = strftime(g.obs_date, '%Y-%m-%d') AND h.datatype = g.datatype)"""

WEATHER_REVISIONS_SQL = r"""
WITH typed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_cast(date AS DATE) END AS obs_date
    FROM observations_raw),
g AS (
    SELECT station_id, obs_date, datatype, CAST(count(*) AS BIGINT) AS deliveries,
           CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
           arg_min_null(value, (ingested_at, ingest_id)) AS first_value,
           arg_max_null(value, (ingested_at, ingest_id)) AS latest_value,
           max(value) AS max_value
    FROM typed WHERE obs_date IS NOT NULL GROUP BY station_id, obs_date, datatype)
SELECT *, latest_value < max_value AS changed_down FROM g WHERE distinct_values >= 2"""

DUPLICATE_LANDED_PAGES_SQL = """
WITH f AS (SELECT 'requests' AS feed, file_name, landed_at, body FROM request_pages
           UNION ALL SELECT 'stations', file_name, landed_at, body FROM station_pages)
SELECT feed, file_name, CAST(count(*) AS BIGINT) AS copies, count(DISTINCT body) = 1 AS same_body,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM f GROUP BY feed, file_name HAVING count(*) > 1"""


def borough_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw borough spelling with its staged borough and raw row count."""
    return audit_ops.borough_spelling_audit(inputs.requests_raw(spark, data_dir))


def complaint_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw complaint-type spellings per normalised type."""
    return audit_ops.complaint_type_variants(inputs.requests_raw(spark, data_dir))


def location_validity_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged complaints per borough with valid zip codes and coordinates."""
    return audit_ops.location_validity_by_borough(inputs.staged(spark, data_dir))


def delivery_versions_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of deliveries per request key."""
    return audit_ops.delivery_versions_profile(inputs.requests_raw(spark, data_dir))


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation day, requests first loaded more than two days late and the worst lag."""
    return audit_ops.late_arrivals_by_day(inputs.requests_raw(spark, data_dir), session_timezone(spark))


def station_coverage_gaps(spark: SparkSession, data_dir: str, preset: Preset = DEFAULT) -> DataFrame:
    """Station-days and core datatypes without a usable reading."""
    return audit_ops.station_coverage_gaps(
        inputs.observations_raw(spark, data_dir), inputs.stations(spark, data_dir),
        preset.coverage_start, preset.coverage_end, preset.core_datatypes)


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings re-delivered with different values."""
    return audit_ops.weather_revisions(inputs.observations_raw(spark, data_dir))


def duplicate_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that arrived more than once."""
    return audit_ops.duplicate_landed_pages(inputs.request_pages(spark, data_dir),
                                            inputs.station_pages(spark, data_dir))
