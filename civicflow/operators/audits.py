"""Audits of the raw feeds: spellings, re-deliveries, late arrivals, gaps and revisions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.config import BOROUGH_ALIASES, FEED_TIMEZONE
from civicflow.functions.dates import elapsed_micros, parse_feed_timestamp, parse_iso_date, to_zone_wall_clock
from civicflow.functions.text import normalize_borough, title_case
from civicflow.operators.dedup import earliest_per_key, version_order

MICROS_PER_HOUR = 3_600_000_000


def borough_spelling_audit(raw: DataFrame, aliases: dict[str, str] = BOROUGH_ALIASES) -> DataFrame:
    """Every raw borough spelling, the staged borough it maps to and its raw row count.

    Rows are counted per spelling first (combined map-side), so normalisation
    runs once per distinct spelling.
    """
    per_spelling = raw.groupBy(F.col("borough").alias("raw_borough")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"))
    return per_spelling.select(
        "raw_borough", normalize_borough(F.col("raw_borough"), aliases).alias("borough"), "rows")


def complaint_type_variants(raw: DataFrame) -> DataFrame:
    """Raw complaint-type spellings grouped under their normalised type."""
    per_spelling = raw.groupBy(F.col("complaint_type").alias("_raw")).agg(
        F.count(F.lit(1)).alias("_rows"))
    normalised = per_spelling.select(title_case(F.col("_raw")).alias("complaint_type"), "_raw", "_rows")
    return normalised.groupBy("complaint_type").agg(
        F.count("_raw").cast("long").alias("spellings"),
        F.sum("_rows").cast("long").alias("rows"),
    )


def location_validity_by_borough(staged: DataFrame) -> DataFrame:
    """Staged complaints per borough with a valid zip code and with valid coordinates."""
    return staged.groupBy("borough").agg(
        F.count(F.lit(1)).cast("long").alias("complaints"),
        F.count("zip_code").cast("long").alias("valid_zip"),
        F.count("lat").cast("long").alias("valid_coords"),
    )


def delivery_versions_profile(raw: DataFrame) -> DataFrame:
    """How many keys were delivered exactly n times, for every n that occurs."""
    per_key = (raw.filter(F.col("unique_key").isNotNull())
               .groupBy("unique_key").agg(F.count(F.lit(1)).cast("long").alias("versions")))
    return per_key.groupBy("versions").agg(
        F.count(F.lit(1)).cast("long").alias("keys"),
        F.sum("versions").cast("long").alias("rows"),
    )


def late_arrivals_by_day(raw: DataFrame, session_tz: str, zone: str = FEED_TIMEZONE,
                         late_hours: float = 48.0) -> DataFrame:
    """Per creation day: keys, keys first loaded more than ``late_hours`` after creation, worst lag.

    A key's first load is its earliest ``ingested_at`` as wall-clock time of
    ``zone``; its creation time is the created date of that earliest delivery.
    """
    first = earliest_per_key(raw, "unique_key", columns=["ingested_at", "created_date"])
    typed = first.select(
        to_zone_wall_clock(F.col("ingested_at"), session_tz, zone).alias("first_ingested"),
        parse_feed_timestamp(F.col("created_date")).alias("created"),
    ).filter(F.col("created").isNotNull())
    lag = (elapsed_micros(F.col("created"), F.col("first_ingested")) / F.lit(MICROS_PER_HOUR)).cast("double")
    with_lag = typed.select(F.col("created").cast("date").alias("created_date"), lag.alias("lag_hours"))
    return with_lag.groupBy("created_date").agg(
        F.count(F.lit(1)).cast("long").alias("keys"),
        F.count_if(F.col("lag_hours") > F.lit(late_hours)).cast("long").alias("late_keys"),
        F.max("lag_hours").alias("max_lag_hours"),
    )


def station_coverage_gaps(observations: DataFrame, stations: DataFrame, start: dt.date, end: dt.date,
                          datatypes: Sequence[str]) -> DataFrame:
    """Station-days and core datatypes without any reading that has a value.

    The expected grid is generated per configured station (days in the span
    times the listed datatypes) and anti-joined with the delivered readings.
    """
    expected = stations.select(
        "station_id", F.col("station_name").alias("borough"),
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("obs_date"),
    ).select("*", F.explode(F.array(*[F.lit(d) for d in datatypes])).alias("datatype"))
    delivered = (observations
                 .filter(F.col("value").isNotNull() & F.col("datatype").isin(*datatypes))
                 .select("station_id", parse_iso_date(F.col("date")).alias("obs_date"), "datatype")
                 .filter(F.col("obs_date").between(F.lit(start), F.lit(end))))
    return expected.join(delivered, ["station_id", "obs_date", "datatype"], "left_anti").select(
        "station_id", "borough", "obs_date", "datatype")


def weather_revisions(observations: DataFrame) -> DataFrame:
    """Readings re-delivered with at least two distinct values: first, latest and maximum value."""
    typed = observations.withColumn("obs_date", parse_iso_date(F.col("date"))).filter(
        F.col("obs_date").isNotNull())
    order = version_order()
    per_reading = typed.groupBy("station_id", "obs_date", "datatype").agg(
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.count_distinct("value").cast("long").alias("distinct_values"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("latest_value"),
        F.max("value").alias("max_value"),
    )
    return per_reading.filter(F.col("distinct_values") >= 2).withColumn(
        "changed_down", F.col("latest_value") < F.col("max_value"))


def duplicate_landed_pages(request_pages: DataFrame, station_pages: DataFrame) -> DataFrame:
    """Landed files that arrived more than once, and whether all copies are byte-identical."""
    files = (request_pages.select(F.lit("requests").alias("feed"), "file_name", "landed_at", "body")
             .unionByName(station_pages.select(F.lit("stations").alias("feed"), "file_name",
                                               "landed_at", "body")))
    digest = F.sha2(F.col("body"), 256)
    per_file = files.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).cast("long").alias("copies"),
        (F.min(digest) == F.max(digest)).alias("same_body"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return per_file.filter(F.col("copies") > 1)
