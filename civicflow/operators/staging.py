"""Staging of raw request deliveries into clean complaints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.config import DEFAULT, REQUEST_FIELDS, Preset
from civicflow.functions.dates import elapsed_micros, parse_feed_timestamp, wall_clock
from civicflow.functions.geo import coordinate, valid_coordinates, validate_zip
from civicflow.functions.text import normalize_borough, title_case
from civicflow.operators.dedup import latest_per_key

MICROS_PER_HOUR = 3_600_000_000

STAGED_COLUMNS: tuple[str, ...] = (
    "unique_key", "created_at", "closed_at", "complaint_date", "borough", "complaint_type",
    "zip_code", "lat", "lon", "resolution_hours",
)

# Raw fields that staging reads; descriptor, agency and status are not carried.
_STAGED_SOURCE: tuple[str, ...] = (
    "created_date", "closed_date", "complaint_type", "borough", "incident_zip", "latitude",
    "longitude",
)


def latest_request_versions(raw: DataFrame) -> DataFrame:
    """Current raw version of every request plus its number of deliveries.

    Keys compare as exact text; NULL keys are dropped; values are unchanged.
    """
    rest = ["ingest_id", "ingested_at", *[c for c in REQUEST_FIELDS if c != "unique_key"]]
    latest = latest_per_key(raw, "unique_key", columns=rest, count_as="versions")
    return latest.select("ingest_id", "ingested_at", *REQUEST_FIELDS, "versions")


def resolution_micros(created_at: Column, closed_at: Column) -> Column:
    """Exact duration in microseconds when the close is strictly later, else NULL."""
    return F.when(closed_at > created_at, elapsed_micros(created_at, closed_at))


def clean_requests(latest: DataFrame, preset: Preset = DEFAULT, carried: Sequence[str] = ()) -> DataFrame:
    """Type, normalise and validate deliveries; no rows are removed, and columns in ``carried`` stay as they are."""
    created_at = parse_feed_timestamp(F.col("created_date"))
    closed_at = parse_feed_timestamp(F.col("closed_date"))
    valid = valid_coordinates(F.col("latitude"), F.col("longitude"))
    typed = latest.select(
        "unique_key",
        created_at.alias("created_at"),
        closed_at.alias("closed_at"),
        normalize_borough(F.col("borough"), preset.borough_aliases).alias("borough"),
        title_case(F.col("complaint_type")).alias("complaint_type"),
        validate_zip(F.col("incident_zip")).alias("zip_code"),
        coordinate(F.col("latitude"), valid).alias("lat"),
        coordinate(F.col("longitude"), valid).alias("lon"),
        *carried,
    )
    micros = resolution_micros(F.col("created_at"), F.col("closed_at"))
    return typed.select(
        "unique_key", "created_at", "closed_at",
        F.col("created_at").cast("date").alias("complaint_date"),
        "borough", "complaint_type", "zip_code", "lat", "lon",
        (micros / F.lit(MICROS_PER_HOUR)).cast("double").alias("resolution_hours"),
        *carried,
    )


def in_scope(created_at: Column, preset: Preset = DEFAULT) -> Column:
    """Kept when the creation time parsed and is on or after the scope cutoff."""
    return created_at.isNotNull() & (created_at >= wall_clock(preset.min_created))


def stage_complaints(raw: DataFrame, preset: Preset = DEFAULT, carried: Sequence[str] = ()) -> DataFrame:
    """Clean staged complaints: one row per surviving request key.

    Latest version per key first, then typing and validation, then the scope
    filter; a key whose newest version has no usable date disappears.  Raw
    columns of that version named in ``carried`` are added at the end.
    """
    latest = latest_per_key(raw, "unique_key", columns=[*_STAGED_SOURCE, *carried])
    cleaned = clean_requests(latest, preset, carried)
    return cleaned.filter(in_scope(F.col("created_at"), preset)).select(*STAGED_COLUMNS, *carried)
