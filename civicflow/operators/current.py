"""Current-state tables: the winning version of every request key after merging new deliveries.

A version is ordered by a struct ``_order`` = (tier, time, file, position):
history rows have tier 0 and are ordered by load time and ingest id; rows of
landed pages have tier 1 and are ordered by landing time, file name and
position in the page, so a later-landed file wins and, within a file, the later
record wins.  Merging is one map-side-combined ``max_by`` per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.config import DEFAULT, REQUEST_FIELDS, Preset
from civicflow.functions.dates import parse_feed_timestamp, wall_clock
from civicflow.functions.text import normalize_borough
from civicflow.operators.dedup import latest_per_key

VALUE_FIELDS: tuple[str, ...] = tuple(f for f in REQUEST_FIELDS if f != "unique_key")
CURRENT_COLUMNS: tuple[str, ...] = (*REQUEST_FIELDS, "source")


def _order(tier: int, time: Column, file: Column, pos: Column) -> Column:
    return F.struct(F.lit(tier).alias("tier"), time.cast("timestamp").alias("time"),
                    file.cast("string").alias("file"), pos.cast("long").alias("pos"))


def history_versions(raw: DataFrame) -> DataFrame:
    """Every raw delivery with a key, as a candidate version from history."""
    return raw.filter(F.col("unique_key").isNotNull()).select(
        *REQUEST_FIELDS, F.lit("history").alias("source"),
        _order(0, F.col("ingested_at"), F.lit(""), F.col("ingest_id")).alias("_order"))


def page_versions(records: DataFrame) -> DataFrame:
    """Sanitized page records with a key, as candidate versions newer than any history row."""
    return records.filter(F.col("unique_key").isNotNull()).select(
        *REQUEST_FIELDS, F.lit("batch").alias("source"),
        _order(1, F.col("landed_at"), F.col("file_name"), F.col("pos")).alias("_order"))


def merge_versions(*candidates: DataFrame) -> DataFrame:
    """One row per key: the candidate with the greatest ``_order``; keeps ``_order``."""
    union = candidates[0]
    for more in candidates[1:]:
        union = union.unionByName(more)
    return latest_per_key(union, "unique_key", columns=[*VALUE_FIELDS, "source", "_order"],
                          order=("_order",))


def staged_outcome(created_date: Column, borough: Column, preset: Preset = DEFAULT) -> tuple[Column, Column]:
    """(complaint_date, borough) of a version if it survives staging, else (NULL, NULL)."""
    created = parse_feed_timestamp(created_date)
    kept = created.isNotNull() & (created >= wall_clock(preset.min_created))
    return (F.when(kept, created.cast("date")),
            F.when(kept, normalize_borough(borough, preset.borough_aliases)))


def apply_deltas(counts: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Add count changes to a (complaint_date, borough, complaints) table; zero rows disappear."""
    parts = deltas.select("complaint_date", "borough", F.col("delta").alias("complaints"))
    if counts is not None:
        parts = counts.select("complaint_date", "borough", "complaints").unionByName(parts)
    summed = parts.groupBy("complaint_date", "borough").agg(F.sum("complaints").cast("long").alias("complaints"))
    return summed.filter(F.col("complaints") != 0)
