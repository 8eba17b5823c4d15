"""The daily complaints-and-weather mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions.bands import precipitation_band, temperature_band
from civicflow.operators.staging import resolution_micros

GRAIN: tuple[str, ...] = ("complaint_date", "borough", "complaint_type")

MART_COLUMNS: tuple[str, ...] = (
    "complaint_date", "borough", "complaint_type", "complaint_count", "avg_resolution_hrs",
    "temp_max_c", "temp_min_c", "temp_avg_c", "precipitation_mm", "snowfall_mm", "wind_speed_ms",
    "temp_category", "precip_category", "resolved_count", "resolution_micros_sum",
)


def complaint_groups(staged: DataFrame) -> DataFrame:
    """Staged complaints aggregated to the mart grain; a NULL type is its own group.

    Weather is unique per borough and day, so aggregating before the join gives
    the same groups as joining first, with far fewer rows to join.
    """
    micros = resolution_micros(F.col("created_at"), F.col("closed_at"))
    groups = staged.groupBy(*GRAIN).agg(
        F.count(F.lit(1)).alias("complaint_count"),
        F.count(micros).alias("resolved_count"),
        F.sum(micros).alias("resolution_micros_sum"),
    )
    return groups.withColumn("avg_resolution_hrs", mean_resolution_hours(
        F.col("resolution_micros_sum"), F.col("resolved_count")))


def mean_resolution_hours(micros_sum: Column, resolved: Column) -> Column:
    """Mean resolution hours from the exact microsecond sum; NULL when nothing was resolved.

    Dividing one exact integer sum keeps the mean independent of summation
    order, so a mart updated in place equals one rebuilt from scratch.
    """
    return F.when(resolved > 0, micros_sum / resolved / F.lit(3_600_000_000.0))


def attach_weather(groups: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join on day and borough; complaints without weather keep NULL metrics.

    No hint is given: the weather side is one row per borough-day, and adaptive
    execution broadcasts it once its measured size is under the threshold,
    falling back to a sort-merge join otherwise.
    """
    w = weather.withColumnRenamed("borough", "w_borough")
    cond = (F.col("complaint_date") == F.col("obs_date")) & (F.col("borough") == F.col("w_borough"))
    return groups.join(w, cond, "left").drop("w_borough", "obs_date")


def daily_mart(staged: DataFrame, weather: DataFrame, null_label: tuple[str | None, str | None] | None = None
               ) -> DataFrame:
    """One row per complaint date, borough and type with counts, resolution and weather bands.

    ``null_label`` optionally relabels groups without weather as
    (temperature label, rainfall label) instead of the coldest and dry bands.
    """
    return mart_from_groups(complaint_groups(staged), weather, null_label)


def group_contributions(staged: DataFrame, sign: int) -> DataFrame:
    """Additive mart measures of staged complaints per grain, multiplied by ``sign``."""
    micros = resolution_micros(F.col("created_at"), F.col("closed_at"))
    return staged.groupBy(*GRAIN).agg(
        (F.count(F.lit(1)) * sign).alias("complaint_count"),
        (F.count(micros) * sign).alias("resolved_count"),
        (F.coalesce(F.sum(micros), F.lit(0)) * sign).alias("resolution_micros_sum"),
    )


def apply_group_changes(groups: DataFrame, changes: DataFrame) -> DataFrame:
    """Add signed contributions to stored groups; groups left without complaints disappear.

    ``groups`` holds the additive columns of a mart (count, resolved count,
    microsecond sum).  The result has the same columns and equals the groups
    of a full rebuild, because every stored measure is an exact sum.
    """
    base = groups.select(*GRAIN, "complaint_count", "resolved_count",
                         F.coalesce(F.col("resolution_micros_sum"), F.lit(0)).alias("resolution_micros_sum"))
    summed = base.unionByName(changes).groupBy(*GRAIN).agg(
        F.sum("complaint_count").alias("complaint_count"),
        F.sum("resolved_count").alias("resolved_count"),
        F.sum("resolution_micros_sum").alias("resolution_micros_sum"),
    ).filter(F.col("complaint_count") > 0)
    return summed.select(
        *GRAIN, F.col("complaint_count").cast("long").alias("complaint_count"),
        F.col("resolved_count").cast("long").alias("resolved_count"),
        F.when(F.col("resolved_count") > 0, F.col("resolution_micros_sum")).cast("long")
        .alias("resolution_micros_sum"),
    ).withColumn("avg_resolution_hrs",
                 mean_resolution_hours(F.col("resolution_micros_sum"), F.col("resolved_count")))


def mart_from_groups(groups: DataFrame, weather: DataFrame,
                     null_label: tuple[str | None, str | None] | None = None) -> DataFrame:
    """The mart's columns from complaint groups and daily weather."""
    joined = attach_weather(groups, weather)
    temp = temperature_band(F.col("temp_max_c")) if null_label is None \
        else temperature_band(F.col("temp_max_c"), null_label[0])
    precip = precipitation_band(F.col("precipitation_mm")) if null_label is None \
        else precipitation_band(F.col("precipitation_mm"), null_label[1])
    return joined.select(
        *GRAIN, "complaint_count", "avg_resolution_hrs",
        "temp_max_c", "temp_min_c", "temp_avg_c", "precipitation_mm", "snowfall_mm",
        "wind_speed_ms", temp.alias("temp_category"), precip.alias("precip_category"),
        "resolved_count", "resolution_micros_sum",
    )
