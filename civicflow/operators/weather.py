"""Daily borough weather from long-form station readings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.config import DEFAULT, WEATHER_METRICS, Preset
from civicflow.functions.dates import parse_iso_date
from civicflow.operators.dedup import latest_per_key
from civicflow.schemas import READING

AVERAGE = T.DecimalType(12, 1)

DAILY_COLUMNS: tuple[str, ...] = (
    "borough", "obs_date", "temp_max_c", "temp_min_c", "temp_avg_c", "precipitation_mm",
    "snowfall_mm", "wind_speed_ms",
)


def label_stations(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep readings of configured stations; their borough comes from the station list.

    The raw ``station_name`` is ignored.  Rows with an empty or invalid date are
    dropped and the text date becomes ``obs_date``.
    """
    labels = stations.select("station_id", F.col("station_name").alias("borough"))
    return (
        observations.drop("station_name")
        .join(labels, "station_id", "inner")
        .withColumn("obs_date", parse_iso_date(F.col("date")))
        .filter(F.col("obs_date").isNotNull())
    )


def temperature_midpoint(temp_max: Column, temp_min: Column) -> Column:
    """(max + min) / 2 to one decimal, halves away from zero; NULL if either is missing."""
    return F.round((temp_max + temp_min) / F.lit(2), 1)


def pivot_observations(labelled: DataFrame) -> DataFrame:
    """One wide row per borough and day: the maximum of each metric over stations and re-deliveries.

    Conditional aggregates give the pivot in a single aggregation; datatypes
    outside the metric list still create the row, with NULL metrics.
    """
    aggs = [F.max(F.when(F.col("datatype") == F.lit(code), F.col("value"))).alias(name)
            for code, name in WEATHER_METRICS.items()]
    daily = labelled.groupBy("borough", "obs_date").agg(*aggs)
    return daily.withColumn(
        "temp_avg_c",
        temperature_midpoint(F.col("temp_max_c"), F.col("temp_min_c")).cast(AVERAGE),
    ).select(*DAILY_COLUMNS)


def proxy_fill(daily: DataFrame, proxies: Mapping[str, str]) -> DataFrame:
    """Copy each source borough's rows to the boroughs it stands in for, in one pass.

    A proxy target with readings of its own would duplicate its days, so such a
    configuration fails the job instead of double-counting.
    """
    targets_of: dict[str, list[str]] = {}
    for target, source in proxies.items():
        targets_of.setdefault(source, []).append(target)
    borough = F.col("borough")
    names = None
    for source, targets in targets_of.items():
        value = F.array(*[F.lit(b) for b in [source, *targets]])
        names = F.when(borough == F.lit(source), value) if names is None \
            else names.when(borough == F.lit(source), value)
    if names is None:
        return daily
    guarded = F.when(
        borough.isin(*proxies.keys()),
        F.raise_error(F.concat(F.lit("proxy borough has its own station: "), borough)),
    ).otherwise(names.otherwise(F.array(borough)))
    rest = [c for c in daily.columns if c != "borough"]
    return daily.select(F.explode(guarded).alias("borough"), *rest)


def stage_weather(observations: DataFrame, stations: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Daily weather per borough: label, pivot with MAX, midpoint, proxy copies."""
    daily = pivot_observations(label_stations(observations, stations))
    return proxy_fill(daily, preset.weather_proxies).select(*DAILY_COLUMNS)


def stage_weather_latest_mean(observations: DataFrame, stations: DataFrame,
                              preset: Preset = DEFAULT) -> DataFrame:
    """Daily weather honouring corrections: latest delivery per reading, mean over stations.

    Means are taken on exact decimals and returned as DOUBLE, so the midpoint's
    rounding ties are decided on exact values.
    """
    labelled = label_stations(observations, stations)
    readings = latest_per_key(
        labelled, ["station_id", "obs_date", "datatype"], columns=["borough", "value"],
        keep_null_keys=True,
    )
    aggs = [F.avg(F.when(F.col("datatype") == F.lit(code), F.col("value"))).alias(name)
            for code, name in WEATHER_METRICS.items()]
    daily = readings.groupBy("borough", "obs_date").agg(*aggs)
    midpoint = temperature_midpoint(F.col("temp_max_c"), F.col("temp_min_c"))
    daily = daily.select(
        "borough", "obs_date",
        *[F.col(name).cast("double").alias(name) for name in ("temp_max_c", "temp_min_c")],
        midpoint.cast("double").alias("temp_avg_c"),
        *[F.col(name).cast("double").alias(name)
          for name in ("precipitation_mm", "snowfall_mm", "wind_speed_ms")],
    )
    return proxy_fill(daily, preset.weather_proxies).select(*DAILY_COLUMNS)


__all__ = [
    "AVERAGE", "DAILY_COLUMNS", "READING", "label_stations", "pivot_observations", "proxy_fill",
    "stage_weather", "stage_weather_latest_mean", "temperature_midpoint",
]
