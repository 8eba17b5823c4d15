"""Estimates for what the feeds leave out: boroughs of complaints and readings of stations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.config import UNKNOWN_BOROUGH
from civicflow.functions.dates import parse_iso_date
from civicflow.operators.dedup import latest_per_key
from civicflow.sinks.files import stored

CELL = Decimal("0.01")
ESTIMATED = ("TMAX", "TMIN", "PRCP")
#: Squared error assumed of a station that has no other day in common, and the least of any, in squared units.
UNKNOWN_ERROR, LEAST_ERROR = 1000.0, 0.01


def _votes(named: DataFrame, place: list[str], source: str) -> DataFrame:
    """The borough named most often at each place."""
    counts = named.dropna(subset=place).groupBy(*place, "borough").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("less"), "borough"))
    return counts.groupBy(*place).agg(best.alias("best"), F.sum("n").alias("all")).select(*place, F.struct(
        F.col("best.borough").alias("borough"), F.lit(source).alias("source"), (-F.col("best.less")).alias("votes"),
        (-F.col("best.less") / F.col("all")).alias("share")).alias(source))


def fill_boroughs(staged: DataFrame, cell: Decimal = CELL) -> DataFrame:
    """Add ``filled_borough, source, votes, share`` to complaints; named boroughs stay as they are.

    An unknown borough becomes the one that complaints with the same zip code name most often, or else those in the same
    map cell.  Both lists are small for any input: five-digit zip codes, and cells within the city's bounds.
    """
    placed = staged.withColumns({"_y": F.floor(F.col("lat") / F.lit(cell)), "_x": F.floor(F.col("lon") / F.lit(cell))})
    named = placed.filter(F.col("borough") != UNKNOWN_BOROUGH)
    found = placed
    for place, source in ((["zip_code"], "zip"), (["_y", "_x"], "area")):
        found = found.join(F.broadcast(_votes(named, place, source)), place, "left")
    vote = F.when(F.col("borough") == UNKNOWN_BOROUGH, F.coalesce("zip", "area"))
    return found.withColumn("_vote", vote).select(
        *staged.columns, F.coalesce("_vote.borough", "borough").alias("filled_borough"), F.col("_vote.source").alias("source"),
        F.coalesce("_vote.votes", F.lit(0)).cast("long").alias("votes"), F.col("_vote.share").alias("share"))


def estimate_readings(observations: DataFrame, stations: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What each configured station measured from ``first`` to ``last``, and what other stations let expect.

    Every other station's reading of the day counts by how closely it followed this one on all other days; temperatures are
    shifted by the mean difference of those days.  Sums are exact decimals, from which the day's own reading is taken out
    without a trace.
    """
    dated = observations.withColumn("obs_date", parse_iso_date(F.col("date"))).filter(
        F.col("datatype").isin(*ESTIMATED) & F.col("obs_date").between(F.lit(first), F.lit(last)))
    readings = stored(latest_per_key(dated, ["station_id", "obs_date", "datatype"], columns=["value"]), "latest-readings")
    rows = (stations.select("station_id").distinct()
            .select("station_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("obs_date"))
            .select("*", F.explode(F.array(*map(F.lit, ESTIMATED))).alias("datatype"))
            .join(readings.withColumnRenamed("value", "measured"), ["station_id", "obs_date", "datatype"], "left"))
    others = readings.filter("value IS NOT NULL").select(F.col("station_id").alias("other"), "obs_date", "datatype", "value")
    apart = F.col("measured") - F.col("value")
    pairs = rows.join(others, ["obs_date", "datatype"]).filter("other <> station_id").withColumns({
        "n": F.when(apart.isNull(), 0).otherwise(1), "s": F.coalesce(apart, F.lit(0)).cast("decimal(16,3)"),
        "q": F.coalesce(apart * apart, F.lit(0)).cast("decimal(28,6)")})
    link = ["station_id", "other", "datatype"]
    totals = pairs.groupBy(*link).agg(*[F.sum(name).alias(f"all_{name}") for name in "nsq"])
    rest = pairs.join(totals, link).select(
        "station_id", "obs_date", "datatype", F.col("value").cast("double").alias("value"),
        *[(F.col(f"all_{name}") - F.col(name)).cast("double").alias(name) for name in "nsq"])
    shift = F.when((F.col("datatype") != "PRCP") & (F.col("n") > 0), F.try_divide("s", "n")).otherwise(0.0)
    error = F.when(F.col("n") > 0, F.greatest(F.try_divide("q", "n") - shift * shift, F.lit(0.0))).otherwise(UNKNOWN_ERROR)
    weight = 1 / (error + LEAST_ERROR)
    expected = rest.groupBy("station_id", "obs_date", "datatype").agg(
        (F.sum(weight * (F.col("value") + shift)) / F.sum(weight)).alias("estimate"))
    estimate = F.when(F.col("datatype") == "PRCP", F.greatest("estimate", F.when(F.col("estimate").isNotNull(), 0.0))).otherwise(F.col("estimate"))
    return rows.join(expected, ["station_id", "obs_date", "datatype"], "left").select(
        "station_id", "obs_date", "datatype", "measured", estimate.alias("estimate"))


def with_estimates(observations: DataFrame, estimates: DataFrame) -> DataFrame:
    """Raw readings, with each estimate of a missing one as a delivery later than all others."""
    missing = estimates.filter("measured IS NULL AND estimate IS NOT NULL").select(
        F.lit(2 ** 63 - 1).alias("ingest_id"), F.lit("9999-01-01 00:00:00").cast("timestamp").alias("ingested_at"), "station_id",
        F.col("obs_date").cast("string").alias("date"), "datatype", F.col("estimate").cast("decimal(12,3)").alias("value"))
    return observations.unionByName(missing, allowMissingColumns=True)
