"""The history of each request: its versions and when they held, from repeated deliveries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.config import BOROUGH_ALIASES
from civicflow.functions.dates import parse_feed_timestamp
from civicflow.functions.text import normalize_borough, title_case
from civicflow.sinks.files import stored

TRACKED = ("status", "closed_at", "borough", "complaint_type")
#: Deliveries that a task sorts, on average.
TASK_ROWS = 250_000


def tracked_values(raw: DataFrame, aliases: Mapping[str, str] = BOROUGH_ALIASES) -> DataFrame:
    """Every delivery with a key: its place in time and the values whose changes count."""
    return raw.filter(F.col("unique_key").isNotNull()).select(
        "unique_key", "ingested_at", "ingest_id", F.upper(F.trim("status")).alias("status"),
        parse_feed_timestamp(F.col("closed_date")).alias("closed_at"),
        normalize_borough(F.col("borough"), aliases).alias("borough"), title_case(F.col("complaint_type")).alias("complaint_type"))


def change_history(deliveries: DataFrame) -> DataFrame:
    """One row per version of a request: runs of deliveries, in load order, with equal ``TRACKED`` values.

    Deliveries are dealt to tasks by ranges of (key, load time, id), so the deliveries of a key that has very many
    are split in order.  More deliveries make more ranges, not larger ones.  Runs are found within each range.  Only keys on the edge of a range can go on
    in the next one, at most two for each range; their runs are joined afterwards.
    """
    order = ("ingested_at", "ingest_id")
    tasks = max(deliveries.sparkSession.sparkContext.defaultParallelism, -(-deliveries.count() // TASK_ROWS))
    dealt = (deliveries.repartitionByRange(tasks, "unique_key", *order).withColumn("_range", F.spark_partition_id())
             .repartition(tasks, "_range", "unique_key"))
    values = F.struct(*TRACKED)
    here = Window.partitionBy("_range", "unique_key")
    by_time = here.orderBy(*order)
    starts = F.lag(F.lit(1)).over(by_time).isNull() | ~values.eqNullSafe(F.lag(values).over(by_time))
    numbered = dealt.withColumn("_starts", starts).withColumn("version", F.sum(F.col("_starts").cast("long")).over(by_time))
    runs = numbered.groupBy("_range", "unique_key", "version").agg(
        F.min("ingested_at").alias("valid_from"), F.count(F.lit(1)).alias("deliveries"), F.first(values).alias("values"))
    runs = stored(runs.withColumn("valid_to", F.lead("valid_from").over(here.orderBy("version"))), "request-versions")

    edges = runs.groupBy("_range").agg(F.min("unique_key").alias("low"), F.max("unique_key").alias("high"))
    edges = F.broadcast(edges.select(F.explode(F.array("low", "high")).alias("unique_key")).distinct())
    whole, split = runs.join(edges, "unique_key", "left_anti"), runs.join(edges, "unique_key")
    pieces = split.groupBy("unique_key", "_range").agg(
        F.max("version").alias("versions"), F.min_by("values", "version").alias("first"), F.max_by("values", "version").alias("last"))
    ranges = Window.partitionBy("unique_key").orderBy("_range")  # one row for each task that had the key
    goes_on = (F.lag(F.lit(1)).over(ranges).isNotNull() & F.col("first").eqNullSafe(F.lag("last").over(ranges))).cast("long")
    shifts = pieces.withColumn("goes_on", goes_on).select(
        "unique_key", "_range", (F.sum(F.col("versions") - F.col("goes_on")).over(ranges) - F.col("versions")).alias("shift"))
    joined = (split.join(shifts, ["unique_key", "_range"]).withColumn("version", F.col("version") + F.col("shift"))
              .groupBy("unique_key", "version").agg(F.min("valid_from").alias("valid_from"), F.sum("deliveries").alias("deliveries"),
                                                    F.any_value("values").alias("values")))
    following = joined.select("unique_key", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    joined = joined.join(following, ["unique_key", "version"], "left")
    columns = ["unique_key", "version", "valid_from", "valid_to", "deliveries", "values"]
    return whole.select(*columns).unionByName(joined.select(*columns)).select(*columns[:-1], "values.*")
