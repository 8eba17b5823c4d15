"""Complaints that report the same incident, joined by closeness in place and time."""

from __future__ import annotations

from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.dates import elapsed_micros, wall_clock
from civicflow.sinks.files import stored

DISTANCE = Decimal("0.001")
HOURS = 12


def smallest_linked(links: DataFrame) -> DataFrame:
    """``node, least`` for every node of ``links`` (``a, b``, of any type with an order): the least node it is connected to.

    Each round points every node at the least one known to its neighbours and then joins these.  Only minima are
    gathered, so a node with very many links needs no large task.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    seen = None
    while seen != (now := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()):
        seen = now
        for upwards in (True, False):
            ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upwards else edges
            least = ways.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
            met = ways.join(least, "a").select(F.explode(F.array(
                F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))))
            edges = met.select("col.*").filter("a > b").distinct()
        edges = stored(edges, "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("least"))


def incident_reports(staged: DataFrame, distance: Decimal = DISTANCE, hours: int = HOURS) -> DataFrame:
    """The incident of each complaint, named by its earliest one, and how many complaints report it.

    Complaints of one type are linked where latitude, longitude and creation time each differ by no more than the
    limits.  In boxes as large as the limits all complaints are linked, so only neighbouring boxes are compared: by
    the first and last complaint of each exact place in them, however many complaints that place has.
    """
    limit = hours * 3_600_000_000
    micros = elapsed_micros(wall_clock("1970-01-01"), F.col("created_at"))
    box = ["complaint_type", "y", "x", "t"]
    complaints = stored(staged.select(
        "unique_key", "created_at", "complaint_type", "lat", "lon", micros.alias("micros"), F.floor(F.col("lat") / F.lit(distance)).alias("y"),
        F.floor(F.col("lon") / F.lit(distance)).alias("x"), F.floor(micros / F.lit(limit)).alias("t")), "located-complaints")
    located = complaints.dropna(subset=["complaint_type", "lat", "lon"])
    earliest = F.min(F.struct("created_at", "unique_key"))
    boxes = stored(located.groupBy(*box).agg(earliest.alias("first"), F.count(F.lit(1)).alias("n")), "complaint-boxes")
    places = stored(located.groupBy(*box, "lat", "lon").agg(F.min("micros").alias("begin"), F.max("micros").alias("end"))
                    .join(boxes.drop("n"), box), "complaint-places")

    after = [step for step in product((-1, 0, 1), repeat=3) if step > (0, 0, 0)]  # each pair of boxes once
    steps = F.explode(F.array(*[F.struct(*[F.lit(by).alias(name) for by, name in zip(step, ("dy", "dx", "dt"), strict=True)]) for step in after]))
    near = places.select("*", steps.alias("by")).select(
        "complaint_type", (F.col("y") + F.col("by.dy")).alias("y"), (F.col("x") + F.col("by.dx")).alias("x"), (F.col("t") + F.col("by.dt")).alias("t"),
        *[F.col(name).alias(f"near_{name}") for name in ("lat", "lon", "begin", "end", "first")])
    close = [F.abs(F.col(name) - F.col(f"near_{name}")) <= F.lit(distance) for name in ("lat", "lon")]
    in_time = (F.col("begin") - F.col("near_end") <= limit) & (F.col("near_begin") - F.col("end") <= limit)
    links = places.join(near, box).filter(close[0] & close[1] & in_time).select(F.col("first").alias("a"), F.col("near_first").alias("b"))

    known = smallest_linked(links).withColumnRenamed("node", "first")
    found = stored(boxes.join(known, "first", "left").select(*box, "n", F.coalesce("least", "first").alias("incident")), "incident-boxes")
    sizes = found.groupBy("incident").agg(F.sum("n").alias("reports"))
    named = found.join(sizes, "incident").select(*box, F.col("incident.unique_key").alias("incident_id"), "reports")
    return complaints.join(named, box, "left").select(
        "unique_key", F.coalesce("incident_id", "unique_key").alias("incident_id"), F.coalesce("reports", F.lit(1)).cast("long").alias("reports"))
