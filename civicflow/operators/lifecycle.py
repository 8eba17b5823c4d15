"""How figures and complaints develop: revisions of daily counts, and how long complaints stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.config import DEFAULT, FEED_TIMEZONE, Preset
from civicflow.functions.dates import elapsed_micros, to_zone_wall_clock
from civicflow.operators.dedup import latest_per_key
from civicflow.operators.staging import clean_requests, in_scope
from civicflow.sinks.files import stored

DAY_MICROS = 86_400_000_000
_SOURCE = ("created_date", "closed_date", "complaint_type", "borough", "incident_zip", "latitude", "longitude")


def loaded_by(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Deliveries with ``ran_at, run_id`` of the first run that logged itself at or after their load.

    Deliveries after the last run are left out.  Runs are matched by the days they cover, so no delivery is compared
    with more than the few runs of its day.
    """
    in_order = Window.orderBy("ran_at", "run_id")  # one row for each run
    first = raw.agg(F.min("ingested_at")).scalar()
    spans = runs.select("run_id", "ran_at", F.lag("ran_at").over(in_order).alias("since"))
    days = F.sequence(F.coalesce("since", F.least(first, "ran_at")).cast("date"), F.col("ran_at").cast("date"))
    spans = spans.select("*", F.explode(days).alias("_day"))
    inside = (F.col("ingested_at") <= F.col("ran_at")) & (F.col("since").isNull() | (F.col("ingested_at") > F.col("since")))
    return raw.withColumn("_day", F.col("ingested_at").cast("date")).join(spans, "_day").filter(inside).drop("_day", "since")


def daily_count_revisions(raw: DataFrame, runs: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Changes of the complaints per day and borough from one logged run to the next.

    Each run leaves one newest version of a request.  It adds the request to its day and borough, and takes it from those
    of the version before, so the staging is never repeated for a run.
    """
    loaded = loaded_by(raw.select("unique_key", "ingested_at", "ingest_id", *_SOURCE), runs)
    versions = clean_requests(latest_per_key(loaded, ["unique_key", "ran_at", "run_id"], columns=_SOURCE), preset, ["ran_at", "run_id"])
    figure = F.when(in_scope(F.col("created_at"), preset), F.struct("complaint_date", "borough"))
    by_run = Window.partitionBy("unique_key").orderBy("ran_at", "run_id")  # one row for each run that had the request
    moves = versions.select("ran_at", "run_id", figure.alias("to"), F.lag(figure).over(by_run).alias("from"))
    steps = moves.filter(~F.col("to").eqNullSafe(F.col("from"))).select("ran_at", "run_id", F.explode(F.array(
        F.struct(F.col("to").alias("at"), F.lit(1).alias("step")), F.struct(F.col("from").alias("at"), F.lit(-1).alias("step")))))
    changes = (steps.filter(F.col("col.at").isNotNull()).select("ran_at", "run_id", "col.at.*", "col.step")
               .groupBy("ran_at", "run_id", "complaint_date", "borough").agg(F.sum("step").alias("change")).filter("change <> 0"))
    so_far = Window.partitionBy("complaint_date", "borough").orderBy("ran_at", "run_id")
    return changes.select("run_id", "complaint_date", "borough", F.sum("change").over(so_far).alias("complaints"), "change")


def time_to_close(staged: DataFrame, session_tz: str, days: int = 90) -> DataFrame:
    """Kaplan-Meier estimate of the share of each type's complaints still open after 1 to ``days`` days.

    ``staged`` carries ``ingested_at``: a complaint not closed was last seen open then.  Complaints are summed by exact
    duration first.  Those at risk are then counted within each day of duration, from the totals of the days after it, so the
    complaints of a frequent type are spread over tasks.
    """
    until = F.coalesce("closed_at", to_zone_wall_clock(F.col("ingested_at"), session_tz, FEED_TIMEZONE))
    lasting = staged.select("complaint_type", elapsed_micros(F.col("created_at"), until).alias("micros"), "closed_at").filter("micros > 0")
    day = F.least(F.ceil(F.col("micros") / F.lit(DAY_MICROS)), F.lit(days + 1)).cast("int")
    counts = stored(lasting.groupBy("complaint_type", "micros").agg(
        F.count(F.lit(1)).alias("n"), F.count("closed_at").alias("d")).withColumn("day", day), "durations")

    onwards = Window.partitionBy("complaint_type").orderBy(F.desc("day"))  # one row for each day
    starts = counts.groupBy("complaint_type", "day").agg(F.sum("n").alias("n")).select(
        F.col("complaint_type").alias("type"), F.col("day").alias("from_day"), F.sum("n").over(onwards).alias("at_start"))
    same = F.col("complaint_type").eqNullSafe(F.col("type")) & (F.col("day") == F.col("from_day"))
    within = Window.partitionBy("complaint_type", "day").orderBy("micros")
    at_risk = F.col("at_start") - F.sum("n").over(within) + F.col("n")
    events = counts.filter(F.col("day") <= days).join(starts, same).withColumn("at_risk", at_risk)
    full = F.col("micros") == F.col("day") * F.lit(DAY_MICROS)
    none = F.lit(0).cast("long")
    summed = events.select(
        "complaint_type", "day", "n", "d", F.when(full, F.col("n")).otherwise(none).alias("at_end"),
        F.when(F.col("d") < F.col("at_risk"), F.log1p(-F.col("d") / F.col("at_risk"))).otherwise(F.lit(float("-inf"))).alias("log_share"))
    # Days on which nothing ended are rows too.
    every = counts.groupBy("complaint_type").agg(F.sum("n").alias("total")).select("complaint_type", "total", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("day"))
    summed = summed.withColumn("total", none).unionByName(every.select(
        "complaint_type", "day", "total", *[none.alias(name) for name in ("n", "d", "at_end")], F.lit(0.0).alias("log_share")))
    daily = summed.groupBy("complaint_type", "day").agg(*[F.sum(name).alias(name) for name in ("total", "n", "d", "at_end", "log_share")])
    so_far = Window.partitionBy("complaint_type").orderBy("day")
    return daily.select(
        "complaint_type", "day", (F.col("total") - F.sum("n").over(so_far) + F.col("at_end")).alias("at_risk"),
        F.sum("d").over(so_far).alias("closed"), F.exp(F.sum("log_share").over(so_far)).alias("open_share")).filter("at_risk > 0")
