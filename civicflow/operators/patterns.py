"""Where and when complaints pile up: clusters on the map, sudden surges and the days after rain.

Days and cells without complaints count as zeros, but no grid of them is built: they add nothing to the sums
from which every statistic is computed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.sinks.files import stored

CELL = Decimal("0.01")


def _exact(value: Column | str) -> Column:
    """An integer that products can't overflow."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(19,0)")


def complaint_hotspots(staged: DataFrame, cell: Decimal = CELL) -> DataFrame:
    """Per complaint type and map cell with complaints: how far the surroundings exceed the type's level.

    The score is Getis and Ord's Gi*: complaints in the cell and those that touch it, against what as many cells
    hold on average over all cells with any complaint.
    """
    at = [F.floor(F.col(name) / F.lit(cell)).cast("int").alias(to) for name, to in (("lat", "y"), ("lon", "x"))]
    counts = stored(staged.filter(F.col("lat").isNotNull()).select("complaint_type", *at)
                    .groupBy("complaint_type", "y", "x").agg(F.count(F.lit(1)).alias("complaints")), "cell-counts")
    cells = counts.select("y", "x").distinct()
    around = F.explode(F.expr("flatten(transform(sequence(-1, 1), dy -> transform(sequence(-1, 1), dx -> struct(y + dy AS y, x + dx AS x))))"))

    def spread(rows: DataFrame, *kept: str) -> DataFrame:
        return rows.select(*kept, around.alias("to")).select(*kept, "to.*")

    neighbours = spread(cells).groupBy("y", "x").agg(F.count(F.lit(1)).alias("k")).join(cells, ["y", "x"])
    nearby = spread(counts, "complaint_type", "complaints").groupBy("complaint_type", "y", "x").agg(F.sum("complaints").alias("nearby"))
    totals = counts.groupBy("complaint_type").agg(
        F.sum("complaints").alias("total"), F.sum(_exact("complaints") * _exact("complaints")).cast("decimal(38,0)").alias("squares"))
    same_type = F.expr("counts.complaint_type <=> near.complaint_type AND counts.y = near.y AND counts.x = near.x")
    rows = (counts.alias("counts").join(nearby.alias("near"), same_type).select("counts.*", "nearby")
            .join(neighbours, ["y", "x"]).alias("counts").join(totals.alias("t"), F.expr("counts.complaint_type <=> t.complaint_type"))
            .select("counts.*", "total", "squares", cells.agg(F.count(F.lit(1))).scalar().alias("n")))
    # All terms are multiplied by n, which keeps them whole numbers until the last step.
    above = _exact("n") * _exact("nearby") - _exact("k") * _exact("total")
    spread_of_type = (_exact("n") * F.col("squares") - _exact("total") * _exact("total")).cast("double")
    spread_of_cells = ((F.col("n") * F.col("k") - F.col("k") * F.col("k")) / F.nullif(F.col("n") - 1, F.lit(0))).cast("double")
    score = F.try_divide(above.cast("double"), F.sqrt(spread_of_type) * F.sqrt(spread_of_cells))
    return rows.select("complaint_type", *[(F.col(name) * F.lit(cell)).cast("decimal(5,2)").alias(to) for name, to in (("y", "south"), ("x", "west"))],
                       "complaints", "nearby", score.alias("z_score"))


def complaint_surges(staged: DataFrame, weather: DataFrame, days: int = 28, deviations: int = 3, least: int = 5) -> DataFrame:
    """Days on which a type's complaints in a borough exceed their usual level by ``deviations`` standard deviations.

    The usual level and spread are those of the ``days`` days before, so the first ``days`` days of the data raise
    no alert.  The comparison is made in whole numbers and is exact.
    """
    daily = stored(staged.groupBy("complaint_type", "borough", "complaint_date").agg(F.count(F.lit(1)).alias("complaints")), "daily-counts")
    before = Window.partitionBy("complaint_type", "borough").orderBy(F.unix_date("complaint_date")).rangeBetween(-days, -1)
    n = _exact("complaints")
    sums = daily.filter(F.col("complaint_type").isNotNull()).select(
        "complaint_type", "borough", "complaint_date", "complaints",
        *[F.coalesce(F.sum(value).over(before), F.lit(0)).cast("decimal(38,0)").alias(name) for name, value in (("total", n), ("squares", n * n))])
    scaled = F.lit(days) * F.col("squares") - F.col("total") * F.col("total")  # days^2 times the variance
    above = F.lit(days) * n - F.col("total")
    surging = ((F.col("complaints") >= least) & (above > 0) & (above * above > F.lit(deviations * deviations) * scaled)
               & (F.col("complaint_date") >= F.date_add(daily.agg(F.min("complaint_date")).scalar(), days)))
    found = sums.filter(surging).select(
        "complaint_type", "borough", "complaint_date", "complaints", (F.col("total").cast("double") / days).alias("usual"),
        (F.sqrt(scaled.cast("double")) / days).alias("spread"), (above.cast("double") / days).alias("excess"))
    readings = weather.select("borough", F.col("obs_date").alias("complaint_date"), "temp_max_c", "precipitation_mm")
    return found.join(readings, ["borough", "complaint_date"], "left").select(*found.columns, "temp_max_c", "precipitation_mm")


def rain_aftermath(staged: DataFrame, weather: DataFrame, days: int = 7, wet_above: int = 5) -> DataFrame:
    """Mean daily complaints of each type by the days since it last rained, against dry days.

    A borough-day is wet above ``wet_above`` mm, and dry if none of the ``days`` days before it nor itself was wet.
    """
    daily = stored(staged.groupBy("complaint_type", "borough", "complaint_date").agg(F.count(F.lit(1)).alias("complaints")), "daily-counts")
    so_far = Window.partitionBy("borough").orderBy("obs_date")
    last_wet = F.max(F.when(F.col("precipitation_mm") > wet_above, F.col("obs_date"))).over(so_far)
    since = F.date_diff("obs_date", last_wet)
    population = weather.select("borough", "obs_date", "precipitation_mm", F.when(since <= days, since).alias("since")).filter(
        F.col("precipitation_mm").isNotNull() & F.col("obs_date").between(
            daily.agg(F.min("complaint_date")).scalar(), daily.agg(F.max("complaint_date")).scalar()))
    population = stored(population.select("borough", F.col("obs_date").alias("complaint_date"), F.coalesce("since", F.lit(-1)).alias("since")), "days-since-rain")
    lengths = population.groupBy("since").agg(F.count(F.lit(1)).alias("days"))
    typed = daily.filter(F.col("complaint_type").isNotNull())
    counted = typed.join(population, ["borough", "complaint_date"]).groupBy("complaint_type", "since").agg(F.sum("complaints").alias("complaints"))
    every = typed.select("complaint_type").distinct().withColumn("since", F.explode(F.sequence(F.lit(-1), F.lit(days))))
    means = (every.join(lengths, "since").join(counted, ["complaint_type", "since"], "left")
             .withColumn("mean_count", F.coalesce("complaints", F.lit(0)) / F.col("days")))
    dry = F.max(F.when(F.col("since") < 0, F.col("mean_count"))).over(Window.partitionBy("complaint_type"))
    return means.withColumn("dry_mean", dry).filter(F.col("since") >= 0).select(
        "complaint_type", F.col("since").cast("int").alias("days_since_rain"), "days", "mean_count", "dry_mean",
        F.try_divide("mean_count", "dry_mean").alias("uplift"))
