"""Analyses of complaint volume, resolution and weather.

All statistics are computed from per-group sums inside one aggregation, so
every group is reduced map-side and no group's rows are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.config import UNKNOWN_BOROUGH
from civicflow.functions.dates import parse_feed_timestamp
from civicflow.operators.combine import EXACT, pearson_from_sums
from civicflow.operators.measures import borough_days


def approx_distinct_requests_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct request keys per creation day (HyperLogLog++, relative error ``rsd``)."""
    created = parse_feed_timestamp(F.col("created_date"))
    rows = raw.filter(F.col("unique_key").isNotNull()).select(
        created.cast("date").alias("created_date"), "unique_key").filter(
        F.col("created_date").isNotNull())
    return rows.groupBy("created_date").agg(
        F.approx_count_distinct("unique_key", rsd).cast("long").alias("approx_keys"))


def resolution_hours_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of resolution hours per complaint type.

    Uses a mergeable quantile sketch per type; the rank error is at most
    ``1 / accuracy`` of the type's count.
    """
    resolved = staged.filter(F.col("resolution_hours").isNotNull())
    per_type = resolved.groupBy("complaint_type").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("resolution_hours", [0.5, 0.9], accuracy).alias("_q"),
    )
    return per_type.select("complaint_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def frequent_types_per_borough(staged: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Complaint types that make up at least ``min_share`` of each borough's typed complaints.

    Complaint types are a small domain, so counts are exact: a grouped count
    combined map-side costs no more than a heavy-hitter sketch and has no
    error.
    """
    typed = staged.filter(F.col("complaint_type").isNotNull())
    counts = typed.groupBy("borough", "complaint_type").agg(F.count(F.lit(1)).alias("est_count"))
    borough_total = F.sum("est_count").over(Window.partitionBy("borough"))
    shares = counts.select("borough", "complaint_type", F.col("est_count").cast("long").alias("est_count"),
                           (F.col("est_count") / borough_total).cast("double").alias("est_share"))
    return shares.filter(F.col("est_share") >= F.lit(min_share))


def weather_effect_regression(mart: DataFrame, min_days: int = 4) -> DataFrame:
    """Per borough, least squares of daily volume on maximum temperature and rainfall.

    Solved from exact centred cross-products of the borough's days; NULL when
    fewer than ``min_days`` days are usable or the regressors are collinear.
    """
    days = borough_days(mart)
    usable = F.col("temp_max_c").isNotNull() & F.col("precipitation_mm").isNotNull()
    y = F.when(usable, F.col("total").cast(EXACT))
    x1 = F.when(usable, F.col("temp_max_c").cast(EXACT))
    x2 = F.when(usable, F.col("precipitation_mm").cast(EXACT))
    sums = days.groupBy("borough").agg(
        F.count_if(usable).cast("long").alias("n_days"),
        F.sum(y).alias("sy"), F.sum(x1).alias("s1"), F.sum(x2).alias("s2"),
        F.sum(y * y).alias("syy"), F.sum(x1 * x1).alias("s11"), F.sum(x2 * x2).alias("s22"),
        F.sum(x1 * x2).alias("s12"), F.sum(x1 * y).alias("s1y"), F.sum(x2 * y).alias("s2y"),
    )
    n = F.col("n_days").cast(EXACT)
    # n-scaled centred sums: n * sum((a - mean_a) * (b - mean_b)) = n * sum(ab) - sum(a) * sum(b)
    c = {
        name: (n * F.col(sab) - F.col(sa) * F.col(sb))
        for name, sab, sa, sb in [("11", "s11", "s1", "s1"), ("22", "s22", "s2", "s2"),
                                  ("12", "s12", "s1", "s2"), ("1y", "s1y", "s1", "sy"),
                                  ("2y", "s2y", "s2", "sy"), ("yy", "syy", "sy", "sy")]
    }
    d = {k: v.cast("double") for k, v in c.items()}
    det = d["11"] * d["22"] - d["12"] * d["12"]
    unique = (F.col("n_days") >= F.lit(min_days)) & (c["11"] > 0) & (c["22"] > 0) \
        & (F.abs(det) > F.lit(1e-9) * d["11"] * d["22"])
    # A failed division gives NULL: the guard applies to the result, not to what is evaluated.
    b1 = F.try_divide(d["22"] * d["1y"] - d["12"] * d["2y"], det)
    b2 = F.try_divide(d["11"] * d["2y"] - d["12"] * d["1y"], det)
    fitted = sums.select(
        "borough", "n_days", unique.alias("_ok"),
        b1.alias("_b1"), b2.alias("_b2"),
        F.try_divide(F.col("sy").cast("double"), F.col("n_days")).alias("_my"),
        F.try_divide(F.col("s1").cast("double"), F.col("n_days")).alias("_m1"),
        F.try_divide(F.col("s2").cast("double"), F.col("n_days")).alias("_m2"),
        d["yy"].alias("_syy"), d["1y"].alias("_s1y"), d["2y"].alias("_s2y"),
    )
    ok = F.col("_ok")
    r2 = F.lit(1.0) - F.try_divide(
        F.col("_syy") - F.col("_b1") * F.col("_s1y") - F.col("_b2") * F.col("_s2y"), F.col("_syy"))
    return fitted.select(
        "borough", "n_days",
        F.when(ok, F.col("_my") - F.col("_b1") * F.col("_m1") - F.col("_b2") * F.col("_m2")).alias("intercept"),
        F.when(ok, F.col("_b1")).alias("coef_temp"),
        F.when(ok, F.col("_b2")).alias("coef_precip"),
        F.when(ok & (F.col("_syy") > 0), r2).alias("r2"),
    )


def type_temperature_correlation(staged: DataFrame, weather: DataFrame) -> DataFrame:
    """Per complaint type, Pearson's r of borough-day counts with the day's maximum temperature.

    Borough-days without complaints of a type count as zero.  Zeros add
    nothing to the sums of counts, so only days with complaints are joined;
    the population's own sums are carried by one extra row of the per-type
    aggregate.  No type-by-day grid is built.
    """
    span = staged.agg(F.min("complaint_date").alias("_lo"), F.max("complaint_date").alias("_hi"))
    calendar = span.filter(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias("complaint_date"))
    population = (weather.filter(F.col("temp_max_c").isNotNull() & (F.col("borough") != F.lit(UNKNOWN_BOROUGH)))
                  .select("borough", F.col("obs_date").alias("complaint_date"),
                          F.col("temp_max_c").cast(EXACT).alias("t"))
                  .join(calendar, "complaint_date", "inner"))
    typed = staged.filter(F.col("complaint_type").isNotNull())
    counts = (typed.groupBy("complaint_type", "borough", "complaint_date")
              .agg(F.count(F.lit(1)).cast(EXACT).alias("c")))
    zero = F.lit(0).cast(EXACT)
    # Every type, with the sums of its counts over the population's borough-days ...
    per_type = (typed.select("complaint_type", F.lit(None).cast(EXACT).alias("c"), F.lit(None).cast(EXACT).alias("t"))
                .unionByName(counts.join(population, ["borough", "complaint_date"], "inner")
                             .select("complaint_type", "c", "t")))
    # ... and one row, with no type, holding the population's size and temperature sums.
    pop_row = population.select(F.lit(None).cast("string").alias("complaint_type"),
                                F.lit(None).cast(EXACT).alias("c"), "t", F.lit(True).alias("_pop"))
    sums = (per_type.withColumn("_pop", F.lit(False)).unionByName(pop_row)
            .groupBy("_pop", "complaint_type").agg(
                F.coalesce(F.sum("c"), zero).alias("sc"), F.coalesce(F.sum(F.col("c") * F.col("c")), zero).alias("scc"),
                F.coalesce(F.sum(F.col("c") * F.col("t")), zero).alias("sct"),
                F.count("t").alias("_n"), F.sum("t").alias("_st"), F.sum(F.col("t") * F.col("t")).alias("_stt")))
    # The aggregate has one row per complaint type plus one: a window over it stays small.
    everything = Window.partitionBy()

    def population_value(name: str) -> Column:
        return F.max(F.when(F.col("_pop"), F.col(name))).over(everything)

    with_pop = sums.select("*", population_value("_n").alias("n_days"), population_value("_st").alias("st"),
                           population_value("_stt").alias("stt"))
    return with_pop.filter(~F.col("_pop")).select(
        "complaint_type", F.coalesce(F.col("n_days"), F.lit(0)).cast("long").alias("n_days"),
        F.col("sc").cast("long").alias("complaints"),
        pearson_from_sums(F.coalesce(F.col("n_days"), F.lit(0)), F.col("sc"), F.col("st"), F.col("scc"),
                          F.col("stt"), F.col("sct")).alias("r_temp"),
    )


def open_backlog_by_day(staged: DataFrame) -> DataFrame:
    """Complaints opened on, and still open at the end of, each day per borough.

    A complaint is open from its creation day until the day before its close
    day.  Each complaint becomes +1 on its creation day and -1 on its close
    day; the running sum per borough over the day grid gives the backlog.  The
    grid has one row per borough and calendar day, and each borough's running
    sum covers only its days.
    """
    created_day = F.col("created_at").cast("date")
    closed_day = F.col("closed_at").cast("date")
    opens = staged.select("borough", created_day.alias("date"), F.lit(1).alias("delta"),
                          F.lit(1).alias("opened"))
    closes = staged.filter(F.col("closed_at").isNotNull()).select(
        "borough", F.greatest(closed_day, created_day).alias("date"), F.lit(-1).alias("delta"),
        F.lit(0).alias("opened"))
    deltas = opens.unionByName(closes).groupBy("borough", "date").agg(
        F.sum("delta").alias("delta"), F.sum("opened").alias("opened"))
    bounds = staged.agg(F.min("complaint_date").alias("lo"), F.max("complaint_date").alias("hi"),
                        F.collect_set("borough").alias("boroughs"))
    grid = (bounds.filter(F.col("lo").isNotNull())
            .select(F.explode("boroughs").alias("borough"), "lo", "hi")
            .select("borough", F.explode(F.sequence("lo", "hi")).alias("date")))
    # Changes dated before the grid cannot occur (no close precedes its creation day);
    # changes after the last day are irrelevant to the running sums inside the grid.
    daily = grid.join(deltas, ["borough", "date"], "left")
    running = F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(
        Window.partitionBy("borough").orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return daily.select(
        "date", "borough",
        F.coalesce(F.col("opened"), F.lit(0)).cast("long").alias("opened"),
        running.cast("long").alias("open"),
    )
