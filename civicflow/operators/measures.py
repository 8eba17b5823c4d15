"""Dashboard measures over the daily mart.

Every function takes the mart (or a slice of it) and returns a small
DataFrame.  Rollups that feed averages sum the stored numerators and
denominators (resolved counts and exact microseconds), never averages of
averages.  Large sums are taken as DECIMAL so they cannot overflow.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.config import BOROUGHS
from civicflow.operators.combine import moment_sums, pearson_of

MICROS_PER_HOUR = 3_600_000_000


def _total(col: str = "complaint_count") -> Column:
    return F.sum(col).cast("long")


def _mean_hours(micros_sum: Column, resolved: Column) -> Column:
    """Exact-sum mean in hours; NULL when nothing was resolved."""
    return F.when(resolved > 0, (micros_sum.cast("decimal(38,0)") / resolved).cast("double")
                  / F.lit(MICROS_PER_HOUR))


def _resolution_sums() -> list[Column]:
    return [
        _total("resolved_count").alias("resolved"),
        F.sum(F.col("resolution_micros_sum").cast("decimal(38,0)")).alias("_micros"),
    ]


def _sliced(mart: DataFrame, where: Column | str | None) -> DataFrame:
    """Rows selected by the dashboard slicers (a filter applied before any measure)."""
    return mart if where is None else mart.filter(where)


def total_complaints(mart: DataFrame, by: Sequence[str] = (), where: Column | str | None = None) -> DataFrame:
    """Headline total: sum of complaint counts per ``by`` group; 0 on an empty mart without grouping."""
    rows = _sliced(mart, where)
    if by:
        return rows.groupBy(*by).agg(_total().alias("total"))
    return rows.agg(F.coalesce(_total(), F.lit(0).cast("long")).alias("total"))


def daily_trend(mart: DataFrame, by: Sequence[str] = (), where: Column | str | None = None) -> DataFrame:
    """Complaints per day (and per ``by`` group) over the days that have complaints."""
    return _sliced(mart, where).groupBy(*by, "complaint_date").agg(_total().alias("total"))


def calendar_daily_totals(mart: DataFrame) -> DataFrame:
    """Daily totals on a gap-free calendar from the first to the last complaint day.

    Days without complaints carry a NULL total.  The calendar is generated from
    the two bounds, so its size is the number of days in the span.
    """
    daily = daily_trend(mart).withColumnRenamed("complaint_date", "date")
    bounds = mart.agg(F.min("complaint_date").alias("lo"), F.max("complaint_date").alias("hi"))
    calendar = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date"))
    return calendar.join(daily, "date", "left").select("date", "total")


def rolling_7d_average(mart: DataFrame, days: int = 7, by: Sequence[str] = (),
                       where: Column | str | None = None) -> DataFrame:
    """Mean daily total over each date and the six days before it that have data.

    Each daily total is sent to the ``days`` dates whose window contains it and
    summed there, so the computation is an ordinary distributed aggregation
    rather than one ordered window over the whole history.  The copy that is
    not shifted carries the day's own total; dates without it have no data
    and get no row.
    """
    daily = daily_trend(mart, by, where)
    spread = daily.select(
        *by, "complaint_date", "total", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_shift"),
    ).select(*by, F.date_add("complaint_date", F.col("_shift")).alias("complaint_date"), "total", "_shift")
    window = spread.groupBy(*by, "complaint_date").agg(
        F.max(F.when(F.col("_shift") == 0, F.col("total"))).alias("total"),
        F.sum("total").alias("_sum"), F.count(F.lit(1)).alias("days_in_window"))
    return window.filter(F.col("total").isNotNull()).select(
        *by, "complaint_date", "total",
        (F.col("_sum") / F.col("days_in_window")).cast("double").alias("avg_7d"),
        F.col("days_in_window").cast("long").alias("days_in_window"),
    )


def weather_complaint_index(mart: DataFrame, by: Sequence[str] = (),
                            where: Column | str | None = None) -> DataFrame:
    """The index as the dashboard formula evaluates it per single selected band.

    Total complaints over the band's mean row count, which is the band's
    number of mart rows (within each ``by`` group and the slicers' rows).
    """
    per_band = _sliced(mart, where).groupBy(*by, "temp_category").agg(
        _total().alias("total"), F.avg("complaint_count").alias("mean_count"))
    return per_band.select(
        *by, "temp_category", "total", F.col("mean_count").cast("double").alias("mean_count"),
        F.try_divide(F.col("total").cast("double"), F.col("mean_count")).alias("weather_index"),
    )


def band_baseline_index(mart: DataFrame) -> DataFrame:
    """A borough's mean mart-row volume in a band relative to the band's city-wide mean."""
    group = mart.groupBy("borough", "temp_category").agg(
        F.sum("complaint_count").alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    band = Window.partitionBy("temp_category")
    return group.select(
        "borough", "temp_category",
        (F.col("_sum") / F.col("_rows")).cast("double").alias("group_mean"),
        (F.sum("_sum").over(band) / F.sum("_rows").over(band)).cast("double").alias("band_mean"),
    ).withColumn("weather_index", F.try_divide(F.col("group_mean"), F.col("band_mean")))


def borough_breakdown(mart: DataFrame) -> DataFrame:
    """Complaints per borough and the borough's share of the city total, in percent."""
    per_borough = mart.groupBy("borough").agg(_total().alias("total"))
    # One row per borough: the window spans a handful of rows, whatever the data volume.
    city = F.sum("total").over(Window.partitionBy())
    return per_borough.select(
        "borough", "total",
        F.try_divide(F.col("total") * F.lit(100.0), city.cast("double")).alias("pct_of_total"),
    )


def _volume_by(mart: DataFrame, band: str) -> DataFrame:
    per_band = mart.groupBy(band).agg(
        _total().alias("total"),
        F.count_distinct("complaint_date", "borough").alias("borough_days"),
    )
    return per_band.select(
        band, "total", F.col("borough_days").cast("long").alias("borough_days"),
        F.try_divide(F.col("total").cast("double"), F.col("borough_days")).alias("per_borough_day"),
    )


def volume_by_temperature(mart: DataFrame) -> DataFrame:
    """Complaints per temperature band, normalised by the band's borough-days."""
    return _volume_by(mart, "temp_category")


def volume_by_precipitation(mart: DataFrame) -> DataFrame:
    """Complaints per rainfall band, normalised by the band's borough-days."""
    return _volume_by(mart, "precip_category")


def type_mix_by_weather(mart: DataFrame) -> DataFrame:
    """Share of each complaint type within each temperature band."""
    per_type = mart.groupBy("temp_category", "complaint_type").agg(_total().alias("total"))
    band_total = F.sum("total").over(Window.partitionBy("temp_category"))
    return per_type.select(
        "temp_category", "complaint_type", "total",
        F.try_divide(F.col("total").cast("double"), band_total.cast("double")).alias("share_in_band"),
    )


def borough_days(mart: DataFrame) -> DataFrame:
    """The mart reduced to one row per borough and day with that day's weather."""
    return mart.groupBy("borough", "complaint_date").agg(
        _total().alias("total"),
        F.max("temp_max_c").alias("temp_max_c"),
        F.max("precipitation_mm").alias("precipitation_mm"),
        F.max("precip_category").alias("precip_category"),
    )


def weather_correlation(mart: DataFrame) -> DataFrame:
    """Per borough, Pearson's r of daily volume with maximum temperature and with rainfall."""
    days = borough_days(mart)
    sums = days.groupBy("borough").agg(
        *moment_sums(F.col("total"), F.col("temp_max_c"), "t"),
        *moment_sums(F.col("total"), F.col("precipitation_mm"), "p"),
    )
    return sums.select(
        "borough",
        F.col("t_n").cast("long").alias("n_temp"), pearson_of("t").alias("r_temp"),
        F.col("p_n").cast("long").alias("n_precip"), pearson_of("p").alias("r_precip"),
    )


def borough_resolution(mart: DataFrame, boroughs: list[str] | None = None) -> DataFrame:
    """Mean resolution time per borough, weighted by resolved complaints."""
    rows = mart if boroughs is None else mart.filter(F.col("borough").isin(*boroughs))
    per_borough = rows.groupBy("borough").agg(_total().alias("complaints"), *_resolution_sums())
    return per_borough.select(
        "borough", "complaints", "resolved",
        _mean_hours(F.col("_micros"), F.col("resolved")).alias("avg_hours"),
    )


def day_of_week_profile(mart: DataFrame) -> DataFrame:
    """Complaints per weekday (0 = Monday) with the number of such days and the daily mean."""
    per_day = mart.groupBy(
        F.weekday("complaint_date").alias("weekday"),
        F.date_format("complaint_date", "EEEE").alias("day_name"),
    ).agg(_total().alias("total"), F.count_distinct("complaint_date").alias("days"))
    return per_day.select(
        F.col("weekday").cast("int").alias("weekday"), "day_name", "total",
        F.col("days").cast("long").alias("days"),
        (F.col("total") / F.col("days")).cast("double").alias("avg_per_day"),
    )


def type_borough_matrix(mart: DataFrame, boroughs: tuple[str, ...] = BOROUGHS) -> DataFrame:
    """Complaint types down, the named boroughs across, in one aggregation."""
    names = [b.lower().replace(" ", "_") for b in boroughs]
    cells = [
        F.coalesce(F.sum(F.when(F.col("borough") == F.lit(b), F.col("complaint_count"))),
                   F.lit(0)).cast("long").alias(n)
        for b, n in zip(boroughs, names)
    ]
    matrix = mart.filter(F.col("borough").isin(*boroughs)).groupBy("complaint_type").agg(*cells)
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return matrix.withColumn("total", total.cast("long"))


def slowest_types(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k complaint types with the longest mean resolution time; rank 1 is the slowest."""
    per_type = (
        mart.filter(F.col("complaint_type").isNotNull())
        .groupBy("complaint_type").agg(*_resolution_sums())
        .filter(F.col("resolved") > 0)
        .select("complaint_type", "resolved",
                _mean_hours(F.col("_micros"), F.col("resolved")).alias("avg_hours"))
    )
    top = per_type.orderBy(F.desc("avg_hours"), F.asc("complaint_type")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("avg_hours"), F.asc("complaint_type")))
    return top.select(rank.cast("int").alias("rank"), "complaint_type", "resolved", "avg_hours")


def top_type_per_borough(mart: DataFrame) -> DataFrame:
    """The most frequent type of each borough (ties to the smallest name) and its share."""
    per_type = (mart.filter(F.col("complaint_type").isNotNull())
                .groupBy("borough", "complaint_type").agg(_total().alias("total")))
    by_borough = Window.partitionBy("borough")
    ranked = per_type.select(
        "borough", "complaint_type", "total",
        F.sum("total").over(by_borough).alias("_borough_total"),
        F.row_number().over(by_borough.orderBy(F.desc("total"), F.asc("complaint_type"))).alias("_rn"),
    )
    return ranked.filter(F.col("_rn") == 1).select(
        "borough", "complaint_type", "total",
        (F.col("total") / F.col("_borough_total")).cast("double").alias("share"),
    )


def monthly_trend_by_borough(mart: DataFrame) -> DataFrame:
    """Monthly complaints and mean resolution time per borough."""
    per_month = mart.groupBy(
        F.trunc("complaint_date", "month").alias("month"), "borough",
    ).agg(_total().alias("total"), *_resolution_sums())
    return per_month.select(
        "month", "borough", "total", "resolved",
        _mean_hours(F.col("_micros"), F.col("resolved")).alias("avg_hours"),
    )


def precip_uplift_by_borough(mart: DataFrame) -> DataFrame:
    """How much busier each borough is on days of each rainfall band than on its average day."""
    days = borough_days(mart)
    per_band = days.groupBy("borough", "precip_category").agg(
        F.count(F.lit(1)).alias("days"), F.sum("total").alias("_sum"))
    by_borough = Window.partitionBy("borough")
    borough_mean = (F.sum("_sum").over(by_borough) / F.sum("days").over(by_borough)).cast("double")
    return per_band.select(
        "borough", "precip_category", F.col("days").cast("long").alias("days"),
        (F.col("_sum") / F.col("days")).cast("double").alias("mean_total"),
        borough_mean.alias("borough_mean"),
    ).withColumn("uplift", F.try_divide(F.col("mean_total"), F.col("borough_mean")))


def last_pipeline_run(run_log: DataFrame, session_tz: str) -> DataFrame:
    """Latest run time rendered in UTC as MM/dd/yyyy HH:mm:ss; NULL on an empty log."""
    latest = F.max("ran_at")
    utc = F.convert_timezone(F.lit(session_tz), F.lit("UTC"), latest.cast("timestamp_ntz"))
    return run_log.agg(F.date_format(utc, "MM/dd/yyyy HH:mm:ss").alias("last_run"))


def filter_slicers(mart: DataFrame, boroughs: list[str] | None = None,
                   start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Apply dashboard slicers (boroughs and an inclusive date range) before a measure."""
    rows = mart
    if boroughs is not None:
        rows = rows.filter(F.col("borough").isin(*boroughs))
    if start is not None:
        rows = rows.filter(F.col("complaint_date") >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col("complaint_date") <= F.lit(end))
    return rows
