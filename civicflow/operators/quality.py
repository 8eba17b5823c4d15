"""Data-quality checks, review flags and the rejected-row quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.config import DEFAULT, UNKNOWN_BOROUGH, Preset
from civicflow.functions.dates import date_flag, parse_feed_timestamp, wall_clock
from civicflow.operators.combine import merge_one_row
from civicflow.operators.dedup import latest_per_key
from civicflow.operators.measures import last_pipeline_run

UNKNOWN_RATE_TARGET = 1.0
JOIN_RATE_TARGET = 95.0


def mart_row_count(mart: DataFrame) -> DataFrame:
    """Number of mart rows (date, borough and type groups)."""
    return mart.agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def weather_join_rate(mart: DataFrame) -> DataFrame:
    """Share of mart rows with a maximum temperature, in percent to one decimal.

    ``rows_with_weather`` is NULL, not 0, when no row matched, and so is the
    percentage.
    """
    counts = mart.agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.sum(F.when(F.col("temp_max_c").isNotNull(), F.lit(1))).cast("long").alias("rows_with_weather"),
    )
    pct = F.try_divide(F.col("rows_with_weather") * F.lit(100.0), F.col("total_rows").cast("double"))
    return counts.withColumn("pct_matched", F.round(pct, 1))


def unmatched_by_day(mart: DataFrame) -> DataFrame:
    """Mart rows without a maximum temperature per borough and day."""
    return (mart.filter(F.col("temp_max_c").isNull())
            .groupBy("borough", "complaint_date")
            .agg(F.count(F.lit(1)).cast("long").alias("unmatched")))


def first_unmatched(mart: DataFrame, n: int = 20) -> DataFrame:
    """The earliest ``n`` borough-days with unmatched weather."""
    return unmatched_by_day(mart).orderBy("complaint_date", "borough").limit(n)


def unknown_borough_rate(staged: DataFrame) -> DataFrame:
    """Share of staged complaints whose borough could not be normalised (not rounded)."""
    counts = staged.agg(
        F.count(F.lit(1)).cast("long").alias("clean_rows"),
        F.count_if(F.col("borough") == F.lit(UNKNOWN_BOROUGH)).cast("long").alias("unknown_rows"),
    )
    return counts.withColumn(
        "pct_unknown",
        F.try_divide(F.col("unknown_rows") * F.lit(100.0), F.col("clean_rows").cast("double")))


def clean_row_count(staged: DataFrame) -> DataFrame:
    """Number of requests that survive staging."""
    return staged.agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def _mart_quality_row(mart: DataFrame) -> DataFrame:
    """All mart-derived quality figures in one pass over the mart.

    Clean rows and unknown rows are read from the mart's counts, which sum to
    the staged rows by construction.
    """
    return mart.agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.sum(F.when(F.col("temp_max_c").isNotNull(), F.lit(1))).cast("long").alias("rows_with_weather"),
        F.count_if(F.col("temp_max_c").isNull() & (F.col("borough") != F.lit(UNKNOWN_BOROUGH)))
        .cast("long").alias("unmatched_known"),
        F.coalesce(F.sum("complaint_count"), F.lit(0)).cast("long").alias("clean_rows"),
        F.coalesce(F.sum(F.when(F.col("borough") == F.lit(UNKNOWN_BOROUGH), F.col("complaint_count"))),
                   F.lit(0)).cast("long").alias("unknown_rows"),
    ).select(
        "*",
        F.round(F.try_divide(F.col("rows_with_weather") * F.lit(100.0),
                             F.col("total_rows").cast("double")), 1).alias("pct_matched"),
        F.try_divide(F.col("unknown_rows") * F.lit(100.0),
                     F.col("clean_rows").cast("double")).alias("pct_unknown"),
    )


def quality_report(mart: DataFrame) -> DataFrame:
    """The quality measures against their targets, one row per metric."""
    row = _mart_quality_row(mart)
    def metric(name, actual, target, passed):
        return F.struct(F.lit(name).alias("metric"), actual.cast("double").alias("actual"),
                        F.lit(target).cast("string").alias("target"),
                        passed.cast("boolean").alias("passed"))

    no_check = F.lit(None)
    stacked = row.select(F.inline(F.array(
        metric("unknown_borough_pct", F.col("pct_unknown"), f"< {UNKNOWN_RATE_TARGET:g}",
               F.coalesce(F.col("pct_unknown") < F.lit(UNKNOWN_RATE_TARGET), F.lit(False))),
        metric("weather_join_pct", F.col("pct_matched"), f"> {JOIN_RATE_TARGET:g}",
               F.coalesce(F.col("pct_matched") > F.lit(JOIN_RATE_TARGET), F.lit(False))),
        metric("unmatched_known_rows", F.col("unmatched_known"), "= 0",
               F.coalesce(F.col("unmatched_known") == F.lit(0), F.lit(False))),
        metric("mart_rows", F.col("total_rows"), None, no_check),
        metric("clean_rows", F.col("clean_rows"), None, no_check),
    )))
    return stacked.select(
        "metric", F.col("actual").cast("double").alias("actual"), "target", "passed")


def recent_runs(run_log: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest logged runs, newest first."""
    return run_log.orderBy(F.desc("ran_at"), F.desc("run_id")).limit(n)


def load_health(run_log: DataFrame, mart: DataFrame, session_tz: str) -> DataFrame:
    """One-row health summary: runs, loaded counts, last run, join rate, clean rows."""
    log_row = run_log.agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.coalesce(F.sum("rows_311"), F.lit(0)).cast("long").alias("requests_loaded"),
        F.coalesce(F.sum("rows_weather"), F.lit(0)).cast("long").alias("observations_loaded"),
    )
    mart_row = _mart_quality_row(mart).select(
        "total_rows", "rows_with_weather", "pct_matched", "clean_rows", "pct_unknown")
    merged = merge_one_row([log_row, last_pipeline_run(run_log, session_tz), mart_row])
    return merged.select(
        "runs", "requests_loaded", "observations_loaded", "last_run", "total_rows",
        "rows_with_weather", "pct_matched", "clean_rows", "pct_unknown")


def flag_suspect_dates(raw: DataFrame, as_of: dt.datetime = DEFAULT.as_of) -> DataFrame:
    """Raw rows whose created date is unparseable or more than a day after ``as_of``."""
    flagged = raw.select("ingest_id", "unique_key", "created_date",
                         date_flag(F.col("created_date"), wall_clock(as_of)).alias("flag"))
    return flagged.filter(F.col("flag").isNotNull())


def quarantine_rejected_requests(raw: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Every raw row that staging leaves out, with the first reason that applies.

    The newest version of each key is found with a map-side-combined
    aggregate and joined back on the key; one side holds a single row per key,
    so adaptive skew handling can split a hot key's rows across tasks.
    """
    latest = latest_per_key(raw, "unique_key", columns=["ingest_id", "created_date"]).select(
        "unique_key", F.col("ingest_id").alias("_latest_id"), F.col("created_date").alias("_kept_created"))
    rows = raw.select("ingest_id", "unique_key")
    joined = rows.join(latest, "unique_key", "left")
    created = parse_feed_timestamp(F.col("_kept_created"))
    reason = (
        F.when(F.col("unique_key").isNull(), F.lit("NO_KEY"))
        .when(F.col("ingest_id") != F.col("_latest_id"), F.lit("SUPERSEDED"))
        .when(created.isNull(), F.lit("BAD_CREATED_DATE"))
        .when(created < wall_clock(preset.min_created), F.lit("BEFORE_SCOPE"))
    )
    return joined.select("ingest_id", "unique_key", reason.alias("reason")).filter(
        F.col("reason").isNotNull())


def run_reconciliation(run_log: DataFrame, requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Each logged run's reported counts against the raw rows loaded in its window.

    A run's window is (previous run's ``ran_at``, its own ``ran_at``]; the
    first window is open below.  Raw rows are first counted per load time,
    then matched to windows with an equi-join on the calendar day: every
    window is expanded to the days it touches and load times before the first
    run are pinned to the first run's day.  Rows after the last run are not
    reported.
    """
    # The run log has one row per run, so ordering it in one window stays small.
    order = Window.orderBy("ran_at", "run_id")
    runs = run_log.select("run_id", "ran_at", "rows_311", "rows_weather",
                          F.lag("ran_at").over(order).alias("_prev"))
    first_day = run_log.agg(F.min("ran_at").cast("date")).first()[0]
    run_days = runs.select(
        "run_id", "ran_at", "_prev",
        F.explode(F.sequence(F.coalesce(F.col("_prev"), F.col("ran_at")).cast("date"),
                             F.col("ran_at").cast("date"))).alias("_day"),
    )

    def counted(raw: DataFrame, name: str) -> DataFrame:
        per_load = raw.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("_rows"))
        bucketed = per_load.select(
            "ingested_at", "_rows", F.greatest(F.col("ingested_at").cast("date"), F.lit(first_day)).alias("_day"))
        matched = bucketed.join(run_days, "_day", "inner").filter(
            (F.col("_prev").isNull() | (F.col("ingested_at") > F.col("_prev")))
            & (F.col("ingested_at") <= F.col("ran_at")))
        return matched.groupBy("run_id").agg(F.sum("_rows").cast("long").alias(name))

    if first_day is None:
        empty = run_log.select("run_id", "ran_at", "rows_311")
        return empty.select("run_id", "ran_at", "rows_311", *[F.lit(0).cast("long").alias(c) for c in (
            "raw_requests", "diff_requests", "rows_weather", "raw_observations", "diff_observations")])
    out = (runs.join(counted(requests, "raw_requests"), "run_id", "left")
           .join(counted(observations, "raw_observations"), "run_id", "left"))
    raw_req = F.coalesce(F.col("raw_requests"), F.lit(0)).cast("long")
    raw_obs = F.coalesce(F.col("raw_observations"), F.lit(0)).cast("long")
    return out.select(
        "run_id", "ran_at", "rows_311", raw_req.alias("raw_requests"),
        (F.col("rows_311") - raw_req).alias("diff_requests"),
        "rows_weather", raw_obs.alias("raw_observations"),
        (F.col("rows_weather") - raw_obs).alias("diff_observations"),
    )
