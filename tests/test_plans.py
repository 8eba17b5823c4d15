"""Physical plans of the batch jobs: no Python evaluation, single scans, pruned reads, group limits."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from civicflow.operators.dedup import rows_for_keys
from civicflow.plans import analytics, audits, core, dashboard, inputs, quality

PYTHON_NODES = re.compile(r"EvalPython|InPandas|PythonUDF|MapInArrow")

LAZY_JOBS = [
    core.stage_complaints, core.latest_request_versions, core.stage_weather, core.stage_weather_latest_mean,
    dashboard.total_complaints, dashboard.daily_trend, dashboard.calendar_daily_totals,
    dashboard.rolling_7d_average, dashboard.weather_complaint_index, dashboard.band_baseline_index,
    dashboard.borough_breakdown, dashboard.volume_by_temperature, dashboard.volume_by_precipitation,
    dashboard.type_mix_by_weather, dashboard.weather_correlation, dashboard.borough_resolution,
    dashboard.day_of_week_profile, dashboard.type_borough_matrix, dashboard.slowest_types,
    dashboard.top_type_per_borough, dashboard.monthly_trend_by_borough, dashboard.precip_uplift_by_borough,
    quality.mart_row_count, quality.weather_join_rate, quality.unmatched_by_day, quality.first_unmatched,
    quality.unknown_borough_rate, quality.clean_row_count, quality.recent_runs, quality.last_run_time,
    quality.load_health, quality.run_reconciliation, quality.flag_suspect_dates,
    audits.borough_spelling_audit, audits.complaint_type_variants, audits.location_validity_by_borough,
    audits.delivery_versions_profile, audits.late_arrivals_by_day, audits.station_coverage_gaps,
    audits.weather_revisions, audits.duplicate_landed_pages,
    analytics.approx_distinct_requests_per_day, analytics.resolution_hours_quantiles,
    analytics.frequent_types_per_borough, analytics.weather_effect_regression,
    analytics.type_temperature_correlation, analytics.open_backlog_by_day,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scans_of(plan: str, table: str) -> int:
    return len(re.findall(rf"Location: \S+ \[[^\]]*/{table}\.parquet\]", plan))


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda f: f.__name__)
def test_batch_job_runs_without_python(spark, tiny_dir, job):
    plan = plan_text(job(spark, tiny_dir))
    assert not PYTHON_NODES.search(plan), plan


def test_mart_scans_each_table_once(spark, tiny_dir):
    plan = plan_text(inputs.mart(spark, tiny_dir))
    assert scans_of(plan, "requests_raw") == 1
    # The proxy boroughs are copied by one explode, not by a union that rescans the readings.
    assert scans_of(plan, "observations_raw") == 1
    assert scans_of(plan, "stations") == 1


def test_staging_prunes_columns_and_pushes_the_key_filter(spark, tiny_dir):
    plan = plan_text(core.stage_complaints(spark, tiny_dir))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    for unused in ("descriptor", "agency", "status"):
        assert unused not in read
    assert "IsNotNull(unique_key)" in plan


def test_latest_version_is_combined_before_the_shuffle(spark, tiny_dir):
    plan = plan_text(core.latest_request_versions(spark, tiny_dir))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_top_type_per_borough_limits_each_group_early(spark, tiny_dir):
    assert "WindowGroupLimit" in plan_text(dashboard.top_type_per_borough(spark, tiny_dir))


def test_key_rows_are_prefiltered_by_broadcast_hashes(spark, tiny_dir):
    raw = inputs.requests_raw(spark, tiny_dir)
    keys = raw.filter("borough IN ('BROOKLYN', 'BK') AND unique_key IS NOT NULL").select("unique_key").distinct()
    plain = sorted(tuple(r) for r in raw.join(keys, "unique_key", "left_semi").collect())
    filtered = rows_for_keys(raw, keys, "unique_key")
    plan = plan_text(filtered)
    assert "xxhash64" in plan and "BroadcastExchange" in plan
    assert sorted(tuple(r) for r in filtered.collect()) == plain
    assert sorted(tuple(r) for r in rows_for_keys(raw, keys, "unique_key", limit=0).collect()) == plain
