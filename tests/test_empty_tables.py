"""Every job runs on tables without rows and returns the documented empty or zero results."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from civicflow.plans import analytics, audits, core, dashboard, ingest, patterns, quality, streams

TABLES = ("requests_raw", "observations_raw", "stations", "run_log", "request_pages", "station_pages")
JOBS = [
    core.stage_complaints, core.stage_weather, core.build_mart, dashboard.total_complaints,
    dashboard.calendar_daily_totals, dashboard.rolling_7d_average, dashboard.borough_breakdown,
    dashboard.weather_correlation, quality.weather_join_rate, quality.quality_report, quality.load_health,
    quality.run_reconciliation, quality.quarantine_rejected_requests, audits.late_arrivals_by_day,
    analytics.type_temperature_correlation, analytics.open_backlog_by_day,
    analytics.weather_effect_regression, ingest.load_request_pages, ingest.load_station_pages,
    ingest.daily_batch_run, ingest.absorb_late_data, streams.stream_request_pages,
    streams.stream_daily_borough_counts, patterns.request_change_history, patterns.complaint_hotspots,
    patterns.complaint_surges, patterns.rain_aftermath_by_type, patterns.forecast_daily_volume,
]


@pytest.fixture(scope="module")
def empty_dir(tiny_dir):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name in TABLES:
        table = pq.read_table(os.path.join(tiny_dir, f"{name}.parquet"))
        pq.write_table(table.slice(0, 0), os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_on_empty_tables(spark, empty_dir, job):
    rows = job(spark, empty_dir).collect()
    if job is dashboard.total_complaints:
        assert rows[0].total == 0
    elif job is quality.weather_join_rate:
        assert (rows[0].total_rows, rows[0].rows_with_weather, rows[0].pct_matched) == (0, None, None)
    elif job is quality.quality_report:
        passed = {r.metric: r.passed for r in rows}
        assert passed == {"unknown_borough_pct": False, "weather_join_pct": False, "unmatched_known_rows": True,
                          "mart_rows": None, "clean_rows": None}
    elif job in (quality.load_health, ingest.daily_batch_run):
        assert len(rows) == 1
    else:
        assert rows == []
