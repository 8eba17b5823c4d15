import pytest

from civicflow.plans import quality
from tests.compare import check_against_sql

CASES = [
    ("mart_row_count", quality.MART_ROW_COUNT_SQL),
    ("weather_join_rate", quality.WEATHER_JOIN_RATE_SQL),
    ("unmatched_by_day", quality.UNMATCHED_BY_DAY_SQL),
    ("first_unmatched", quality.FIRST_UNMATCHED_SQL),
    ("unknown_borough_rate", quality.UNKNOWN_BOROUGH_RATE_SQL),
    ("clean_row_count", quality.CLEAN_ROW_COUNT_SQL),
    ("quality_report", quality.QUALITY_REPORT_SQL),
    ("recent_runs", quality.RECENT_RUNS_SQL),
    ("last_run_time", quality.LAST_RUN_TIME_SQL),
    ("load_health", quality.LOAD_HEALTH_SQL),
    ("run_reconciliation", quality.RUN_RECONCILIATION_SQL),
    ("quarantine_rejected_requests", quality.QUARANTINE_REJECTED_REQUESTS_SQL),
    ("flag_suspect_dates", quality.FLAG_SUSPECT_DATES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_quality_job_matches_sql(spark, small_dir, odd_dir, stored_views, name, sql):
    for d in (small_dir, odd_dir):
        check_against_sql(getattr(quality, name)(spark, d), d, sql, views=stored_views(d))


def test_quarantine_plus_staged_is_raw(spark, small_dir):
    from civicflow.plans import core, inputs
    rejected = quality.quarantine_rejected_requests(spark, small_dir).count()
    staged = core.stage_complaints(spark, small_dir).count()
    assert rejected + staged == inputs.requests_raw(spark, small_dir).count()
