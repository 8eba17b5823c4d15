import math

import pytest

from civicflow.plans import analytics
from tests.compare import check_against_sql, run_sql

CASES = [
    ("frequent_types_per_borough", analytics.FREQUENT_TYPES_PER_BOROUGH_SQL),
    ("weather_effect_regression", analytics.WEATHER_EFFECT_REGRESSION_SQL),
    ("type_temperature_correlation", analytics.TYPE_TEMPERATURE_CORRELATION_SQL),
    ("open_backlog_by_day", analytics.OPEN_BACKLOG_BY_DAY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_analysis_matches_sql(spark, small_dir, odd_dir, stored_views, name, sql):
    for d in (small_dir, odd_dir):
        check_against_sql(getattr(analytics, name)(spark, d), d, sql, views=stored_views(d))


def test_approx_distinct_within_ten_percent(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        got = {r.created_date: r.approx_keys
               for r in analytics.approx_distinct_requests_per_day(spark, d).collect()}
        _, exact = run_sql(d, analytics.EXACT_DISTINCT_REQUESTS_PER_DAY_SQL)
        assert set(got) == {day for day, _ in exact}
        for day, n in exact:
            assert abs(got[day] - n) <= 0.1 * n


def test_quantile_rank_error(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        got = {r.complaint_type: r for r in analytics.resolution_hours_quantiles(spark, d).collect()}
        _, rows = run_sql(d, analytics.RESOLUTION_HOURS_BY_TYPE_SQL)
        assert set(got) == {t for t, _ in rows}
        for complaint_type, hours in rows:
            r = got[complaint_type]
            n = len(hours)
            assert r.n == n
            tolerance = max(1, 0.01 * n)
            for q, value in ((0.5, r.p50), (0.9, r.p90)):
                target = math.ceil(q * n)
                ranks = [i + 1 for i, h in enumerate(hours) if math.isclose(h, value, rel_tol=1e-12)]
                assert ranks and min(abs(k - target) for k in ranks) <= tolerance
