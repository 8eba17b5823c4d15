import pytest

from civicflow.plans import dashboard
from tests.compare import check_against_sql

CASES = [
    ("total_complaints", dashboard.TOTAL_COMPLAINTS_SQL),
    ("daily_trend", dashboard.DAILY_TREND_SQL),
    ("calendar_daily_totals", dashboard.CALENDAR_DAILY_TOTALS_SQL),
    ("rolling_7d_average", dashboard.ROLLING_7D_AVERAGE_SQL),
    ("weather_complaint_index", dashboard.WEATHER_COMPLAINT_INDEX_SQL),
    ("band_baseline_index", dashboard.BAND_BASELINE_INDEX_SQL),
    ("borough_breakdown", dashboard.BOROUGH_BREAKDOWN_SQL),
    ("volume_by_temperature", dashboard.VOLUME_BY_TEMPERATURE_SQL),
    ("volume_by_precipitation", dashboard.VOLUME_BY_PRECIPITATION_SQL),
    ("type_mix_by_weather", dashboard.TYPE_MIX_BY_WEATHER_SQL),
    ("weather_correlation", dashboard.WEATHER_CORRELATION_SQL),
    ("borough_resolution", dashboard.BOROUGH_RESOLUTION_SQL),
    ("day_of_week_profile", dashboard.DAY_OF_WEEK_PROFILE_SQL),
    ("type_borough_matrix", dashboard.TYPE_BOROUGH_MATRIX_SQL),
    ("slowest_types", dashboard.SLOWEST_TYPES_SQL),
    ("top_type_per_borough", dashboard.TOP_TYPE_PER_BOROUGH_SQL),
    ("monthly_trend_by_borough", dashboard.MONTHLY_TREND_BY_BOROUGH_SQL),
    ("precip_uplift_by_borough", dashboard.PRECIP_UPLIFT_BY_BOROUGH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_measure_matches_sql(spark, small_dir, odd_dir, stored_views, name, sql):
    for d in (small_dir, odd_dir):
        check_against_sql(getattr(dashboard, name)(spark, d), d, sql, views=stored_views(d))
