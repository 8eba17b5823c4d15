import pytest

from civicflow.plans import audits
from tests.compare import check_against_sql

CASES = [
    ("borough_spelling_audit", audits.BOROUGH_SPELLING_AUDIT_SQL),
    ("complaint_type_variants", audits.COMPLAINT_TYPE_VARIANTS_SQL),
    ("location_validity_by_borough", audits.LOCATION_VALIDITY_BY_BOROUGH_SQL),
    ("delivery_versions_profile", audits.DELIVERY_VERSIONS_PROFILE_SQL),
    ("late_arrivals_by_day", audits.LATE_ARRIVALS_BY_DAY_SQL),
    ("station_coverage_gaps", audits.STATION_COVERAGE_GAPS_SQL),
    ("weather_revisions", audits.WEATHER_REVISIONS_SQL),
    ("duplicate_landed_pages", audits.DUPLICATE_LANDED_PAGES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_audit_matches_sql(spark, small_dir, odd_dir, name, sql):
    for d in (small_dir, odd_dir):
        check_against_sql(getattr(audits, name)(spark, d), d, sql)
