"""Edge semantics on hand-made tables: clock changes, joins that match nothing, proxy clashes, hot keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from civicflow.operators import audits, quality
from civicflow.operators.mart import daily_mart
from civicflow.operators.staging import stage_complaints
from civicflow.operators.weather import stage_weather
from civicflow.schemas import OBSERVATIONS_RAW, REQUESTS_RAW, STATIONS

LOAD = dt.datetime(2025, 3, 10, 5, tzinfo=dt.timezone.utc)


def _request(ingest_id, key, created, closed, borough="MN"):
    return (ingest_id, LOAD, key, created, closed, "NOISE", None, borough, None, None, None, None, None)


def test_durations_are_wall_clock_across_a_clock_change(spark):
    # 01:00 to 04:00 on the New York spring-forward night: three hours of wall-clock time.
    raw = spark.createDataFrame([_request(1, "a", "2025-03-09T01:00:00.000", "2025-03-09T04:00:00.000"),
                                 _request(2, "b", "2025-11-02T00:30:00.000", "2025-11-02T02:30:00.000")],
                                REQUESTS_RAW)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            hours = {r.unique_key: r.resolution_hours for r in stage_complaints(raw).collect()}
            assert hours == {"a": 3.0, "b": 2.0}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_join_rate_is_null_when_no_row_has_weather(spark):
    raw = spark.createDataFrame([_request(1, "a", "2025-01-07T08:00:00.000", None),
                                 _request(2, "b", "2025-01-08T08:00:00.000", None, "QN")], REQUESTS_RAW)
    no_weather = stage_weather(spark.createDataFrame([], OBSERVATIONS_RAW),
                               spark.createDataFrame([("S0", "Manhattan", "Central")], STATIONS))
    rate = quality.weather_join_rate(daily_mart(stage_complaints(raw), no_weather)).first()
    assert (rate.total_rows, rate.rows_with_weather, rate.pct_matched) == (2, None, None)


def test_a_proxy_borough_with_its_own_station_fails(spark):
    obs = spark.createDataFrame(
        [(1, LOAD, "S0", None, "2025-01-07", "TMAX", Decimal("5.0"), None),
         (2, LOAD, "S9", None, "2025-01-07", "TMAX", Decimal("6.0"), None)], OBSERVATIONS_RAW)
    # Bronx takes Manhattan's weather, so a Bronx station of its own would double its days.
    stations = spark.createDataFrame([("S0", "Manhattan", "Central"), ("S9", "Bronx", "Made up")], STATIONS)
    with pytest.raises(Exception, match="proxy borough has its own station"):
        stage_weather(obs, stations).collect()


def test_a_key_holding_a_third_of_the_rows(spark):
    # Made-up deliveries: key "hot" is re-delivered 1,000 times among 2,000 single deliveries.
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, start + dt.timedelta(minutes=i), "hot", f"2025-01-{1 + i % 28:02d}T08:00:00.000", None,
             "NOISE", None, "BK", None, None, None, None, None) for i in range(1000)]
    rows += [(1001 + i, start, f"k{i}", "2025-01-05T08:00:00.000", None, "NOISE", None, "QN", None, None,
              None, None, None) for i in range(2000)]
    raw = spark.createDataFrame(rows, REQUESTS_RAW).repartition(8)
    staged = {r.unique_key: r for r in stage_complaints(raw).collect()}
    assert len(staged) == 2001
    # The newest delivery (id 1000, created on day 1 + 999 % 28) is the staged one.
    assert staged["hot"].complaint_date == dt.date(2025, 1, 1 + 999 % 28)
    rejected = quality.quarantine_rejected_requests(raw).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in rejected} == {"SUPERSEDED": 999}
    profile = sorted(tuple(r) for r in audits.delivery_versions_profile(raw).collect())
    assert profile == [(1, 2000, 2000), (1000, 1, 1000)]
