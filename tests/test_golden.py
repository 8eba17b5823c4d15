"""A hand-worked case: small raw tables whose staged rows, weather and mart are known."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from civicflow.operators import measures, quality
from civicflow.operators.mart import daily_mart
from civicflow.operators.staging import stage_complaints
from civicflow.operators.weather import stage_weather
from civicflow.schemas import OBSERVATIONS_RAW, REQUESTS_RAW, STATIONS

RUN1 = dt.datetime(2025, 1, 9, 5, 0, tzinfo=dt.timezone.utc)
RUN2 = dt.datetime(2025, 1, 10, 5, 0, tzinfo=dt.timezone.utc)

# ingest_id, run, key, created, closed, type, borough, zip, lat, lon
REQUESTS = [
    (1, RUN1, "A", "2025-01-07T08:00:00.000", None, "HEAT/HOT WATER", "MN", "10001", "40.75", "-73.99"),
    (2, RUN1, "B", "2025-01-07T09:00:00.000", "2025-01-07T08:00:00.000", "heat/hot water", " manhattan ",
     "1001", "40.75", "-80.0"),
    (3, RUN1, "C", "2025-01-07T09:00:00.000", "2025-01-07T09:00:00.000", "ILLEGAL PARKING", "BK",
     "11201\n", "41.0", "-73.7"),
    (4, RUN1, "D", "2025-01-07T23:59:59.500", "2025-01-08T00:00:01.300", "ILLEGAL PARKING", "QN", "11368",
     "4.07e1", "-73.9"),
    (5, RUN1, "E", "2025-01-08T12:00:00.000", None, "NOISE - RESIDENTIAL", "Unspecified", None, None, None),
    (6, RUN1, None, "2025-01-07T10:00:00.000", None, "ILLEGAL PARKING", "BX", None, None, None),
    (7, RUN1, "F", "not-a-date", None, "ILLEGAL PARKING", "BX", None, None, None),
    (8, RUN1, "G", "2024-07-31T23:59:59.999", None, "NOISE - RESIDENTIAL", "SI", None, None, None),
    (9, RUN1, "H", "2024-08-01T00:00:00.000", None, "NOISE - RESIDENTIAL", "SI", None, None, None),
    (10, RUN1, "I", "2025-01-07T10:00:00.000", None, "ILLEGAL PARKING", "BX", None, None, None),
    (11, RUN1, "J", "2025-01-07T10:00:00.000", None, "ILLEGAL PARKING", "BX", None, None, None),
    (12, RUN1, "J", "2025-01-07T10:00:00.000", "2025-01-07T16:00:00.000", "ILLEGAL PARKING", "BX",
     None, None, None),
    (13, RUN2, "A", "2025-01-07T08:00:00.000", "2025-01-07T10:30:00.000", "HEAT/HOT WATER", "MN", "10001",
     "40.75", "-73.99"),
    (14, RUN2, "I", None, None, "ILLEGAL PARKING", "BX", None, None, None),
]

STATION_ROWS = [("S0", "Manhattan", "Central"), ("S1", "Queens", "East"), ("S2", "Queens", "North"),
                ("S3", "Staten Island", "West")]


def _obs(i, run, station, datatype, value):
    return (i, run, station, None, "2025-01-07", datatype, Decimal(value), None)


OBSERVATIONS = [
    _obs(1, RUN1, "S0", "TMAX", "5.0"), _obs(2, RUN1, "S0", "TMIN", "-2.3"), _obs(3, RUN1, "S0", "PRCP", "0"),
    _obs(4, RUN2, "S0", "TMAX", "4.0"),
    _obs(5, RUN1, "S1", "TMAX", "3.0"), _obs(6, RUN1, "S1", "TMIN", "-6.0"), _obs(7, RUN1, "S1", "PRCP", "5.0"),
    _obs(8, RUN1, "S2", "TMAX", "4.4"), _obs(9, RUN1, "S2", "TMIN", "-4.9"), _obs(10, RUN1, "S2", "PRCP", "1.0"),
    _obs(11, RUN1, "S3", "SNWD", "30"),
]


@pytest.fixture(scope="module")
def tables(spark):
    raw = spark.createDataFrame(
        [(i, run, key, c, cl, t, None, b, z, la, lo, None, None)
         for i, run, key, c, cl, t, b, z, la, lo in REQUESTS], REQUESTS_RAW)
    obs = spark.createDataFrame(OBSERVATIONS, OBSERVATIONS_RAW)
    stations = spark.createDataFrame(STATION_ROWS, STATIONS)
    staged = stage_complaints(raw)
    weather = stage_weather(obs, stations)
    return raw, staged, weather, daily_mart(staged, weather)


def test_staged_complaints(tables):
    _, staged, _, _ = tables
    got = {r.unique_key: r for r in staged.collect()}
    assert sorted(got) == ["A", "B", "C", "D", "E", "H", "J"]
    a = got["A"]
    assert (a.complaint_date, a.borough, a.complaint_type, a.zip_code) == (
        dt.date(2025, 1, 7), "Manhattan", "Heat/Hot Water", "10001")
    assert (float(a.lat), float(a.lon), a.resolution_hours) == (40.75, -73.99, 2.5)
    b = got["B"]
    assert (b.borough, b.complaint_type, b.zip_code, b.lat, b.lon, b.resolution_hours) == (
        "Manhattan", "Heat/Hot Water", None, None, None, None)
    assert b.closed_at == dt.datetime(2025, 1, 7, 8, 0)
    c = got["C"]
    assert (c.borough, c.zip_code, float(c.lat), float(c.lon), c.resolution_hours) == (
        "Brooklyn", None, 41.0, -73.7, None)
    d = got["D"]
    assert (d.borough, d.zip_code, d.lat, d.lon) == ("Queens", "11368", None, None)
    assert d.resolution_hours == pytest.approx(0.0005)
    assert (got["E"].borough, got["E"].complaint_type) == ("Unknown", "Noise - Residential")
    assert got["H"].complaint_date == dt.date(2024, 8, 1)
    assert (got["J"].borough, got["J"].resolution_hours) == ("Bronx", 6.0)


def test_staged_weather(tables):
    _, _, weather, _ = tables
    got = {r.borough: r for r in weather.collect()}
    assert sorted(got) == ["Bronx", "Brooklyn", "Manhattan", "Queens", "Staten Island"]
    for b in ("Manhattan", "Bronx"):
        r = got[b]
        assert (r.temp_max_c, r.temp_min_c, r.temp_avg_c, r.precipitation_mm) == (
            Decimal("5.000"), Decimal("-2.300"), Decimal("1.4"), Decimal("0.000"))
    for b in ("Queens", "Brooklyn"):
        r = got[b]
        assert (r.temp_max_c, r.temp_min_c, r.temp_avg_c, r.precipitation_mm) == (
            Decimal("4.400"), Decimal("-4.900"), Decimal("-0.3"), Decimal("5.000"))
    si = got["Staten Island"]
    assert (si.temp_max_c, si.temp_min_c, si.temp_avg_c, si.precipitation_mm) == (None, None, None, None)


def test_mart(tables):
    _, _, _, mart = tables
    got = {(r.complaint_date, r.borough, r.complaint_type): r for r in mart.collect()}
    expected = {
        (dt.date(2024, 8, 1), "Staten Island", "Noise - Residential"): (1, None, None, "Cold (below 5°C)", "Dry"),
        (dt.date(2025, 1, 7), "Bronx", "Illegal Parking"): (1, 6.0, Decimal("5.000"), "Cool (5–18°C)", "Dry"),
        (dt.date(2025, 1, 7), "Brooklyn", "Illegal Parking"): (1, None, Decimal("4.400"), "Cold (below 5°C)",
                                                              "Light Rain"),
        (dt.date(2025, 1, 7), "Manhattan", "Heat/Hot Water"): (2, 2.5, Decimal("5.000"), "Cool (5–18°C)", "Dry"),
        (dt.date(2025, 1, 7), "Queens", "Illegal Parking"): (1, 0.0005, Decimal("4.400"), "Cold (below 5°C)",
                                                            "Light Rain"),
        (dt.date(2025, 1, 8), "Unknown", "Noise - Residential"): (1, None, None, "Cold (below 5°C)", "Dry"),
    }
    assert set(got) == set(expected)
    for key, (count, hours, tmax, tband, pband) in expected.items():
        r = got[key]
        assert (r.complaint_count, r.temp_max_c, r.temp_category, r.precip_category) == (count, tmax, tband, pband)
        assert r.avg_resolution_hrs == (None if hours is None else pytest.approx(hours))


def test_checks(tables):
    _, staged, _, mart = tables
    rate = quality.weather_join_rate(mart).first()
    assert (rate.total_rows, rate.rows_with_weather, rate.pct_matched) == (6, 4, 66.7)
    unknown = quality.unknown_borough_rate(staged).first()
    assert unknown.clean_rows == 7 and unknown.pct_unknown == pytest.approx(100 / 7)
    assert measures.total_complaints(mart).first().total == 7


def test_rolling_average_skips_empty_days(spark):
    rows = [(dt.date(2024, 1, d), "Manhattan", "X", n) for d, n in [(1, 10), (2, 20), (7, 30), (8, 40), (20, 5)]]
    mart = spark.createDataFrame(rows, "complaint_date date, borough string, complaint_type string, "
                                       "complaint_count bigint")
    got = {r.complaint_date.day: r.avg_7d for r in measures.rolling_7d_average(mart).collect()}
    assert got == {1: 10, 2: 15, 7: 20, 8: 30, 20: 5}
