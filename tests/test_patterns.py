"""Change histories, map clusters, surges, days after rain and forecasts."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from civicflow.operators import history
from civicflow.operators import patterns as pattern_ops
from civicflow.operators.forecast import forecast_daily_volume
from civicflow.operators.history import change_history
from civicflow.plans import inputs, patterns
from tests.compare import assert_same_rows, check_against_sql, spark_rows

CASES = [
    ("request_change_history", patterns.REQUEST_CHANGE_HISTORY_SQL),
    ("complaint_hotspots", patterns.COMPLAINT_HOTSPOTS_SQL),
    ("complaint_surges", patterns.COMPLAINT_SURGES_SQL),
    ("rain_aftermath_by_type", patterns.RAIN_AFTERMATH_BY_TYPE_SQL),
]
STAGED = "complaint_type string, borough string, complaint_date date, lat decimal(18,15), lon decimal(18,15)"
WEATHER = "borough string, obs_date date, temp_max_c decimal(12,3), precipitation_mm decimal(12,3)"
DAY = dt.date(2024, 8, 1)


def _day(number):
    return DAY + dt.timedelta(days=number)


def test_more_deliveries_make_more_tasks_of_a_history(spark, monkeypatch):
    tasks = []
    monkeypatch.setattr(history, "TASK_ROWS", 100, raising=False)
    monkeypatch.setattr(history, "stored", lambda runs, purpose: tasks.append(runs.rdd.getNumPartitions()) or runs)
    change_history(spark.range(2000).selectExpr(
        "CAST(id AS string) AS unique_key", "timestamp'2024-09-01' AS ingested_at", "id AS ingest_id", "'OPEN' AS status",
        "CAST(NULL AS timestamp_ntz) AS closed_at", "'Bronx' AS borough", "'Noise' AS complaint_type"))
    assert tasks == [20]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small_dir, odd_dir, stored_views, name, sql):
    for d in (small_dir, odd_dir):
        check_against_sql(getattr(patterns, name)(spark, d), d, sql, views=stored_views(d))


def test_history_of_a_key_that_many_tasks_share(spark, monkeypatch):
    """One key has most rows and runs that reach over several tasks."""
    monkeypatch.setattr(history, "TASK_ROWS", 250, raising=False)
    chance = random.Random(1)
    rows, at = [], dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
    for number in range(3000):
        key = "hot" if number % 4 else chance.choice("abgxyz")
        status = "OPEN" if 400 < number < 2000 else chance.choice(["OPEN", "CLOSED", None])
        rows.append((key, at + dt.timedelta(minutes=number // 9), number, status, None, "Bronx", None))
    want, last = {}, {}
    for key, time, _, status, *_ in rows:
        versions = want.setdefault(key, [])
        if not versions or last[key] != status:
            versions.append([time.replace(tzinfo=None), None, 0, status])
            if len(versions) > 1:
                versions[-2][1] = versions[-1][0]
        versions[-1][2] += 1
        last[key] = status
    chance.shuffle(rows)
    frame = spark.createDataFrame(rows, "unique_key string, ingested_at timestamp, ingest_id long, status string, "
                                        "closed_at timestamp_ntz, borough string, complaint_type string").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    try:
        got = spark_rows(change_history(frame))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert_same_rows(got, [(key, number, *row, None, "Bronx", None) for key, versions in want.items() for number, row in enumerate(versions, 1)])


def test_hotspot_scores_of_even_and_single_cells(spark):
    def at(lat, lon, kind="A"):
        return kind, "Bronx", DAY, Decimal(lat), Decimal(lon)

    one = spark.createDataFrame([at("40.5", "-74.001")] * 2, STAGED)
    assert spark_rows(pattern_ops.complaint_hotspots(one)) == [("A", Decimal("40.50"), Decimal("-74.01"), 2, 2, None)]
    # Three cells in a row: the middle one touches all, so nothing stands out; the ends touch two each.
    rows = [at("40.505", "-74"), at("40.505", "-73.99"), at("40.505", "-73.99"), at("40.505", "-73.98"), at("40.51", "-70", "B")]
    found = {(str(row.west), row.complaint_type): row for row in pattern_ops.complaint_hotspots(spark.createDataFrame(rows, STAGED)).collect()}
    assert (found["-73.99", "A"].complaints, found["-73.99", "A"].nearby) == (2, 4)
    assert found["-74.00", "A"].z_score == pytest.approx((3 - 2 * 1) / ((0.5 ** 0.5) * ((4 * 2 - 4) / 3) ** 0.5))


def test_surges_at_their_limits(spark):
    """Counts equal to the limit raise no alert; one more does, and days without complaints count as zeros."""
    days = [(at, 8) for at in (7, 14)] + [(28, 6), (29, 40)] + [(60, 4), (61, 5)]
    rows = [("A", "Queens", _day(at), None, None) for at, count in days for _ in range(count)]
    rows += [("B", "Queens", _day(at), None, None) for at in range(0, 28) for _ in range(2 if at % 2 else 4)] + [("B", "Queens", _day(28), None, None)] * 6
    rows += [("C", "Queens", _day(at), None, None) for at in range(0, 28) for _ in range(2 if at % 2 else 4)] + [("C", "Queens", _day(28), None, None)] * 7
    weather = spark.createDataFrame([("Queens", _day(29), Decimal(3), None)], WEATHER)
    found = pattern_ops.complaint_surges(spark.createDataFrame(rows, STAGED), weather).collect()
    assert sorted((row.complaint_type, (row.complaint_date - DAY).days, row.temp_max_c) for row in found) == [
        ("A", 29, Decimal(3)), ("A", 61, None), ("C", 28, None)]
    alert = next(row for row in found if row.complaint_type == "C")
    assert (alert.usual, alert.spread, alert.excess) == (3, 1, 4)


def test_forecast_beats_the_mean_and_knows_no_later_complaints(spark, small_dir):
    staged, weather = inputs.staged(spark, small_dir).cache(), inputs.weather(spark, small_dir).cache()
    first = patterns.FIRST_FORECAST
    rows = forecast_daily_volume(staged, weather, first, 28, DAY).collect()
    assert len(rows) == 28 * staged.where(f"complaint_date < '{first}'").select("borough").distinct().count()
    assert sum(row.actual for row in rows) > 0 and all(row.forecast >= 0 for row in rows)
    assert sum(abs(row.forecast - row.actual) for row in rows) <= 1.25 * sum(abs(row.baseline - row.actual) for row in rows)
    blind = forecast_daily_volume(staged.where(f"complaint_date < '{first}'"), weather, first, 28, DAY).collect()
    assert sorted((row.borough, row.date, row.forecast) for row in blind) == sorted((row.borough, row.date, row.forecast) for row in rows)


def test_forecast_without_weather_follows_the_weekdays(spark):
    rows = [("A", "Bronx", _day(at), None, None) for at in range(70) for _ in range(300 if _day(at).weekday() < 5 else 100)]
    rows = spark.createDataFrame(rows, STAGED)
    found = forecast_daily_volume(rows, spark.createDataFrame([], WEATHER), _day(56), 14, DAY).collect()
    assert len(found) == 14
    assert all(abs(row.forecast - row.actual) < 0.1 * row.actual for row in found)
