"""Revisions of counts, times to close, filled boroughs and readings, and incidents."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civicflow.operators import filling
from civicflow.operators.incidents import incident_reports
from civicflow.operators.lifecycle import time_to_close
from civicflow.plans import inputs, insights
from civicflow.session import shared_dir
from civicflow.sinks.snapshots import read_current
from tests.compare import check_against_sql, spark_rows

CASES = [
    ("daily_count_revisions", insights.DAILY_COUNT_REVISIONS_SQL),
    ("time_to_close_curves", insights.TIME_TO_CLOSE_CURVES_SQL),
    ("fill_unknown_boroughs", insights.FILL_UNKNOWN_BOROUGHS_SQL),
]
PLACED = "unique_key string, created_at timestamp_ntz, complaint_type string, lat decimal(18,15), lon decimal(18,15)"
NOON = dt.datetime(2024, 9, 1, 12)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tiny_dir, odd_dir, name, sql):
    for d in (tiny_dir, odd_dir):
        check_against_sql(getattr(insights, name)(spark, d), d, sql)


def test_open_share_counts_complaints_never_closed(spark):
    """Of four complaints one closes after exactly a day, one is last seen after two, and two close on the third."""
    def row(hours, closed):
        end = NOON + dt.timedelta(hours=hours)
        seen = (end + dt.timedelta(hours=4)).replace(tzinfo=dt.timezone.utc)  # New York is four hours behind
        return None, NOON, end if closed else None, seen

    rows = [row(24, True), row(48, False), row(60, True), row(60, True), row(0, True), row(-5, False)]
    staged = spark.createDataFrame(rows, "complaint_type string, created_at timestamp_ntz, closed_at timestamp_ntz, ingested_at timestamp")
    found = time_to_close(staged, spark.conf.get("spark.sql.session.timeZone")).orderBy("day").collect()
    assert [(r.day, r.at_risk, r.closed, round(r.open_share, 9)) for r in found] == [(1, 4, 1, 0.75), (2, 3, 1, 0.75)]


def test_filled_mart_counts_every_complaint(spark, tiny_dir):
    filled = {row.unique_key: row.filled_borough for row in insights.fill_unknown_boroughs(spark, tiny_dir).collect()}
    want = Counter(filled.get(row.unique_key, row.borough) for row in inputs.staged(spark, tiny_dir).collect())
    mart = read_current(spark, f"{shared_dir(spark)}/warehouse", insights.FILLED_MART)
    assert {row.borough: row.n for row in mart.groupBy("borough").agg(F.sum("complaint_count").alias("n")).collect()} == want


def test_estimates_are_close_and_blind_to_the_own_reading(spark, small_dir):
    rows = insights.fill_station_gaps(spark, small_dir).collect()
    assert len(rows) == 215 * 3 * inputs.stations(spark, small_dir).count()
    usual, errors = {}, Counter()
    for row in rows:
        if row.measured is not None:
            usual.setdefault((row.station_id, row.datatype), []).append(float(row.measured))
    for row in rows:
        if row.measured is not None and row.estimate is not None:
            past = usual[row.station_id, row.datatype]
            errors[row.datatype, "estimate"] += abs(row.estimate - float(row.measured))
            errors[row.datatype, "usual"] += abs(sum(past) / len(past) - float(row.measured))
    for datatype in filling.ESTIMATED:
        assert errors[datatype, "estimate"] <= 0.5 * errors[datatype, "usual"], errors

    one = next(row for row in rows if row.measured is not None and row.datatype == "PRCP")
    own = (F.col("station_id") == one.station_id) & (F.col("date") == str(one.obs_date)) & (F.col("datatype") == "PRCP")
    changed = inputs.observations_raw(spark, small_dir).withColumn("value", F.when(own, F.lit(Decimal("777.5"))).otherwise(F.col("value")))
    again = filling.estimate_readings(changed, inputs.stations(spark, small_dir), insights.FIRST_READING, insights.LAST_READING)
    found = again.filter((F.col("station_id") == one.station_id) & (F.col("obs_date") == one.obs_date) & (F.col("datatype") == "PRCP")).first()
    assert found.measured == Decimal("777.5") and found.estimate == pytest.approx(one.estimate, rel=1e-12)


def test_estimates_complete_the_weather(spark, tiny_dir):
    missing = insights.fill_station_gaps(spark, tiny_dir).filter("measured IS NULL AND estimate IS NOT NULL AND datatype = 'TMAX'")
    weather = read_current(spark, f"{shared_dir(spark)}/warehouse", insights.FILLED_WEATHER)
    days = missing.join(inputs.stations(spark, tiny_dir), "station_id").select(F.col("station_name").alias("borough"), "obs_date").distinct()
    assert days.count() == days.join(weather.filter("temp_max_c IS NOT NULL"), ["borough", "obs_date"]).count() > 0


def _incidents(rows, distance=Decimal("0.001"), hours=12):
    """Every pair compared."""
    parent = list(range(len(rows)))

    def root(at):
        while parent[at] != at:
            at = parent[at]
        return at

    for i, (_, created, kind, lat, lon) in enumerate(rows):
        for j, (_, other, other_kind, other_lat, other_lon) in enumerate(rows[:i]):
            if (kind is not None and kind == other_kind and None not in (lat, lon, other_lat, other_lon) and abs(lat - other_lat) <= distance
                    and abs(lon - other_lon) <= distance and abs(created - other) <= dt.timedelta(hours=hours)):
                parent[root(i)] = root(j)
    groups = {}
    for at, row in enumerate(rows):
        groups.setdefault(root(at), []).append(row)
    return sorted((row[0], min(group, key=lambda r: (r[1], r[0]))[0], len(group)) for group in groups.values() for row in group)


def test_incidents_match_all_pairs(spark, small_dir):
    chance = random.Random(3)
    rows = []
    for number in range(900):
        kind = chance.choice(["Noise", "Noise", "Water", None])
        lat, lon = (None if chance.random() < 0.03 else Decimal(start) + Decimal(chance.randrange(60)) * Decimal("0.00025") for start in ("40.7", "-73.9"))
        rows.append((f"k{number}", NOON + dt.timedelta(hours=chance.randrange(0, 240, 3)), kind, lat, lon))
    rows += [(f"hot{number}", NOON + dt.timedelta(minutes=number), "Noise", Decimal("40.9"), Decimal("-73.8")) for number in range(300)]
    assert sorted(spark_rows(incident_reports(spark.createDataFrame(rows, PLACED)))) == _incidents(rows)


def test_a_chain_of_reports_is_one_incident(spark):
    """Each report is at the limit from the one before it; the one after is a microsecond too late."""
    rows = [(f"k{at:02}", NOON + dt.timedelta(hours=12 * at), "Water", Decimal("40.7") + at * Decimal("0.001"), Decimal("-73.9")) for at in range(40)]
    rows.append(("late", rows[-1][1] + dt.timedelta(hours=12, microseconds=1), *rows[-1][2:]))
    found = spark_rows(incident_reports(spark.createDataFrame(rows, PLACED)))
    assert sorted(found) == [(row[0], "k00", 40) for row in rows[:-1]] + [("late", "late", 1)]


def test_without_complaints_there_are_no_incidents(spark):
    assert spark_rows(incident_reports(spark.createDataFrame([], PLACED))) == []
