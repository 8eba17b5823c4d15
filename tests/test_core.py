import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from civicflow.plans import core
from tests.compare import assert_same_rows, check_against_sql, spark_rows

# The bands and where they begin.
WARMTH = [(-99, "Cold (below 5°C)"), (5, "Cool (5–18°C)"), (18, "Warm (18–27°C)"), (27, "Hot (27–32°C)"), (32, "Extreme Heat (32°C+)")]
WETNESS = [(-100, "Dry"), (0, "Light Rain"), (5, "Moderate Rain"), (25, "Heavy Rain")]


def test_stage_complaints_matches_sql(spark, small_dir):
    check_against_sql(core.stage_complaints(spark, small_dir), small_dir, core.STAGE_COMPLAINTS_SQL)
    assert spark.table("stg_complaints").count() > 0


def test_stage_complaints_odd_rows(spark, odd_dir):
    check_against_sql(core.stage_complaints(spark, odd_dir), odd_dir, core.STAGE_COMPLAINTS_SQL)


def test_latest_request_versions(spark, small_dir):
    check_against_sql(core.latest_request_versions(spark, small_dir), small_dir,
                      core.LATEST_REQUEST_VERSIONS_SQL)


def _plain_weather(data_dir):
    """Highest reading of each kind per borough and day, read and compared in plain Python."""
    boroughs = {s["station_id"]: s["station_name"] for s in pq.read_table(f"{data_dir}/stations.parquet").to_pylist()}
    kinds = ["TMAX", "TMIN", "PRCP", "SNOW", "AWND"]
    days = {}
    for row in pq.read_table(f"{data_dir}/observations_raw.parquet").to_pylist():
        if row["station_id"] in boroughs and re.fullmatch(r"\d{4}-\d\d-\d\d", row["date"]):
            day = days.setdefault((boroughs[row["station_id"]], dt.date.fromisoformat(row["date"])), dict.fromkeys(kinds))
            if row["datatype"] in day and row["value"] is not None:
                day[row["datatype"]] = max(row["value"], row["value"] if day[row["datatype"]] is None else day[row["datatype"]])
    rows = {}
    for (borough, date), day in days.items():
        high, low, *others = (day[kind] for kind in kinds)
        middle = None if None in (high, low) else ((high + low) / 2).quantize(Decimal("0.1"), ROUND_HALF_UP)
        for name in (borough, *{"Manhattan": ["Bronx"], "Queens": ["Brooklyn"]}.get(borough, [])):
            rows[name, date] = (high, low, middle, *others)
    return rows


def test_stage_weather_equals_plain_python(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same_rows(spark_rows(core.stage_weather(spark, d)), [(*key, *row) for key, row in _plain_weather(d).items()])


def test_stage_weather_latest_mean(spark, small_dir):
    check_against_sql(core.stage_weather_latest_mean(spark, small_dir), small_dir,
                      core.STAGE_WEATHER_LATEST_MEAN_SQL)


def test_build_mart_equals_plain_python(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        weather, groups = _plain_weather(d), {}
        for row in core.stage_complaints(spark, d).collect():
            groups.setdefault((row.complaint_date, row.borough, row.complaint_type), []).append(row.resolution_hours)
        want = []
        for (date, borough, kind), every in groups.items():
            hours, readings = [x for x in every if x is not None], weather.get((borough, date), (None,) * 6)
            warm, rain = (-99 if readings[at] is None else readings[at] for at in (0, 3))
            want.append((date, borough, kind, len(every), sum(hours) / len(hours) if hours else None, *readings,
                         [name for least, name in WARMTH if warm >= least][-1], [name for over, name in WETNESS if rain > over][-1],
                         len(hours), round(sum(hours) * 3_600_000_000)))
        got = [(*row[:-1], row[-1] or 0) for row in spark_rows(core.build_mart(spark, d))]
        assert_same_rows(got, want)
