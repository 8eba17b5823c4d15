"""Column functions on small hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from civicflow.config import BOROUGH_ALIASES
from civicflow.functions.bands import precipitation_band, temperature_band
from civicflow.functions.dates import date_flag, parse_feed_timestamp, wall_clock
from civicflow.functions.geo import valid_coordinates, validate_zip
from civicflow.functions.text import normalize_borough, strip_unicode, title_case, truncate
from civicflow.operators import measures


def _values(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_and_truncate(spark):
    assert _values(spark, ["\t a \n", " b　", "\x1cc\x1f", None, "  "], strip_unicode) == [
        "a", "b", "c", None, ""]
    assert _values(spark, ["x" * 501], lambda c: truncate(c, 500)) == ["x" * 500]


def test_title_case(spark):
    got = _values(spark, ["HEAT/HOT WATER", "non-emergency o'brien 3RD", " noise – street ", "élan ÉCOLE",
                          None, ""], title_case)
    assert got == ["Heat/Hot Water", "Non-Emergency O'Brien 3rd", "Noise – Street", "Élan École", None, ""]
    assert _values(spark, got[:4], title_case) == got[:4]


def test_borough(spark):
    got = _values(spark, ["MN", " manhattan ", "Brooklyn ", "KINGS", None, "\tBX"],
                  lambda c: normalize_borough(c, BOROUGH_ALIASES))
    assert got == ["Manhattan", "Manhattan", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_feed_timestamps(spark):
    got = _values(spark, ["2025-01-07T08:00:00.000", "2025-01-07", "2025-01-07T08:00:00",
                          "2025-01-07 08:00:00", "2025-02-30", "2025-01-07T24:00:00", "2025-01-07T08:00:00.00",
                          " 2025-01-07", "N/A", ""], parse_feed_timestamp)
    assert got[:3] == [dt.datetime(2025, 1, 7, 8), dt.datetime(2025, 1, 7), dt.datetime(2025, 1, 7, 8)]
    assert got[3:] == [None] * 7


def test_date_flags(spark):
    as_of = wall_clock(dt.datetime(2025, 1, 10))
    got = _values(spark, ["2025-01-11T00:00:00.000", "2025-01-11T00:00:01.000", "junk", "", None],
                  lambda c: date_flag(c, as_of))
    assert got == [None, "FUTURE_DATE", "UNPARSEABLE_DATE", None, None]


def test_zip_and_coordinates(spark):
    assert _values(spark, ["0", "1001", "100011", "10001-1234", "00000", "10001\n"], validate_zip) == [
        None, None, None, None, "00000", None]
    pairs = [("40.75", "-73.99", True), ("41.0", "-73.7", True), ("4.07e1", "-73.9", False),
             ("+40.7", "-73.9", False), (".5", "-73.9", False), ("40.4", "-74.3", True),
             ("41.01", "-73.9", False), ("N/A", "-73.9", False), (None, "-73.9", False)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    got = [bool(r[0]) if r[0] is not None else False
           for r in df.select(valid_coordinates(F.col("a"), F.col("b"))).collect()]
    assert got == [ok for _, _, ok in pairs]


def test_bands(spark):
    temps = _values(spark, [4.9, 5.0, 18.0, 27.0, 32.0, None], temperature_band, "double")
    assert temps == ["Cold (below 5°C)", "Cool (5–18°C)", "Warm (18–27°C)", "Hot (27–32°C)",
                     "Extreme Heat (32°C+)", "Cold (below 5°C)"]
    rain = _values(spark, [0.0, 0.1, 5.0, 5.1, 25.0, 25.1, None], precipitation_band, "double")
    assert rain == ["Dry", "Light Rain", "Light Rain", "Moderate Rain", "Moderate Rain", "Heavy Rain", "Dry"]
    assert _values(spark, [None], lambda c: temperature_band(c, "No weather"), "double") == ["No weather"]


def test_measures_take_slicers_and_groups(spark):
    mart = spark.createDataFrame(
        [(dt.date(2024, 9, 1), "Bronx", "A", 2), (dt.date(2024, 9, 1), "Queens", "A", 3),
         (dt.date(2024, 9, 2), "Queens", "B", 4)],
        "complaint_date date, borough string, complaint_type string, complaint_count bigint")
    assert measures.total_complaints(mart, where=F.col("borough") == "Queens").first().total == 7
    by = {r.borough: r.total for r in measures.total_complaints(mart, by=["borough"]).collect()}
    assert by == {"Bronx": 2, "Queens": 7}
    assert measures.total_complaints(mart.limit(0)).first().total == 0
