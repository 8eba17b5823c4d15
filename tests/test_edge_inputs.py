"""Inputs at the edge of what the rules accept: text after a page, bounds, regressions without a solution."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicflow.functions.geo import valid_coordinates
from civicflow.operators.analytics import weather_effect_regression
from civicflow.sources import pages as page_ops

# Made up for the test: pages with something after, before or around the one JSON value.
TRAILING = ['[{"unique_key":"1"}][{"unique_key":"2"}]', '[{"unique_key":"1"}] junk', '[{"unique_key":"1"}], 2',
            '[{"unique_key":"1"}]] junk [', '[{"unique_key":"1"}]} junk {"v":1']


@pytest.mark.parametrize("body", TRAILING)
def test_request_page_with_more_than_one_value_is_refused(spark, body):
    pages = spark.createDataFrame([("f", dt.datetime(2025, 1, 1), body)], "file_name string, landed_at timestamp, body string")
    assert page_ops.validate_request_pages(pages).first().valid_json is False
    with pytest.raises(Exception, match="not a JSON array"):
        page_ops.parse_request_pages(pages).collect()


def test_station_page_with_trailing_text_counts_as_failed(spark):
    good = '{"results":[{"date":"2025-01-01T00:00:00","datatype":"TMAX","value":1.0}]}'
    pages = spark.createDataFrame(
        [(f"f{i}", "S", dt.datetime(2025, 1, 1), body) for i, body in enumerate([good, f"{good} junk", good + good, f" {good} "])],
        "file_name string, station_id string, landed_at timestamp, body string")
    stations = spark.createDataFrame([("S", "Queens", "site")], "station_id string, station_name string, site_name string")
    row = page_ops.station_load_report(pages, stations).first()
    assert (row.n_files, row.n_failed, row.n_rows) == (4, 2, 2)


def test_coordinate_bounds_are_exact(spark):
    cases = [("40.4", True), ("41.0", True), ("40.3999999999999999999", False), ("41.0000000000000000001", False),
             ("40." + "3" + "9" * 40, False), ("41." + "0" * 40 + "1", False), ("41." + "0" * 50, True), ("40.75", True)]
    rows = spark.createDataFrame(cases, "lat string, inside boolean")
    found = rows.select("lat", "inside", F.coalesce(valid_coordinates(F.col("lat"), F.lit("-74.0")), F.lit(False)).alias("got"))
    assert [r.lat for r in found.collect() if r.got != r.inside] == []


@pytest.mark.parametrize("days", [
    [(d, 10 + d, 5.0) for d in range(1, 9)],  # constant rainfall
    [(1, 10, 5.0)],  # one usable day
    [(d, 10 + d, 2.0 * (10 + d)) for d in range(1, 9)],  # collinear
])
def test_regression_without_a_unique_fit_is_null(spark, days):
    mart = spark.createDataFrame([(dt.date(2025, 1, d), "Queens", "Noise", d * 3, float(t), rain) for d, t, rain in days],
                                 "complaint_date date, borough string, complaint_type string, complaint_count long, t double, p double")
    mart = mart.select("*", F.col("t").cast("decimal(12,3)").alias("temp_max_c"), F.col("p").cast("decimal(12,3)").alias("precipitation_mm"),
                       F.lit("Warm").alias("temp_category"), F.lit("Dry").alias("precip_category"))
    row = weather_effect_regression(mart).first()
    assert row.n_days == len(days)
    assert (row.intercept, row.coef_temp, row.coef_precip, row.r2) == (None,) * 4
