"""Landed page parsing, loading and validation, checked against a plain-Python reading of the pages."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.errors.exceptions.captured import SparkRuntimeException

from civicflow.config import REQUEST_FIELDS, TRUNCATED_FIELDS
from civicflow.plans import ingest
from civicflow.schemas import REQUEST_PAGES, REQUESTS_RAW, STATION_PAGES, STATIONS
from civicflow.sources import pages as page_ops

T0 = dt.datetime(2025, 1, 4, 10, 0, tzinfo=dt.timezone.utc)
FORMS = re.compile(r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{3})?)?", re.ASCII)


def parse_created(text):
    if text is None or not FORMS.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def expected_records(pages_rows, as_of):
    """Brute force: latest copy per file, json.loads, str.strip, cut to 500, flag dates."""
    latest = {}
    for name, landed, body in pages_rows:
        if name not in latest or (landed, body) > latest[name][:2]:
            latest[name] = (landed, body)
    out = []
    for name, (_, body) in latest.items():
        for record in json.loads(body):
            row = []
            for field in REQUEST_FIELDS:
                value = record.get(field)
                if value is not None and not isinstance(value, str):
                    value = json.dumps(value)
                if value is not None:
                    value = value.strip()
                    if field in TRUNCATED_FIELDS:
                        value = value[:500]
                row.append(value)
            created = row[1]
            parsed = parse_created(created)
            if created is None or created == "":
                flag = None
            elif parsed is None:
                flag = "UNPARSEABLE_DATE"
            elif parsed > as_of + dt.timedelta(days=1):
                flag = "FUTURE_DATE"
            else:
                flag = None
            out.append((*row, flag))
    return sorted(out, key=repr)


# Made-up pages with odd content: padding of every kind, numbers, absent and extra fields,
# an over-long descriptor, escaped non-ASCII, a page that lands twice and an empty page.
ODD_PAGES = [
    ("landing/run_date=2025-01-03/page-0.json", dt.datetime(2025, 1, 3, 10, 0), json.dumps([
        {"unique_key": " 7001\t", "created_date": "2025-01-02T08:00:00.000", "borough": " BK\n",
         "complaint_type": "heat/hot water", "latitude": 40.7, "location": {"latitude": "40.7"}},
        {"unique_key": "7002", "created_date": "2026-02-01", "descriptor": "x" * 600 + "  ",
         "incident_zip": "10001\n", "status": "Open "},
        {"created_date": "junk", "agency": "NYPD"},
    ])),
    ("landing/run_date=2025-01-03/page-1.json", dt.datetime(2025, 1, 3, 10, 1), "[]"),
    ("landing/run_date=2025-01-03/page-2.json", dt.datetime(2025, 1, 3, 10, 2),
     '[{"unique_key": "7003", "complaint_type": "Noise \\u2013 Street", "closed_date": null}]'),
    ("landing/run_date=2025-01-03/page-2.json", dt.datetime(2025, 1, 3, 10, 5),
     '[{"unique_key": "7003", "complaint_type": "Noise \\u2013 Street", "closed_date": null},'
     ' {"unique_key": "7004", "created_date": "2025-01-05T05:00:00"}]'),
]


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame([(10, T0, "1", *[None] * 10)], REQUESTS_RAW)


def test_load_request_pages_odd_rows(spark, history):
    pages = spark.createDataFrame(ODD_PAGES, REQUEST_PAGES)
    as_of = dt.datetime(2025, 1, 4, 5, 0)
    got = page_ops.load_request_pages(pages, history, T0, "UTC", as_of).collect()
    rows = sorted([tuple(r[f] for f in (*REQUEST_FIELDS, "date_flag")) for r in got], key=repr)
    assert rows == expected_records(ODD_PAGES, as_of)
    ids = [r.ingest_id for r in got]
    assert len(set(ids)) == len(ids) and min(ids) > 10
    assert {r.ingested_at for r in got} == {T0.replace(tzinfo=None)}


def test_load_request_pages_lookback(spark, history):
    pages = spark.createDataFrame(ODD_PAGES, REQUEST_PAGES)
    got = page_ops.load_request_pages(pages, history, T0, "UTC", dt.datetime(2025, 1, 4, 5, 0), days_back=2)
    assert sorted(r.unique_key for r in got.collect()) == ["7001", "7002", "7004"]


def test_request_page_that_is_not_an_array_fails(spark, history):
    bad = ODD_PAGES[:1] + [("landing/bad.json", dt.datetime(2025, 1, 3, 11, 0), '{"unique_key": "1"}')]
    pages = spark.createDataFrame(bad, REQUEST_PAGES)
    with pytest.raises((SparkRuntimeException, PythonException, Exception)) as err:
        page_ops.load_request_pages(pages, history, T0, "UTC").collect()
    assert "not a JSON array" in str(err.value)


def test_load_request_pages_matches_brute_force(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        table = pq.read_table(os.path.join(d, "request_pages.parquet")).to_pylist()
        rows = [(r["file_name"], r["landed_at"], r["body"]) for r in table]
        got = ingest.load_request_pages(spark, d).collect()
        landed = max(r[1] for r in rows)
        as_of = ingest.wall_clock_of(landed.astimezone(dt.timezone.utc))
        actual = sorted([tuple(r[f] for f in (*REQUEST_FIELDS, "date_flag")) for r in got], key=repr)
        assert actual == expected_records(rows, as_of)


# Made-up station responses: a good page, an error page, an empty object, a page with a
# reading lacking its date, and a page of a station that is not configured.
STATION_FILES = [
    ("st/station_id=S0/run_date=2025-01-03.json", "S0", dt.datetime(2025, 1, 3, 10, 0), json.dumps(
        {"metadata": {}, "results": [{"date": "2025-01-01T00:00:00", "datatype": "TMAX", "value": 4.5,
                                      "attributes": ",,W,"},
                                     {"datatype": "TMIN", "value": -1}]})),
    ("st/station_id=S1/run_date=2025-01-03.json", "S1", dt.datetime(2025, 1, 3, 10, 0),
     "<html><body>503</body></html>"),
    ("st/station_id=S1/run_date=2025-01-04.json", "S1", dt.datetime(2025, 1, 4, 10, 0), "{}"),
    ("st/station_id=X9/run_date=2025-01-03.json", "X9", dt.datetime(2025, 1, 3, 10, 0), json.dumps(
        {"results": [{"date": "2025-01-01T00:00:00", "datatype": "TMAX", "value": 9}]})),
]


def test_station_pages(spark):
    pages = spark.createDataFrame(STATION_FILES, STATION_PAGES)
    stations = spark.createDataFrame([("S0", "Manhattan", "a"), ("S1", "Queens", "b"), ("S2", "Queens", "c")],
                                     STATIONS)
    existing = spark.createDataFrame([], "ingest_id bigint")
    rows = page_ops.load_station_pages(pages, stations, existing, T0, "UTC").collect()
    assert sorted((r.station_id, r.station_name, r.date, r.datatype, str(r.value)) for r in rows) == [
        ("S0", "Manhattan", "", "TMIN", "-1.000"), ("S0", "Manhattan", "2025-01-01", "TMAX", "4.500")]
    report = {r.station_id: r for r in page_ops.station_load_report(pages, stations).collect()}
    assert (report["S0"].n_files, report["S0"].n_failed, report["S0"].n_rows, report["S0"].ok) == (1, 0, 2, True)
    assert (report["S1"].n_files, report["S1"].n_failed, report["S1"].n_rows, report["S1"].ok) == (2, 1, 0, False)
    assert (report["S2"].n_files, report["S2"].ok) == (0, False)
    assert "X9" not in report


def test_validate_request_pages(spark):
    rows = ODD_PAGES + [("landing/bad.json", dt.datetime(2025, 1, 3, 11, 0), "<html>"),
                        ("landing/mixed.json", dt.datetime(2025, 1, 3, 11, 0), '[{"unique_key": "1"}, 5]')]
    report = {r.file_name: r for r in page_ops.validate_request_pages(
        spark.createDataFrame(rows, REQUEST_PAGES)).collect()}
    first = report["landing/run_date=2025-01-03/page-0.json"]
    assert (first.valid_json, first.n_records, first.n_missing_key, first.n_nonstring, first.n_padded,
            first.n_overlong, first.n_extra) == (True, 3, 1, 1, 2, 1, 1)
    assert report["landing/run_date=2025-01-03/page-1.json"].n_records == 0
    second = report["landing/run_date=2025-01-03/page-2.json"]
    assert (second.n_records, second.n_missing_key) == (2, 0)
    for name in ("landing/bad.json", "landing/mixed.json"):
        assert report[name].valid_json is False and report[name].n_records is None


def test_loaders_match_sql(spark, small_dir, odd_dir):
    from tests.compare import check_against_sql
    for d in (small_dir, odd_dir):
        check_against_sql(ingest.load_request_pages(spark, d), d, ingest.LOAD_REQUEST_PAGES_SQL)
        check_against_sql(ingest.load_station_pages(spark, d), d, ingest.LOAD_STATION_PAGES_SQL)
        check_against_sql(ingest.station_load_report(spark, d), d, ingest.STATION_LOAD_REPORT_SQL)


def test_validation_and_upsert_match_sql(spark, small_dir, odd_dir):
    from tests.compare import check_against_sql
    for d in (small_dir, odd_dir):
        check_against_sql(ingest.validate_request_pages(spark, d), d, ingest.VALIDATE_REQUEST_PAGES_SQL)
        check_against_sql(ingest.upsert_current_requests(spark, d), d, ingest.UPSERT_CURRENT_REQUESTS_SQL)
