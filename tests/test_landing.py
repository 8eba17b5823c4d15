"""Folders of landed JSON files: each record once, with the file it came from, in batch and as a stream."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from civicflow.plans import landing
from civicflow.schemas import OBSERVATIONS_RAW, REQUESTS_RAW, STATIONS
from civicflow.sources.pages import load_request_pages

# Made-up files: compact and indented ones, an empty page, names with spaces and signs, an error page, a
# response with text behind it, and a station that isn't configured.
REQUEST_FILES = {
    "day=1/b.json": json.dumps([{"unique_key": " 1 ", "created_date": "2025-01-02", "complaint_type": "Heat"}, {"unique_key": None}]),
    "day=1/a+b 50%.json": json.dumps([{"unique_key": "2"}, {"unique_key": "3"}, {"unique_key": "2"}], indent=3).replace("\n", "\r\n"),
    "empty.json": " [ ] \n",
}
STATION_FILES = {
    "station_id=S0/1.json": json.dumps({"results": [{"date": "2025-01-01T00:00:00", "datatype": "TMAX", "value": 4.5}, {"datatype": "TMIN"}]}, indent=1),
    "station_id=S0/2.json": "<html>busy</html>",
    "station_id=S0/3.json": '{"results": [{"datatype": "TMAX"}]} x',
    "station_id=X9/1.json": json.dumps({"results": [{"datatype": "TMAX", "value": 1}]}),
}
ORIGINS = [
    ("requests", "requests/day=1/a+b 50%.json", 0, "2", None, None), ("requests", "requests/day=1/a+b 50%.json", 1, "3", None, None),
    ("requests", "requests/day=1/a+b 50%.json", 2, "2", None, None), ("requests", "requests/day=1/b.json", 0, "1", "2025-01-02", "Heat"),
    ("requests", "requests/day=1/b.json", 1, None, None, None), ("stations", "stations/station_id=S0/1.json", 0, "S0", "2025-01-01", "TMAX"),
    ("stations", "stations/station_id=S0/1.json", 1, "S0", "", "TMIN"),
]


def _write(folder, files):
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as out:
            out.write(text)


@pytest.fixture
def folder():
    made = tempfile.mkdtemp(prefix="landing +")
    _write(os.path.join(made, "requests"), REQUEST_FILES)
    _write(os.path.join(made, "stations"), STATION_FILES)
    return made


@pytest.fixture(scope="module")
def stations(spark):
    return spark.createDataFrame([("S0", "Queens", "a"), ("S1", "Bronx", "b")], STATIONS)


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_each_record_is_loaded_once_with_its_file(spark, folder, stations):
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    assert _rows(landing.load_landed_files(spark, folder, stations, warehouse)) == sorted(ORIGINS, key=str)
    assert landing.load_landed_files(spark, folder, stations, warehouse).collect() == []
    _write(folder, {"requests/later.json": '[{"unique_key": "9"}]'})
    assert _rows(landing.load_landed_files(spark, folder, stations, warehouse)) == [("requests", "requests/later.json", 0, "9", None, None)]
    stored = landing.landed_stores(spark, warehouse)["requests"].read().orderBy("ingest_id").collect()
    assert [row["ingest_id"] for row in stored] == [*range(1, 7)]
    assert [(row["unique_key"], row["complaint_type"]) for row in stored[3:]] == [("1", "Heat"), (None, None), ("9", None)]


def test_a_stopped_load_is_done_again(spark, folder, stations, monkeypatch):
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    with monkeypatch.context() as patch:
        patch.setattr(landing.RawTable, "record_files", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            landing.load_landed_files(spark, folder, stations, warehouse)
    landing.load_landed_files(spark, folder, stations, warehouse)
    stores = landing.landed_stores(spark, warehouse)
    assert _rows(landing.record_origins({feed: store.read() for feed, store in stores.items()})) == sorted(ORIGINS, key=str)


def test_a_stream_gives_the_same_rows(spark, folder, stations):
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    assert _rows(landing.stream_landed_files(spark, folder, stations, warehouse, max_files_per_trigger=2)) == sorted(ORIGINS, key=str)
    _write(folder, {"requests/later.json": '[{"unique_key": "9"}]'})
    again = _rows(landing.stream_landed_files(spark, folder, stations, warehouse))
    assert again == sorted([*ORIGINS, ("requests", "requests/later.json", 0, "9", None, None)], key=str)


def test_text_behind_a_request_page_fails_the_load(spark, folder, stations):
    _write(folder, {"requests/bad.json": '[{"unique_key": "9"}] []'})
    with pytest.raises(Exception, match="not a JSON array"):
        landing.load_landed_files(spark, folder, stations, tempfile.mkdtemp(prefix="warehouse-"))


def test_ids_follow_history_and_no_task_orders_all_files(spark, folder, stations):
    history = spark.createDataFrame([(40, None, "1", *[None] * 10)], REQUESTS_RAW.simpleString()[7:-1].replace(":", " "))
    readings = spark.createDataFrame([], OBSERVATIONS_RAW)
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    landing.load_landed_files(spark, folder, stations, warehouse, history, readings)
    stored = landing.landed_stores(spark, warehouse)["requests"].batches()
    assert sorted(row[0] for row in stored.select("ingest_id").collect()) == [*range(41, 46)]
    pages = landing.landed_pages(spark, folder, "requests")
    plan = load_request_pages(pages, history, dt.datetime(2025, 1, 4), "UTC")
    assert "SinglePartition" not in plan._jdf.queryExecution().toString()


def test_a_folder_without_files_loads_nothing(spark, stations):
    empty = tempfile.mkdtemp(prefix="landing-")
    assert landing.load_landed_files(spark, empty, stations, tempfile.mkdtemp(prefix="warehouse-")).collect() == []
