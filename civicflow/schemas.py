"""Declared schemas of every stored relation.  Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

from civicflow.config import REQUEST_FIELDS

READING = T.DecimalType(12, 3)
COORDINATE = T.DecimalType(18, 15)

REQUEST_RECORD = T.StructType([T.StructField(name, T.StringType()) for name in REQUEST_FIELDS])
REQUEST_PAGE = T.ArrayType(REQUEST_RECORD)

STATION_RESULT = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("datatype", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("attributes", T.StringType()),
    # Read as text and cast afterwards, so one odd value cannot void the whole page.
    T.StructField("value", T.StringType()),
])
STATION_BODY = T.StructType([T.StructField("results", T.ArrayType(STATION_RESULT))])

REQUESTS_RAW = T.StructType([
    T.StructField("ingest_id", T.LongType(), False),
    T.StructField("ingested_at", T.TimestampType(), False),
    *[T.StructField(name, T.StringType()) for name in REQUEST_FIELDS],
])
REQUESTS_LOADED = T.StructType([*REQUESTS_RAW.fields, T.StructField("date_flag", T.StringType())])

# Where a loaded record came from: its file, and its place among the file's records.
ORIGIN = [T.StructField("file_name", T.StringType()), T.StructField("position", T.LongType())]
REQUESTS_LANDED = T.StructType([*REQUESTS_LOADED.fields, *ORIGIN])

OBSERVATIONS_RAW = T.StructType([
    T.StructField("ingest_id", T.LongType(), False),
    T.StructField("ingested_at", T.TimestampType(), False),
    T.StructField("station_id", T.StringType(), False),
    T.StructField("station_name", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("datatype", T.StringType()),
    T.StructField("value", READING),
    T.StructField("attributes", T.StringType()),
])
OBSERVATIONS_LANDED = T.StructType([*OBSERVATIONS_RAW.fields, *ORIGIN])

STATIONS = T.StructType([
    T.StructField("station_id", T.StringType(), False),
    T.StructField("station_name", T.StringType(), False),
    T.StructField("site_name", T.StringType()),
])

RUN_LOG = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("ran_at", T.TimestampType(), False),
    T.StructField("rows_311", T.LongType(), False),
    T.StructField("rows_weather", T.LongType(), False),
])

REQUEST_PAGES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

STATION_PAGES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("station_id", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

TABLES: dict[str, T.StructType] = {
    "requests_raw": REQUESTS_RAW,
    "observations_raw": OBSERVATIONS_RAW,
    "stations": STATIONS,
    "run_log": RUN_LOG,
    "request_pages": REQUEST_PAGES,
    "station_pages": STATION_PAGES,
}
