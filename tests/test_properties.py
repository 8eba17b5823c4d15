"""Properties of staging, weather and the mart over generated raw deliveries.

Every generated table is small, with few keys so that keys repeat across
deliveries, and with dirty values (bad dates, padded and unknown boroughs,
invalid zips and coordinates) drawn alongside clean ones.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from civicflow.operators.mart import MART_COLUMNS, daily_mart
from civicflow.operators.staging import stage_complaints
from civicflow.operators.weather import stage_weather
from civicflow.plans.ingest import absorb_batch
from civicflow.schemas import OBSERVATIONS_RAW, REQUESTS_RAW, STATIONS
from tests.compare import assert_same_rows

LOADS = [dt.datetime(2025, 1, 8, 5, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 9, 5, tzinfo=dt.timezone.utc),
         dt.datetime(2025, 1, 10, 5, tzinfo=dt.timezone.utc)]
CREATED = ["2025-01-06T08:00:00.000", "2025-01-07T23:59:59.500", "2025-01-07", "2025-01-08T10:00:00",
           "2024-07-31T23:59:59.999", "2024-08-01T00:00:00.000", "2025-02-30", "not a date", "", None]
CLOSED = [None, "2025-01-06T07:00:00.000", "2025-01-08T00:00:01.300", "2025-01-07T23:59:59.500",
          "2025-01-09"]
TYPES = ["NOISE - RESIDENTIAL", "heat/hot water", " Illegal Parking ", None]
BOROUGHS = ["MN", "bk", " QUEENS ", "STATEN ISLAND", "BX", "Unspecified", None]
ZIPS = ["10001", "1001", "10001\n", None]
COORDS = [("40.75", "-73.99"), ("4.07e1", "-73.9"), ("40.7", None), ("41.5", "-73.9"), (None, None)]
STATION_ROWS = [("S0", "Manhattan", "Central"), ("S1", "Queens", "East"), ("S2", "Queens", "North"),
                ("S3", "Staten Island", "West")]

request = st.tuples(
    st.sampled_from(range(len(LOADS))), st.sampled_from(["k1", "k2", "k3", "k4", "k5", None]),
    st.sampled_from(CREATED), st.sampled_from(CLOSED), st.sampled_from(TYPES), st.sampled_from(BOROUGHS),
    st.sampled_from(ZIPS), st.sampled_from(COORDS))
reading = st.tuples(
    st.sampled_from(range(len(LOADS))), st.sampled_from([s[0] for s in STATION_ROWS] + ["S9"]),
    st.sampled_from(["2025-01-06", "2025-01-07", "2025-01-08", ""]),
    st.sampled_from(["TMAX", "TMIN", "PRCP", "SNOW", "AWND", "SNWD"]),
    st.sampled_from([Decimal("-3.5"), Decimal("0"), Decimal("4.25"), Decimal("27"), Decimal("32.1")]))


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i + 1, LOADS[load], key, created, closed, ctype, None, borough, zip_, lat, lon, None, None)
         for i, (load, key, created, closed, ctype, borough, zip_, (lat, lon)) in enumerate(rows)],
        REQUESTS_RAW)


def _observations(spark, rows):
    return spark.createDataFrame(
        [(i + 1, LOADS[load], station, None, date, datatype, value, None)
         for i, (load, station, date, datatype, value) in enumerate(rows)], OBSERVATIONS_RAW)


def _rows(df):
    return [tuple(r) for r in df.collect()]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(requests=st.lists(request, min_size=1, max_size=25), readings=st.lists(reading, max_size=25))
def test_mart_properties(spark, requests, readings):
    raw = _requests(spark, requests)
    stations = spark.createDataFrame(STATION_ROWS, STATIONS)
    weather = stage_weather(_observations(spark, readings), stations)
    staged = stage_complaints(raw)
    mart = daily_mart(staged, weather)

    # Weather is unique per borough and day, so the join cannot multiply complaints.
    assert weather.groupBy("borough", "obs_date").count().filter("count > 1").count() == 0
    # Every staged complaint is counted once in the mart.
    total = mart.agg({"complaint_count": "sum"}).first()[0] or 0
    assert total == staged.count()
    # Coordinates are kept or dropped as a pair.
    assert staged.filter("(lat IS NULL) <> (lon IS NULL)").count() == 0

    # Partitioning the input differently changes nothing.
    assert_same_rows(_rows(stage_complaints(raw.repartition(3, "ingest_id"))), _rows(staged))
    # Delivering a batch again leaves the mart unchanged.
    replayed = raw.unionByName(raw.filter(raw.ingested_at == LOADS[-1]))
    assert_same_rows(_rows(daily_mart(stage_complaints(replayed), weather)), _rows(mart))

    # Folding the last load into the mart of the earlier loads equals a rebuild.
    history = raw.filter(raw.ingested_at < LOADS[-1])
    batch = raw.filter(raw.ingested_at == LOADS[-1])
    before = daily_mart(stage_complaints(history), weather)
    # Both ways of finding the batch keys' history: broadcast hash pre-filter and plain join.
    for limit in (1_000_000, 0):
        folded = absorb_batch(history, batch, _observations(spark, readings), stations, before,
                              key_filter_limit=limit)
        assert_same_rows(_rows(folded.select(*MART_COLUMNS)), _rows(mart.select(*MART_COLUMNS)))
