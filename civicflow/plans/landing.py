"""Loading folders of landed JSON files into the raw tables, each record with the file it came from."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.plans.ingest import append_observation_batch, append_request_batch
from civicflow.schemas import OBSERVATIONS_LANDED, REQUESTS_LANDED
from civicflow.session import join_path
from civicflow.sinks.raw import RawTable
from civicflow.sources.landing import REQUESTS, STATIONS, landed_pages
from civicflow.streaming.ingest import checkpoint_of, start_request_ingest, start_station_ingest

# What a record's id, date and type are in each feed.
_DESCRIBED = {REQUESTS: ("unique_key", "created_date", "complaint_type"), STATIONS: ("station_id", "date", "datatype")}


def landed_stores(spark: SparkSession, warehouse: str, requests: DataFrame | None = None,
                  observations: DataFrame | None = None) -> dict[str, RawTable]:
    """The raw tables that landed files are loaded into, by feed; the frames are what the tables held before."""
    return {REQUESTS: RawTable(spark, join_path(warehouse, "requests_raw"), REQUESTS_LANDED, requests),
            STATIONS: RawTable(spark, join_path(warehouse, "observations_raw"), OBSERVATIONS_LANDED, observations)}


def record_origins(rows: dict[str, DataFrame]) -> DataFrame:
    """``feed, file_name, position, record_id, record_date, record_type`` of loaded rows, given by feed."""
    parts = [loaded.select(F.lit(feed).alias("feed"), "file_name", "position",
                           *[F.col(name).alias(to) for name, to in zip(_DESCRIBED[feed], ("record_id", "record_date", "record_type"))])
             for feed, loaded in rows.items()]
    return reduce(DataFrame.unionByName, parts)


def load_landed_files(spark: SparkSession, landing_dir: str, stations: DataFrame, warehouse: str,
                      requests: DataFrame | None = None, observations: DataFrame | None = None,
                      run_ts: dt.datetime | None = None) -> DataFrame:
    """Append the records of all files that no earlier load took; return where each came from.

    A request file that isn't one JSON array of records fails the load, and nothing of it is kept.  Other
    files of stations than JSON objects are skipped.  Files are told apart by their path below
    ``landing_dir``.  A load that was stopped is done again by the next one, without doubling rows.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    stores, loaded = landed_stores(spark, warehouse, requests, observations), {}
    for feed, store in stores.items():
        pages, batch = landed_pages(spark, landing_dir, feed), store.next_batch()
        if store.new_files(pages.select("file_name"), batch).isEmpty():
            loaded[feed] = spark.createDataFrame([], store.schema)
        elif feed == REQUESTS:
            loaded[feed] = append_request_batch(spark, store, pages, run_ts, batch)
        else:
            loaded[feed] = append_observation_batch(spark, store, pages, stations, run_ts, batch)
    return record_origins(loaded)


def stream_landed_files(spark: SparkSession, landing_dir: str, stations: DataFrame, warehouse: str,
                        requests: DataFrame | None = None, observations: DataFrame | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Load a landing folder as streams until all files are taken; return the origins of all rows so far.

    Each stream goes on where it stopped.  The rows are those of ``load_landed_files``; a warehouse is
    filled by one of the two only, as both number their batches.
    """
    stores = landed_stores(spark, warehouse, requests, observations)
    pages = {feed: landed_pages(spark, landing_dir, feed, stream=True, max_files_per_trigger=max_files_per_trigger) for feed in stores}
    running = [
        start_request_ingest(pages[REQUESTS], stores[REQUESTS].path, checkpoint_of(warehouse, REQUESTS), requests, schema=REQUESTS_LANDED),
        start_station_ingest(pages[STATIONS], stations, stores[STATIONS].path, checkpoint_of(warehouse, STATIONS), observations,
                             schema=OBSERVATIONS_LANDED)]
    for query in running:
        query.awaitTermination()
    return record_origins({feed: store.batches() for feed, store in stores.items()})
