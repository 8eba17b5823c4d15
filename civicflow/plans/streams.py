"""Streaming jobs over the stored page and raw tables.

Each job reads its input table as a file stream, runs until everything
available is processed (``availableNow``) and returns the resulting table.
Running the same job again on the same warehouse and checkpoint resumes where
it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.plans import inputs
from civicflow.plans.ingest import latest_instant, wall_clock_of
from civicflow.plans.oracle import with_staged
from civicflow.schemas import OBSERVATIONS_RAW, REQUESTS_LOADED
from civicflow.session import join_path, scratch_path
from civicflow.streaming import ingest as streaming


# The maintained counts equal the staged complaints per day and borough of the whole table.
STREAM_DAILY_BOROUGH_COUNTS_SQL = with_staged("""
SELECT complaint_date, borough, CAST(count(*) AS BIGINT) AS complaints
FROM stg_complaints GROUP BY complaint_date, borough""")


def _root(spark: SparkSession, warehouse: str | None, purpose: str) -> str:
    return warehouse or scratch_path(spark, purpose)


def stream_request_pages(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stream the landed request pages into a raw request store; returns the appended rows."""
    root = _root(spark, warehouse, "stream_request_pages")
    pages_table = inputs.request_pages(spark, data_dir)
    as_of = wall_clock_of(latest_instant((pages_table, "landed_at")))
    store_path = join_path(root, "requests_raw")
    query = streaming.start_request_ingest(
        streaming.page_table_stream(spark, data_dir, "request_pages"), store_path,
        streaming.checkpoint_of(root, "request_pages"), inputs.requests_raw(spark, data_dir), as_of)
    query.awaitTermination()
    return streaming.store_rows(spark, store_path, REQUESTS_LOADED)


def stream_station_pages(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stream the landed station responses into a raw observation store; returns the appended rows."""
    root = _root(spark, warehouse, "stream_station_pages")
    store_path = join_path(root, "observations_raw")
    query = streaming.start_station_ingest(
        streaming.page_table_stream(spark, data_dir, "station_pages", station=True),
        inputs.stations(spark, data_dir), store_path, streaming.checkpoint_of(root, "station_pages"),
        inputs.observations_raw(spark, data_dir))
    query.awaitTermination()
    return streaming.store_rows(spark, store_path, OBSERVATIONS_RAW)


def stream_current_requests(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Keep the current version of every request from the stream of landed request pages."""
    root = _root(spark, warehouse, "stream_current_requests")
    state_root = join_path(root, "current_state")
    query = streaming.start_current_requests(
        streaming.page_table_stream(spark, data_dir, "request_pages"), state_root,
        streaming.checkpoint_of(root, "current_requests"), inputs.requests_raw(spark, data_dir))
    query.awaitTermination()
    return streaming.current_requests_table(spark, state_root)


def stream_daily_borough_counts(spark: SparkSession, data_dir: str,
                                warehouse: str | None = None) -> DataFrame:
    """Staged complaint counts per day and borough, maintained from streaming raw deliveries."""
    root = _root(spark, warehouse, "stream_daily_borough_counts")
    state_root = join_path(root, "counts_state")
    query = streaming.start_daily_borough_counts(
        streaming.raw_request_stream(spark, data_dir), state_root,
        streaming.checkpoint_of(root, "daily_borough_counts"))
    query.awaitTermination()
    return streaming.daily_borough_counts_table(spark, state_root)
