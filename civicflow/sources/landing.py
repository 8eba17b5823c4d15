"""Folders of landed JSON files, read in batch or as a stream.

A landing folder has a sub-folder for each feed: ``requests`` with one JSON array of request records per
file, and ``stations`` with one station response per file, anywhere below a folder ``station_id=<id>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.schemas import REQUEST_PAGES, STATION_PAGES
from civicflow.session import join_path
from civicflow.sinks.files import exists, path_below_root

REQUESTS, STATIONS = "requests", "stations"


def _below(path: Column, folder: str) -> Column:
    """The part of a reported file path below ``folder``, decoded."""
    inner = F.regexp_replace(path, r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(?=/)", "")
    return F.url_decode(F.replace(F.substring(inner, len(folder.rstrip("/")) + 2, 1 << 30), F.lit("+"), F.lit("%2B")))


def landed_pages(spark: SparkSession, folder: str, feed: str, stream: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of one feed as page rows: ``file_name`` (its path below ``folder``), ``landed_at``, ``body``.

    Pages of stations also have the ``station_id`` of the first folder that names one.  A batch read of a
    feed without a folder is empty.  The files are listed once, when the frame is made: files that land
    later are left to the next load.
    """
    path, schema = join_path(folder, feed), STATION_PAGES if feed == STATIONS else REQUEST_PAGES
    if not stream and not exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = (spark.readStream if stream else spark.read).format("text")
    reader = reader.option("wholetext", True).option("recursiveFileLookup", True)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.load(path).select(
        _below(F.col("_metadata.file_path"), path_below_root(spark, folder)).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("body"))
    pages = pages.withColumn("station_id", F.regexp_extract("file_name", r"(?:\A|/)station_id=([^/]+)/", 1))
    return pages.select(*schema.fieldNames())
