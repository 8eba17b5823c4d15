"""Export of the raw, staging and mart layers to a relational database over JDBC, and reading back.

Writes go through Spark's JDBC writer from every partition in parallel with
batched inserts; reads split the table into ranges of a numeric or date
column so each task reads its own slice.  The driver class and URL are the
caller's; credentials come from the ``properties`` mapping.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                mode: str = "overwrite", batch_size: int = 10_000, writers: int | None = None,
                truncate: bool = True) -> None:
    """Write ``df`` to ``table``; ``truncate`` keeps the table definition on overwrite."""
    out = df if writers is None else df.repartition(writers)
    (out.write.format("jdbc")
     .option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).option("truncate", str(truncate).lower())
     .options(**dict(properties or {}))
     .mode(mode).save())


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
               partition_column: str | None = None, lower_bound: str | int | None = None,
               upper_bound: str | int | None = None, partitions: int = 8,
               fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` back, in ``partitions`` parallel range scans when a partition column is given."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", fetch_size).options(**dict(properties or {})))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", partitions))
    return reader.load()


LAYER_TABLES: dict[str, str] = {
    "raw_requests": "raw_311_complaints",
    "raw_observations": "raw_weather_observations",
    "staged_complaints": "stg_complaints",
    "staged_weather": "stg_weather_daily",
    "mart": "mart_complaints_weather",
    "run_log": "pipeline_log",
}


def export_layers(layers: Mapping[str, DataFrame], url: str,
                  properties: Mapping[str, str] | None = None) -> None:
    """Write each named layer to its table (names as in ``LAYER_TABLES``)."""
    for layer, df in layers.items():
        write_table(df, url, LAYER_TABLES.get(layer, layer), properties)
