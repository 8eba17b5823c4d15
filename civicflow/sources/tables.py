"""Reading the stored raw tables.

Tables are Parquet, one folder or file per table below a data folder.  Reads
project to the declared columns so that downstream column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.schemas import TABLES
from civicflow.session import join_path


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table and keep its declared columns in declared order."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLES.get(name)
    if schema is None:
        return df
    return df.select(*schema.fieldNames())


def register_views(frames: dict[str, DataFrame]) -> None:
    """Expose relations to SQL by name (temporary views of the session)."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
