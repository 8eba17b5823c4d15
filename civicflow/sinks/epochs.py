"""Versioned state tables for micro-batch jobs, committed once per epoch.

Each epoch writes the new contents of every state table it owns to
``<root>/<table>/epoch=<n>/`` (overwriting an earlier attempt of the same
epoch) and then writes the marker ``<root>/_commits/<n>``.  Readers and the next
epoch use the latest committed epoch only, so an epoch that failed half-way is
invisible and its replay starts from the same committed state.

A table can also be kept as a log: each epoch writes only what it adds, and
readers take the union of the committed epochs' folders (``read_log``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicflow.session import join_path
from civicflow.sinks.files import exists, list_dirs, list_files, write_text


def _commits(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n) for n in list_files(spark, join_path(root, "_commits")) if n.isdigit())


def last_committed(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The latest committed epoch (strictly before ``before`` when given)."""
    done = [e for e in _commits(spark, root) if before is None or e < before]
    return done[-1] if done else None


def read_state(spark: SparkSession, root: str, table: str, schema: T.StructType,
               before: int | None = None) -> DataFrame | None:
    """Contents of ``table`` at the latest committed epoch, or None if never committed."""
    epoch = last_committed(spark, root, before)
    if epoch is None:
        return None
    folder = join_path(root, table, f"epoch={epoch}")
    if f"epoch={epoch}" not in list_dirs(spark, join_path(root, table)):
        return None
    return spark.read.schema(schema).parquet(folder)


def write_state(df: DataFrame, root: str, table: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(join_path(root, table, f"epoch={epoch}"))


def commit(spark: SparkSession, root: str, epoch: int) -> None:
    marker = join_path(root, "_commits", str(epoch))
    if not exists(spark, marker):
        write_text(spark, marker, "")


def epochs_with(spark: SparkSession, root: str, table: str, before: int | None = None) -> list[int]:
    """Committed epochs (strictly before ``before`` when given) that wrote ``table``, oldest first."""
    written = {n.split("=", 1)[1] for n in list_dirs(spark, join_path(root, table)) if n.startswith("epoch=")}
    return [e for e in _commits(spark, root) if str(e) in written and (before is None or e < before)]


def read_log(spark: SparkSession, root: str, table: str, schema: T.StructType, since: int | None = None,
             before: int | None = None) -> DataFrame | None:
    """Everything that committed epochs appended to ``table`` (from ``since`` on), or None if nothing."""
    epochs = [e for e in epochs_with(spark, root, table, before) if since is None or e >= since]
    if not epochs:
        return None
    return spark.read.schema(schema).parquet(*[join_path(root, table, f"epoch={e}") for e in epochs])
