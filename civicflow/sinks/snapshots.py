"""Published snapshots of a table: readers switch from one complete version to the next at once.

Layout below ``<root>/<table>/``: one folder per snapshot, named
``v<sequence>-<token>``.  A snapshot is written in full by one Spark job; the
job commit writes the ``_SUCCESS`` marker last, and readers only consider
folders that carry it.  The published version is the committed folder with the
highest sequence, so a reader sees the complete previous snapshot or the
complete new one, never a mix and never an empty table.  A failed write leaves
an uncommitted folder that readers ignore, and earlier snapshots are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from civicflow.session import join_path
from civicflow.sinks.files import exists, list_dirs


def _sequence(name: str) -> int:
    try:
        return int(name[1:].split("-", 1)[0])
    except ValueError:
        return -1


def committed_snapshots(spark: SparkSession, root: str, table: str) -> list[str]:
    """Committed snapshot folders of ``table``, oldest first."""
    base = join_path(root, table)
    names = [n for n in list_dirs(spark, base) if n.startswith("v") and _sequence(n) >= 0]
    done = [n for n in names if exists(spark, join_path(base, n, "_SUCCESS"))]
    return [join_path(base, n) for n in sorted(done, key=lambda n: (_sequence(n), n))]


def current_snapshot(spark: SparkSession, root: str, table: str) -> str | None:
    snaps = committed_snapshots(spark, root, table)
    return snaps[-1] if snaps else None


def publish_snapshot(df: DataFrame, root: str, table: str) -> str:
    """Write ``df`` as the next snapshot of ``table`` and return its folder.

    The write runs as one job; it becomes visible only when committed.  A
    failure raises and leaves the previously published snapshot in place.
    """
    spark = df.sparkSession
    base = join_path(root, table)
    taken = [_sequence(n) for n in list_dirs(spark, base)]
    seq = max([s for s in taken if s >= 0], default=0) + 1
    folder = join_path(base, f"v{seq:012d}-{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").parquet(folder)
    register_current(spark, root, table)
    return folder


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The published snapshot of ``table``; fails if nothing was published yet."""
    folder = current_snapshot(spark, root, table)
    if folder is None:
        raise FileNotFoundError(f"no published snapshot of {table} under {root}")
    return spark.read.parquet(folder)


def register_current(spark: SparkSession, root: str, table: str) -> None:
    """Point the session view named ``table`` at the published snapshot."""
    read_current(spark, root, table).createOrReplaceTempView(table)
