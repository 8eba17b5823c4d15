"""Helpers that the corpus operators share: stored intermediate tables and running positions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.session import scratch_path, ship_package


#: How to free what the tasks of each step remember in this worker.
_remembered: dict[str, Callable[[], None]] = {}


def begin_step(name: str, forget: Callable[[], None]) -> None:
    """Free what the tasks of other steps remember in this worker; ``forget`` will free what this step's do.

    Tasks of one step gain from what earlier ones met, but a worker serves many steps and would hold it all.
    """
    for other in [step for step in _remembered if step != name]:
        _remembered.pop(other)()
    _remembered[name] = forget


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    The written table cuts the lineage: it survives lost executors, and what was numbered or
    drawn once stays as it was.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """A text in parts of at least ``size`` bytes that end at spaces; only one longer run makes a larger part."""
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + size)
        end = len(text) if end < 0 else end
        yield text[begin:end]
        begin = end


def with_positions(df: DataFrame, key: str, weight: str, into: str, purpose: str) -> DataFrame:
    """Add ``into``: the sum of ``weight`` over the rows before this one among those of its ``key``.

    Rows are placed in some fixed order without gaps or overlaps.  Each task numbers its own rows,
    the numbered rows are stored, and only the totals per task and key are then summed, so a key
    that holds most rows is still numbered by all tasks.  ``key`` and ``weight`` must not be null.
    """
    ship_package(df.sparkSession)
    schema = T.StructType([*df.schema.fields, T.StructField("_task", T.IntegerType()),
                           T.StructField("_local", T.LongType())])

    def number(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), pd.Series(dtype="int64")
        for frame in frames:
            groups = frame.groupby(key)[weight]
            before = frame[key].map(seen).fillna(0).astype("int64")
            yield frame.assign(_task=task, _local=groups.cumsum() - frame[weight] + before)
            seen = seen.add(groups.sum(), fill_value=0).astype("int64")

    rows = stored(df.mapInPandas(number, schema), purpose)
    totals = rows.groupBy("_task", key).agg(F.sum(weight).alias("_sum"))
    starts = totals.select("_task", key, F.expr(
        f"coalesce(sum(_sum) OVER (PARTITION BY `{key}` ORDER BY _task "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)").alias("_start"))
    return (rows.join(starts, ["_task", key])
            .withColumn(into, F.col("_start") + F.col("_local"))
            .drop("_task", "_local", "_start"))
