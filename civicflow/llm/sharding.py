"""Shards of nearly equal size in bytes that keep groups of rows whole.

Karmarkar-Karp differencing: every piece starts as a partition of its own with all its bytes in one
shard; the two partial partitions with the largest spread are combined so that the fullest shard of
one meets the emptiest of the other, until one is left.  A piece is a large group or a bundle of small
ones, so one run over all pieces balances groups of any size, and their number doesn't grow with the rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.common import ship_package, stored, with_positions

#: Pieces a shard that small groups are bundled into, about.  Very many shards have fewer, as differencing
#: holds a number for each piece and shard, but never less than the second figure.
SHARD_PIECES = (1000, 20)
HELD_TOTALS = 1 << 23


def difference(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions, one in each row of ``totals`` with its bytes by shard.

    Returns ``moves`` (for each row, the final shard of each of its shards) and the final totals.
    """
    rows, shards = totals.shape
    if not rows:
        return np.zeros((0, shards), dtype=np.int64), np.zeros(shards, dtype=np.int64)
    # A node of the merge tree holds its totals in ascending order and, for each, the shard of its parts.
    order = np.argsort(totals, axis=1, kind="stable")
    nodes: list[tuple] = [(order[row], None, None) for row in range(rows)]
    sums = [totals[row][order[row]] for row in range(rows)]
    heap = [(int(s[0] - s[-1]), row) for row, s in enumerate(sums)]
    heapq.heapify(heap)
    while len(heap) > 1:
        first, second = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        joined = sums[first] + sums[second][::-1]
        by = np.argsort(joined, kind="stable")
        nodes.append((by, first, second))
        sums.append(joined[by])
        sums[first] = sums[second] = None
        heapq.heappush(heap, (int(sums[-1][0] - sums[-1][-1]), len(nodes) - 1))
    # Walk down: where[i] is the final shard of a node's i-th smallest total.
    moves = np.empty((rows, shards), dtype=np.int64)
    where: dict[int, np.ndarray] = {len(nodes) - 1: np.arange(shards)}
    for node in range(len(nodes) - 1, -1, -1):
        by, first, second = nodes[node]
        final = where.pop(node)
        back = np.empty(shards, dtype=np.int64)
        back[by] = final
        if first is None:
            moves[node] = back
        else:
            where[first], where[second] = back, back[::-1]
    return moves, sums[-1]


def balance_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Assign a shard (from 0) to each row of ``groups``: ``group_key`` (unique) and ``bytes``.

    Returns ``group_key, shard``.  Only a group larger than its fair share makes its shard fuller than
    the others, as groups stay whole; it then has that shard to itself.
    """
    ship_package(groups.sparkSession)
    groups = stored(groups.select("group_key", "bytes"), "sharding-groups")
    most, least = SHARD_PIECES
    pieces = shards * min(most, max(least, HELD_TOTALS // shards**2))
    step = max(1, (groups.agg(F.sum("bytes")).first()[0] or 0) // pieces)

    def bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, held, large = TaskContext.get().partitionId() << 40, 0, 0
        for frame in frames:
            sizes = frame["bytes"].to_numpy(dtype=np.int64)
            alone = sizes > step
            ends = held + np.cumsum(np.where(alone, 0, sizes))
            # Even numbers are bundles of less than two steps, odd ones are large groups.
            piece = np.where(alone, 2 * (large + np.cumsum(alone)) + 1, (ends - sizes) // step * 2)
            held, large = int(ends[-1]) if len(ends) else held, large + int(alone.sum())
            yield pd.DataFrame({"group_key": frame["group_key"], "bytes": sizes, "piece": task + piece})

    bundled = stored(groups.mapInPandas(bundle, "group_key binary, bytes long, piece long"), "sharding-pieces")
    # At most two rows for each step of all bytes, and one for each task.
    sums = bundled.groupBy("piece").agg(F.sum("bytes").alias("bytes")).toPandas().sort_values("piece")
    totals = np.zeros((len(sums), shards), dtype=np.int64)
    totals[:, 0] = sums["bytes"]
    names, place = sums["piece"].to_numpy(), difference(totals)[0][:, 0]

    def settle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"group_key": frame["group_key"], "shard": place[np.searchsorted(names, frame["piece"])]})

    return bundled.mapInPandas(settle, "group_key binary, shard int")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Put documents with equal texts into the same shard and keep the shards' bytes nearly equal.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A document's ``size`` is its
    UTF-8 bytes (null: none) and one for its end.  Null texts form a group, empty ones another.
    Returns ``doc_id, size, text_crc32, shard, slot``; slots count from 0 in each shard without gaps.
    Repeated rows are kept, each with its own slot.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.unhex(F.when(F.col("text").isNull(), F.lit("")).otherwise(F.sha2(text, 256))).alias("group_key"))
    groups = rows.groupBy("group_key").agg(F.sum("size").alias("bytes"))
    placed = rows.join(balance_groups(groups, shards), "group_key").drop("group_key").withColumn("_one", F.lit(1))
    return with_positions(placed, "shard", "_one", "slot", "sharding").select(
        "doc_id", "size", "text_crc32", "shard", "slot")
