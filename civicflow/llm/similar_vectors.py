"""Exact nearest vectors by inner product, pruned with segment statistics of several resolutions.

Cut two vectors into segments.  In each, the inner product is the product of the means times the
length, plus that of the deviations from them, which is at most the product of their norms.  So the
means and deviations of a few segments bound the score of a pair from above; more segments bound it
more tightly.  Candidates are dropped from coarse to fine as soon as a bound is below a query's worst
kept score, and the scores of those that survive are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.common import ship_package, stored

#: Segments of each resolution, coarse to fine; those longer than the vectors are left out.
RESOLUTIONS = (4, 16)
BLOCK_ROWS = 4096


def segment_bounds(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner product is an upper bound of that of the ``vectors``' rows."""
    edges = np.linspace(0, vectors.shape[1], segments + 1).astype(int)
    found = []
    for begin, end in zip(edges[:-1], edges[1:], strict=True):
        part = vectors[:, begin:end]
        mean = part.mean(axis=1)
        found += [mean * np.sqrt(end - begin), np.linalg.norm(part - mean[:, None], axis=1)]
    return np.stack(found, axis=1)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids, best first."""
    if len(ids) > k:
        worst = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= worst)
    else:
        near = np.arange(len(ids))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of one block for each query: query ids, candidate ids, scores.

    A query isn't its own candidate.  Vectors are whole numbers; scores are exact.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if largest < 2**52 else object  # object: Python's integers, which don't overflow
    exact_q, exact_v = ((queries, vectors) if kind is np.float64 else
                        (np.array([[int(x) for x in row] for row in rows], dtype=object).reshape(rows.shape) for rows in (queries, vectors)))
    levels = [n for n in RESOLUTIONS if n <= vectors.shape[1]] if kind is np.float64 else []
    bounds = [(segment_bounds(exact_q, n), segment_bounds(exact_v, n)) for n in levels]
    coarse = bounds[0][0] @ bounds[0][1].T if bounds else None
    out: list[tuple] = []
    for row, query_id in enumerate(query_ids):
        alive = np.flatnonzero(ids != query_id)
        if bounds and len(alive) > 4 * k:
            limit = coarse[row][alive]
            seeds = alive[np.argpartition(limit, len(limit) - 2 * k)[-2 * k:]]
            least = np.sort(exact_v[seeds] @ exact_q[row])[-k]
            # The small margin covers rounding in the bounds.
            least -= 1e-6 * (1 + abs(least) + largest * 1e-6)
            alive = alive[limit >= least]
            for of_queries, of_vectors in bounds[1:]:
                alive = alive[of_vectors[alive] @ of_queries[row] >= least]
        scores = exact_v[alive] @ exact_q[row]
        best = _best(ids[alive], scores, k)
        out.append((np.full(len(best), query_id), ids[alive][best], scores[best]))
    return tuple(np.concatenate([part[at] for part in out] or [np.empty(0, dtype=np.int64)]) for at in range(3))


def _blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable vectors, each once, scaled and rounded down, packed by length into blocks of ``BLOCK_ROWS`` rows."""
    usable = vectors.select("vec_id", "embedding").distinct().select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id IS NOT NULL AND size(embedding) > 0 AND "
        "forall(embedding, x -> x IS NOT NULL AND x = x AND abs(x) < double('infinity') AND NOT isnan(x))")

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, held = TaskContext.get().partitionId(), 0, {}

        def close(size: int) -> pd.DataFrame:
            ids, rows = zip(*held.pop(size), strict=True)
            return pd.DataFrame({"block": [(task << 32) + number], "size": [size],
                                 "ids": [np.array(ids, dtype="<i8").tobytes()],
                                 "rows": [np.floor(scale * np.array(rows, dtype="<f8")).tobytes()]})

        for frame in frames:
            for vec_id, row in zip(frame["vec_id"], frame["embedding"], strict=True):
                held.setdefault(len(row), []).append((vec_id, row))
                if len(held[len(row)]) >= BLOCK_ROWS:
                    yield close(len(row))
                    number += 1
        for size in list(held):
            yield close(size)
            number += 1

    return usable.mapInPandas(gather, "block long, size int, ids binary, rows binary")


def most_similar(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.  Components are
    compared as ``floor(scale * x)``.  Vectors that are null or empty, or hold null or non-finite
    components, take no part, repeated rows count once, and only vectors of equal length are compared.  Returns ``query_id, rank`` (from 1),
    ``vec_id, score`` (a score beyond BIGINT is given as its nearest limit); ties go to the smaller ``vec_id``, and a query has fewer rows where there are
    fewer candidates.
    """
    ship_package(vectors.sparkSession)
    candidates = stored(_blocks(vectors, scale), "vector-blocks")
    asked = stored(_blocks(queries, scale), "query-blocks").select(
        "size", F.col("ids").alias("query_ids"), F.col("rows").alias("queries"))
    # Every block of queries meets every block of candidates of its length, which spreads the pairs of
    # blocks over the tasks that hold the candidates.
    meetings = asked.join(candidates.select("size", "block"), "size")
    pairs = meetings.join(candidates.drop("size"), "block")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, query_ids, rows, ids, others in frame.itertuples(index=False):
                found = search_block(
                    np.frombuffer(query_ids, "<i8"), np.frombuffer(rows, "<f8").reshape(-1, size),
                    np.frombuffer(ids, "<i8"), np.frombuffer(others, "<f8").reshape(-1, size), k)
                yield pd.DataFrame({"query_id": found[0], "vec_id": found[1], "score": [min(max(int(x), -(1 << 63)), (1 << 63) - 1) for x in found[2]]})

    found = pairs.select("size", "query_ids", "queries", "ids", "rows").mapInPandas(
        search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.expr(
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
