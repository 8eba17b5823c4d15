"""Helpers for one-row summaries and exact correlation statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = T.DecimalType(38, 6)


def merge_one_row(frames: Sequence[DataFrame]) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row, without a join."""
    cols: list[str] = []
    for frame in frames:
        cols.extend(c for c in frame.columns if c not in cols)
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in cols])


def pearson_from_sums(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column,
                      sxy: Column) -> Column:
    """Pearson's r from exact sums; NULL when n < 2 or either variance is zero."""
    n_ = n.cast(EXACT)
    cov = n_ * sxy.cast(EXACT) - sx.cast(EXACT) * sy.cast(EXACT)
    vx = n_ * sxx.cast(EXACT) - sx.cast(EXACT) * sx.cast(EXACT)
    vy = n_ * syy.cast(EXACT) - sy.cast(EXACT) * sy.cast(EXACT)
    ok = (n >= 2) & (vx > 0) & (vy > 0)
    return F.when(ok, cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double")))


def moment_sums(x: Column, y: Column, prefix: str) -> list[Column]:
    """Aggregates n, sx, sy, sxx, syy, sxy over rows where both values are present."""
    both = x.isNotNull() & y.isNotNull()
    xd = F.when(both, x.cast(EXACT))
    yd = F.when(both, y.cast(EXACT))
    return [
        F.count_if(both).alias(f"{prefix}_n"),
        F.sum(xd).alias(f"{prefix}_sx"),
        F.sum(yd).alias(f"{prefix}_sy"),
        F.sum(xd * xd).alias(f"{prefix}_sxx"),
        F.sum(yd * yd).alias(f"{prefix}_syy"),
        F.sum(xd * yd).alias(f"{prefix}_sxy"),
    ]


def pearson_of(prefix: str) -> Column:
    n, sx, sy, sxx, syy, sxy = (F.col(f"{prefix}_{s}") for s in ("n", "sx", "sy", "sxx", "syy", "sxy"))
    return pearson_from_sums(n, sx, sy, sxx, syy, sxy)
