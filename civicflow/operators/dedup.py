"""Latest-version selection per key.

Implemented as a grouped ``max_by`` rather than a ranking window: the
aggregate is combined on the map side before the shuffle, so a key that is
re-delivered millions of times contributes one candidate per map task instead
of sending all of its rows to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATEST_ORDER: tuple[str, ...] = ("ingested_at", "ingest_id")


def version_order(order: Sequence[str] = LATEST_ORDER) -> Column:
    """Sort key of a delivery: later load first, ties to the larger id."""
    return F.struct(*[F.col(c) for c in order])


def latest_per_key(df: DataFrame, key: str | Sequence[str], columns: Sequence[str] | None = None,
                   order: Sequence[str] = LATEST_ORDER, count_as: str | None = None,
                   keep_null_keys: bool = False) -> DataFrame:
    """One row per key: the values of its newest delivery.

    ``columns`` are the non-key columns to keep (all by default).  With
    ``count_as`` the number of deliveries of the key is added.  Rows whose key
    is NULL are dropped unless ``keep_null_keys``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    keep = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    source = df
    if not keep_null_keys:
        for k in keys:
            source = source.filter(F.col(k).isNotNull())
    aggs = [F.max_by(F.struct(*[F.col(c) for c in keep]), version_order(order)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = source.groupBy(*keys).agg(*aggs)
    select = [*keys, *[F.col(f"_latest.{c}").alias(c) for c in keep]]
    if count_as:
        select.append(F.col(count_as))
    return out.select(*select)


def earliest_per_key(df: DataFrame, key: str | Sequence[str], columns: Sequence[str],
                     order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """One row per non-null key: the values of its oldest delivery (earliest load, smaller id)."""
    keys = [key] if isinstance(key, str) else list(key)
    source = df
    for k in keys:
        source = source.filter(F.col(k).isNotNull())
    out = source.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in columns]), version_order(order)).alias("_first"))
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])


# Most distinct key hashes broadcast to pre-filter a large table before an exact key join:
# a million 8-byte hashes make a broadcast hash relation of a few tens of MB.
KEY_FILTER_LIMIT = 1_000_000


def rows_for_keys(rows: DataFrame, keys: DataFrame, key: str, limit: int = KEY_FILTER_LIMIT) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is among the (non-null) values of ``keys``: a left semi join.

    When ``keys`` holds at most ``limit`` distinct 64-bit hashes, the hashes
    are broadcast first, so the large side is scanned but not shuffled: only
    rows whose hash matches (the keys' own rows and rare collisions) reach the
    exact, shuffled join.  Above the limit the plain shuffled join runs.
    """
    hashes = keys.select(F.xxhash64(key).alias("_key_hash")).distinct()
    if hashes.count() <= limit:
        rows = (rows.withColumn("_key_hash", F.xxhash64(key))
                .join(F.broadcast(hashes), "_key_hash", "left_semi").drop("_key_hash"))
    return rows.join(keys, key, "left_semi")
