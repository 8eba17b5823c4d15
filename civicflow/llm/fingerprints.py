"""Near duplicates by 64-bit fingerprints, found with keys from the binary Golay code.

A fingerprint is cut into three segments.  Two fingerprints that differ in at most two bits agree in one
segment and differ in at most one bit in the next: if both errors lie in one segment, the other two agree,
and otherwise each erroneous segment has one error.  The code puts every 23-bit word within three bits of
exactly one codeword, so the codewords nearest to a segment and to the segments one bit away from it, at
most six, are keys of which two such segments share at least one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.common import ship_package, stored
from civicflow.llm.components import connected_components

#: Bits of the three segments; each fits into a word of the code.
SEGMENTS = (22, 21, 21)
#: Fingerprints of a key that are compared with each other.  Where more share one, neighbours are listed instead.
COMPARED = 64
_SEED = 42
#: N-grams that are hashed at a time; bounds the memory of long texts.
_BLOCK = 1 << 15
#: The code's generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, and the length of its words.
_GENERATOR, _LENGTH, _CHECKS = 0b110001110101, 23, 11


def fingerprint(text: bytes | None, words: int) -> int:
    """64 bits, each set where it is set in over half of the hashes of a text's ``words``-grams.

    A-Z are lower-cased, and words end at ASCII white space.  A text with fewer words is one n-gram as a
    whole; one without words, or null, has no bit set.
    """
    found = (text or b"").lower().split()
    size = min(words, len(found))
    counts, total = np.zeros(64, dtype=np.int64), len(found) - size + 1
    for at in range(0, total if found else 0, _BLOCK):
        part = found[at: at + _BLOCK + size - 1]
        joined, ends = b" ".join(part), np.cumsum([len(word) + 1 for word in part]).tolist()
        hashes = [xxhash.xxh64_intdigest(joined[begin:end - 1], _SEED) for begin, end in zip([0, *ends], ends[size - 1:], strict=False)]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


@lru_cache(maxsize=1)
def _code() -> tuple[np.ndarray, np.ndarray]:
    """The check bits of each word's upper and lower half, and the error of at most three bits behind all check bits."""
    single = []
    for bit in range(_LENGTH):
        rest = 1 << bit
        for high in range(bit, _CHECKS - 1, -1):
            if rest >> high & 1:
                rest ^= _GENERATOR << (high - _CHECKS)
        single.append(rest)
    checks = np.zeros(1 << 12, dtype=np.int64), np.zeros(1 << _CHECKS, dtype=np.int64)
    for table, first in zip(checks, (_CHECKS, 0), strict=True):
        for bit in range(len(table).bit_length() - 1):
            table[1 << bit: 2 << bit] = table[: 1 << bit] ^ single[first + bit]
    errors = np.zeros(1 << _CHECKS, dtype=np.int64)
    for a in range(_LENGTH):
        for b in range(a + 1):
            for c in range(b + 1):
                for some in ((a,), (a, b), (a, b, c)):
                    if len({*some}) == len(some):
                        errors[np.bitwise_xor.reduce([single[x] for x in some])] = sum(1 << x for x in some)
    return checks, errors


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword within three bits of each 23-bit word."""
    (upper, lower), errors = _code()
    return (words ^ errors[upper[words >> _CHECKS] ^ lower[words & (1 << _CHECKS) - 1]]) >> _CHECKS


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint (64-bit unsigned), and the row of each key.

    Any two fingerprints that differ in one or two bits have a key in common.
    """
    segments, shift = [], 0
    for width in SEGMENTS:
        segments.append((prints >> np.uint64(shift)).astype(np.int64) & (1 << width) - 1)
        shift += width
    keys, rows = [], []
    for at, same in enumerate(segments):
        other = (at + 1) % len(SEGMENTS)
        flips = np.array([0, *(1 << np.arange(SEGMENTS[other]))])
        near = np.sort(nearest_codeword(segments[other][:, None] ^ flips), axis=1)
        row, column = np.nonzero(np.diff(near, axis=1, prepend=-1))
        keys.append((same[row] << 12 | near[row, column]) * len(SEGMENTS) + at)
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def text_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, fingerprint`` of every row of ``docs``; fingerprints are signed 64-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), words) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(
        read, "doc_id long, fingerprint long")


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``fingerprint`` values that differ in at most two bits."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            found, rows = segment_keys(own.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(own[rows])], names=["key", "fingerprint"])

    every = stored(prints.select("fingerprint").mapInArrow(keys, "key long, fingerprint long"), "segment-keys")
    held = every.groupBy("key").agg(F.count("*").alias("held")).where("held > 1")
    shared = stored(every.join(held, "key"), "shared-keys")
    few = shared.where(F.col("held") <= COMPARED)
    close = few.alias("one").join(few.alias("other"), F.expr(
        "one.key = other.key AND one.fingerprint < other.fingerprint AND bit_count(one.fingerprint ^ other.fingerprint) <= 2"))
    close = close.select(F.col("one.fingerprint").alias("a"), F.col("other.fingerprint").alias("b"))

    # Two fingerprints differ in at most two bits just when some number is within one bit of both.  At most 65
    # are within one bit of a number, so no group grows, however many fingerprints share a key.
    near = F.expr("concat(array(fingerprint), transform(sequence(0, 63), bit -> fingerprint ^ shiftleft(1L, bit)))")
    many = (shared.where(F.col("held") > COMPARED).select("fingerprint").distinct()
            .select("fingerprint", F.explode(near).alias("middle"))
            .groupBy("middle").agg(F.collect_list("fingerprint").alias("near")).where(F.size("near") > 1)
            .select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a <> b"))
    return close.unionByName(many).distinct()


def fingerprint_groups(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents connected by fingerprints that differ in at most two bits.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``component_id`` is the least
    ``doc_id`` reachable, its own included (null if none of them has one).  Fingerprints are 16 hexadecimal
    digits of the texts' word ``words``-grams; null texts and those without words have zero and are linked like any others.
    Every row is returned, repeated ones too.
    """
    ship_package(docs.sparkSession)
    rows = stored(text_fingerprints(docs, words), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(close_fingerprints(prints))
    placed = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return rows.join(placed.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
