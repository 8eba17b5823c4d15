"""How far the words of each source stray from those of its language and of the other sources.

Only terms in enough documents count, and they are found by refining prefixes: first the documents that
hold each short prefix are counted, then those of the longer prefixes that begin with a frequent one, and
at last those of complete terms.  A rare prefix is given up with all terms below it, so the many terms that
occur once never reach a shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.common import ship_package, slices, stored

#: Bytes of the prefixes whose documents are counted before complete terms are.
PREFIX_BYTES = (3, 6)
#: Size of the filter that hands the frequent prefixes of a level to the next one.  When it fills up, more
#: rare prefixes pass, but no frequent one is lost.
FILTER_BITS = 1 << 26
#: Counters that a task holds before it hands them on.
HELD_COUNTS = 500_000
#: Bytes of the texts whose prefixes are counted at once.
JOINED_BYTES = 1 << 20
#: Probabilities that are compared in one task, and sources whose distances it returns.
COMPARED_CELLS = 4_000_000
TILE_SOURCES = 256
_SCALE = 1_000_000_000
_SEED = 42  # of Spark's xxhash64

#: Letters of terms: ASCII letters in lower case and all bytes of other characters; the rest are spaces.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in some lists: runs of letters, with A-Z in lower case, and of non-ASCII characters."""
    for part in slices((text or b"").translate(_LETTERS)):
        yield part.split()


def _prefixes(letters: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the terms of a text of ``_LETTERS`` begin, and their first ``size`` bytes as numbers, shorter terms padded with zeros."""
    every = np.frombuffer(letters + b" " * size, dtype=np.uint8)
    inside = every != 32
    begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    found, inside = np.zeros(len(begins), dtype=np.uint64), np.ones(len(begins), dtype=bool)
    for at in range(size):
        letter = every[begins + at]
        inside &= letter != 32
        found = found << np.uint64(8) | np.where(inside, letter, 0).astype(np.uint64)
    return begins, found


def prefix_counts(texts: Iterable[bytes | None], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time, the prefixes of their terms as numbers, and how many of the texts hold each.

    A prefix has at most 6 bytes, which leaves 16 bits of its number for the place of the text.
    """

    def count() -> tuple[np.ndarray, np.ndarray]:
        begins, found = _prefixes(b" ".join(held), size)
        place = np.searchsorted(np.cumsum([len(letters) + 1 for letters in held]), begins, side="right").astype(np.uint64)
        return np.unique(np.unique(found << np.uint64(16) | place) >> np.uint64(16), return_counts=True)

    held, filled = [], 0
    for text in texts:
        letters = (text or b"").translate(_LETTERS)
        if len(letters) > JOINED_BYTES:
            found = np.unique(np.concatenate([np.unique(_prefixes(part, size)[1]) for part in slices(letters)]))
            yield found, np.ones(len(found), dtype=np.int64)
            continue
        held.append(letters)
        filled += len(letters)
        if filled > JOINED_BYTES or len(held) == 1 << 16:
            yield count()
            held, filled = [], 0
    if held:
        yield count()


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    names, place = np.unique(np.concatenate([found for found, _ in parts]), return_inverse=True)
    return names, np.bincount(place, weights=np.concatenate([counts for _, counts in parts]), minlength=len(names)).astype(np.int64)


def _counted_prefixes(docs: DataFrame, size: int, frequent: tuple[int, bytes] | None) -> DataFrame:
    """``lang, prefix, docs``: documents that hold terms with each prefix of up to ``size`` bytes, counted by task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def close() -> Iterator[pa.RecordBatch]:
            for lang, (numbers, counts) in found.items():
                prefixes = (numbers << np.uint64(64 - 8 * size)).astype(">u8").view("S8").tolist()
                if frequent:
                    passing = Passing(lang, frequent[1])
                    kept = np.array([passing[prefix[:frequent[0]]] for prefix in prefixes], dtype=bool)
                    prefixes, counts = [prefix for prefix, keep in zip(prefixes, kept, strict=True) if keep], counts[kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(prefixes), pa.string()), pa.array(prefixes, pa.binary()), pa.array(counts, pa.int64())],
                    names=["lang", "prefix", "docs"])
            found.clear()

        for batch in batches:
            texts: dict[str, list[bytes | None]] = defaultdict(list)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                texts[lang].append(text)
            for lang, some in texts.items():
                found[lang] = _summed([*([found[lang]] if lang in found else []), *prefix_counts(some, size)])
            if sum(len(numbers) for numbers, _ in found.values()) > HELD_COUNTS:
                yield from close()
        yield from close()

    return docs.select("lang", "text").mapInArrow(count, "lang string, prefix binary, docs long")


def _counted_terms(docs: DataFrame, frequent: tuple[int, bytes]) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents of the terms of frequent prefixes, by task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def close() -> Iterator[pa.RecordBatch]:
            passing = {lang: Passing(lang, frequent[1]) for lang, _ in found}
            for (lang, source), (docs, more) in found.items():
                kept = [term for term in docs if passing[lang][term[:frequent[0]]]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(kept), pa.string()), pa.array([source] * len(kept), pa.string()), pa.array(kept, pa.binary()),
                     pa.array([docs[x] + more.get(x, 0) for x in kept], pa.int64()), pa.array([docs[x] for x in kept], pa.int64())],
                    names=["lang", "source", "term", "n", "docs"])
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                docs, more = found[lang, source]
                here: Counter = Counter()
                for terms in terms_of(text):
                    here.update(terms)
                docs.update(here.keys())
                for term, n in here.items():
                    if n > 1:  # few terms occur again in a text
                        more[term] += n - 1
            if sum(len(docs) for docs, _ in found.values()) > HELD_COUNTS:
                yield from close()
        yield from close()

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term binary, n long, docs long")


class Passing(dict):
    """Whether prefixes of terms of a ``lang`` pass the filter of frequent ones; each is looked up once."""

    def __init__(self, lang: str, bits: bytes):
        super().__init__()
        self.start, self.bits = lang.encode() + b" ", bits

    def __missing__(self, prefix: bytes) -> int:
        at = xxhash.xxh64_intdigest(self.start + prefix, _SEED) & (FILTER_BITS - 1)
        found = self[prefix] = self.bits[at >> 3] >> (at & 7) & 1
        return found


def _filter_of(prefixes: DataFrame) -> bytes:
    """One bit for each ``lang, prefix``; it has ``FILTER_BITS`` bits however many there are."""
    at = F.xxhash64(F.concat(F.col("lang").cast("binary"), F.lit(b" "), "prefix")).bitwiseAND(F.lit(FILTER_BITS - 1))
    words = prefixes.select(at.alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(at & 63 AS INT)))").alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, dtype="<i8")
    bits[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    return bits.tobytes()


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang, term, n, by_source``: terms in at least ``min_docs`` documents of their ``lang``, with their counts.

    ``by_source`` has the occurrences in each source that has any.  ``docs`` has ``lang, source, text``
    without nulls in the first two.
    """
    docs, frequent = docs.withColumn("text", F.col("text").cast("binary")), None
    for size in PREFIX_BYTES:
        held = _counted_prefixes(docs, size, frequent).groupBy("lang", "prefix").agg(F.sum("docs").alias("docs"))
        frequent = (size, _filter_of(held.where(F.col("docs") >= min_docs)))
    by_source = _counted_terms(docs, frequent).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (by_source.groupBy("lang", F.col("term").cast("string").alias("term"))
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("by_source"))
            .where(F.col("docs") >= min_docs).drop("docs"))


def _probability(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, rounded down; decimals keep it exact, and it is never 0."""
    return F.expr(f"1 + ({_SCALE} * cast({count} + 2 AS decimal(20, 0))) div cast({total} + 2 * {terms} AS decimal(20, 0))")


def source_divergence(docs: DataFrame, min_docs: int, top: int) -> DataFrame:
    """Distances between the term shares of sources, and the terms that set a source apart.

    ``docs`` has ``lang, source, text``; nulls count as empty, and other columns are ignored.  Shares are
    taken over the terms in at least ``min_docs`` documents of a ``lang``.  Returns ``lang, source, part,
    item, value, rank``: in part ``pair`` the distance to each other source of the ``lang``, in part
    ``term`` the ``top`` terms that are more frequent in the source than in its ``lang``.  Larger values
    come first, ties by ``item``.  Repeated rows count each time; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    kept = stored(frequent_terms(docs, min_docs), "frequent-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total"))
    counts = kept.select("lang", "term", F.col("n").alias("everywhere"), F.inline("by_source"))
    groups = stored(
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("held")), ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0, ["held", "terms", "total"])
        .withColumn("absent", F.when(F.col("terms") > 0, _probability("0", "held", "terms"))), "term-sources")
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _probability("n", "held", "terms").alias("p"), _probability("everywhere", "total", "terms").alias("q"))
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
    pairs = _distances(shares, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .unionByName(pairs.withColumn("rank", F.row_number().over(order))))


def _distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the distance of each source to every other one of its ``lang``.

    The terms of a ``lang`` are dealt over tasks, each of which compares some sources with all others.
    """
    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources"), F.max("terms").alias("terms")).select(
        "lang", F.expr(f"1 + sources * terms div {COMPARED_CELLS}").alias("chunks"), F.expr(f"1 + (sources - 1) div {TILE_SOURCES}").alias("tiles"))
    tile = F.explode(F.expr("sequence(0L, tiles - 1)")).alias("tile")
    some = shares.join(sizes, "lang").select(
        "lang", "source", "term", "p", F.pmod(F.xxhash64("term"), "chunks").alias("chunk"), tile)
    every = groups.join(sizes, "lang").select("lang", "source", "absent", "tiles", F.explode(F.expr("sequence(0L, chunks - 1)")).alias("chunk"))
    every = every.select("lang", "source", "absent", "chunk", tile)

    def compare(key: tuple, some: pd.DataFrame, every: pd.DataFrame) -> pd.DataFrame:
        every = every.sort_values("source", ignore_index=True)
        column, names = pd.factorize(some["term"])
        shares = np.repeat(every["absent"].fillna(0).to_numpy(dtype=np.int64)[:, None], len(names), axis=1)
        shares[every["source"].searchsorted(some["source"]), column] = some["p"]
        found = []
        for at in range(key[2] * TILE_SOURCES, min(len(every), (key[2] + 1) * TILE_SOURCES)):
            apart = shares - shares[at]
            values = (apart * apart // np.maximum(shares + shares[at], 1)).sum(axis=1)
            found.append(pd.DataFrame({"lang": key[0], "source": every["source"][at], "item": every["source"], "value": values}).drop(index=at))
        return pd.concat(found)

    by = ["lang", "chunk", "tile"]
    return (some.groupBy(*by).cogroup(every.groupBy(*by)).applyInPandas(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
