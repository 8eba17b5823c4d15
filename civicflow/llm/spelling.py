"""Words of a corpus grouped with the spelling that they most likely stand for.

Two words are near if one edit (a character inserted, deleted or replaced) turns one into the other.  To find
all such pairs, letters are hashed to a few symbols.  One edit of a word is at most one edit of its reduced
form, and with few symbols the whole one-edit neighbourhood of a form is small, so near words are found by
joining the neighbourhoods with the reduced vocabulary.  The words themselves then decide.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.common import ship_package, slices, stored

#: Symbols that letters are hashed to.  More of them make more neighbours but fewer needless candidates.
SYMBOLS = 4
#: Longer words are matched by their first and last ``HALF`` letters, one of which an edit leaves alone.
LONG, HALF = 60, 30
#: Words that a task counts before it hands them on.
HELD_WORDS = 500_000
_BASE = 0x9E3779B97F4A7C15
#: Latin-1 letters, with A-Z in lower case and other characters as spaces.
_LETTERS = bytes(b if b >= 0xC0 or b < 128 and chr(b).isalpha() else 32 for b in range(256)).lower()


def damaged_words(doc_id: int | None, text: str | None, one_in: int) -> Iterator[Counter]:
    """Counts of the words of a text, of which one in ``one_in`` has lost a letter, as Latin-1.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.  The crc32 of
    ``<doc_id>:<word>`` decides which words are damaged, and where.
    """
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for part in slices((text or "").encode("latin-1", "replace").translate(_LETTERS)):
        found: Counter = Counter()
        for word, n in Counter(part.split()).items():
            drawn = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
            if drawn % one_in == 0:
                at = drawn % len(word)
                word = word[:at] + word[at + 1:]
            found[word] += n
        yield found


def word_counts(docs: DataFrame, min_length: int, min_count: int, one_in: int) -> DataFrame:
    """``word, n`` for the words of at least ``min_length`` letters with at least ``min_count`` occurrences."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def close() -> pa.RecordBatch:
            kept = pa.array([word.decode("latin-1") for word in held], pa.string())
            done = pa.RecordBatch.from_arrays([kept, pa.array(held.values(), pa.int64())], names=["word", "n"])
            held.clear()
            return done

        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for found in damaged_words(doc_id, text, one_in):
                    held.update({word: n for word, n in found.items() if len(word) >= min_length})
            if len(held) > HELD_WORDS:
                yield close()
        yield close()

    counted = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [_BASE] * count, dtype=np.uint64), dtype=np.uint64)


def reduced_keys(words: np.ndarray, near: bool) -> np.ndarray:
    """Hashes of the reduced forms of words of one length (rows of letter codes), one column for each.

    With ``near``, every form that one edit or none makes of them.
    """
    count, length = words.shape
    symbols = ((words.astype(np.uint32) * 0x9E3779B1 >> 13) % SYMBOLS + 1).astype(np.uint64)
    power = _powers(length + 1)
    placed, moved = symbols * power[:length], symbols * power[1: length + 1]
    before = np.concatenate([np.zeros((count, 1), dtype=np.uint64), np.cumsum(placed, axis=1, dtype=np.uint64)], axis=1)
    if not near:
        return before[:, -1:]
    whole = before[:, -1:]
    after = whole - before  # what follows the first letters, in place
    later = np.concatenate([np.zeros((count, 1), dtype=np.uint64), np.cumsum(moved, axis=1, dtype=np.uint64)], axis=1)
    later = later[:, -1:] - later  # and one place further on
    inverse = np.uint64(pow(_BASE, -1, 1 << 64))
    found = [whole, before[:, :-1] + after[:, 1:] * inverse]
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        found += [whole - placed + symbol * power[:length], before + symbol * power[: length + 1] + later]
    return np.concatenate(found, axis=1)


def _with_keys(words: DataFrame, near: bool) -> DataFrame:
    """``key, word, n``: words under the hash of their reduced form, or under those of its neighbours."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [word.encode("latin-1") for word in batch.column(0).to_pylist()]
            lengths = np.array([*map(len, texts)])
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                letters = np.frombuffer(b"".join(texts[at] for at in own), dtype=np.uint8).reshape(len(own), length)
                keys = np.sort(reduced_keys(letters, near), axis=1)
                new = np.ones(keys.shape, dtype=bool)
                new[:, 1:] = keys[:, 1:] != keys[:, :-1]
                row, column = np.nonzero(new)
                some = batch.take(pa.array(own[row]))
                yield pa.RecordBatch.from_arrays([pa.array(keys[row, column].view(np.int64)), *some.columns], names=["key", "word", "n"])

    return words.select("word", "n").mapInArrow(expand, "key long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every word with each word that is one edit away, and that one's count."""
    short = words.where(F.length("word") <= LONG)
    one, other = _with_keys(short, near=True).alias("one"), _with_keys(short, near=False).alias("other")
    # Spark takes the neighbourhoods for no larger than the words that they come from, which may look small enough to broadcast.
    found = one.join(other.hint("merge"), F.expr("one.key = other.key AND one.word <> other.word AND levenshtein(one.word, other.word, 1) = 1"))
    ends = words.where(F.length("word") >= LONG).select(F.explode(F.array(
        F.concat(F.lit("<"), F.substring("word", 1, HALF)), F.concat(F.lit(">"), F.expr(f"right(word, {HALF})")))).alias("key"), "word", "n")
    long = ends.alias("one").join(ends.alias("other"), F.expr(
        f"one.key = other.key AND greatest(length(one.word), length(other.word)) > {LONG} AND one.word <> other.word "
        "AND levenshtein(one.word, other.word, 1) = 1"))
    columns = [F.col("one.word").alias("word"), F.col("other.word").alias("near"), F.col("other.n").alias("near_n")]
    return found.select(*columns).unionByName(long.select(*columns).distinct())


def spelling_variants(words: DataFrame, times: int) -> DataFrame:
    """Group each word with the near word that it is probably a misspelling of.

    ``words`` has distinct ``word`` and their counts ``n``.  Returns ``word, n, n_near, form, form_n, root``:
    the number of near words; the most frequent of them (ties: the first in code-point order), where it
    occurs at least ``times`` as often as the word, else null; and the last word that is reached by going
    from form to form.  An empty table gives no rows.
    """
    ship_package(words.sparkSession)
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    likely = -F.col("best.less") >= times * F.col("n")
    placed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(likely, F.col("best.near")).alias("form"),
        F.when(likely, -F.col("best.less")).alias("form_n")), "spelling-forms")
    # Every step doubles how far a word sees.  Counts grow along the way, so it ends.
    steps = placed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while not (further := steps.join(steps.select(F.col("word").alias("root"), F.col("root").alias("next")), "root")).isEmpty():
        steps = stored(steps.join(further.select("word", "next"), "word", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return placed.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
