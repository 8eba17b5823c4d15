"""Best-fit packing of token pieces into sequences of a fixed length.

Pieces of equal length are interchangeable, so the packing is planned on the histogram of lengths,
which has no more rows than a sequence has tokens however large the corpus is.  The plan says how
often each combination of lengths fills a sequence; pieces then take their places by their rank
among those of equal length.  No task sees more than its own rows and the plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm import tokens
from civicflow.llm.common import begin_step, ship_package, with_positions

#: Pieces that a task hands on at a time; bounds its memory.
YIELD_ROWS = 1000
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Cut every document into pieces of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A document's ids are those of
    its whole text (null: none) and ``end_id``.  Returns ``doc_id, piece, start, length, ids``, the
    ids as little-endian unsigned 32-bit integers.  Only documents longer than ``capacity`` have more
    than one piece.
    """
    ship_package(docs.sparkSession)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        begin_step("tokens", tokens.forget_pieces)
        end = np.array([end_id], dtype="<u4").tobytes()
        columns = ["doc_id", "piece", "start", "length", "ids"]
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"].array, frame["text"].array, strict=True):
                if len(rows) >= YIELD_ROWS:  # ids are larger than texts
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
                ids = tokens.encode(text, tokenizer) + end
                rows += [(doc_id, at // capacity, at, min(capacity, len(ids) // 4 - at), ids[4 * at: 4 * (at + capacity)])
                         for at in range(0, len(ids) // 4, capacity)]
            yield pd.DataFrame(rows, columns=columns)

    # A nullable doc_id reaches pandas as a float; text keeps all its digits.
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return (texts.mapInPandas(cut, PIECES.replace("doc_id long", "doc_id string"))
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def _last_at_most(have: np.ndarray) -> np.ndarray:
    """For each length, the largest one up to it of which pieces are left (0: none)."""
    return np.maximum.accumulate(np.where(have > 0, np.arange(len(have)), 0))


def _closer_pair(have: np.ndarray, room: int, least: int) -> tuple[int, int] | None:
    """The two lengths left whose sum is largest within ``room``, if that is more than ``least``."""
    upto = _last_at_most(have)
    first = np.flatnonzero(have[: room + 1])
    if not len(first):
        return None
    second = upto[np.minimum(room - first, len(have) - 1)]
    once = (second == first) & (have[first] < 2)
    second = np.where(once, upto[np.maximum(first - 1, 0)], second)
    total = np.where(second > 0, first + second, 0)
    best = int(total.argmax())
    return (int(first[best]), int(second[best])) if total[best] > least else None


def plan_sequences(lengths: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how often each fills a sequence, for ``lengths``: count by length.

    Best-two-fit: a sequence takes the longest piece left and then whatever fits best.  If two other
    pieces fill the room of its smallest piece and the gap more tightly, they replace it.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in lengths.items():
        left[length] = count
    plan = []
    while left.any():
        taken: list[int] = []
        have, gap = left.copy(), capacity
        while gap and (fits := int(_last_at_most(have[: gap + 1])[-1])):
            taken.append(fits)
            have[fits] -= 1
            gap -= fits
        if gap and len(taken) > 1 and (pair := _closer_pair(have, gap + taken[-1], taken[-1])):
            taken = [*taken[:-1], *pair]
        needed = np.bincount(taken, minlength=capacity + 1)
        times = int((left[needed > 0] // needed[needed > 0]).min())
        left -= needed * times
        plan.append((taken, times))
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place every row of ``pieces`` in a sequence of at most ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset``, the place of the row's first token; a sequence has no gaps.
    ``length`` (1 to ``capacity``) is the only column used, all others are kept.  Rows of equal
    length take places in no particular order.  An empty table stays empty.
    """
    ranked = with_positions(pieces.withColumn("_one", F.lit(1)), "length", "_one", "_rank", "packing").drop("_one")
    lengths = {int(n): int(count) for n, count in ranked.groupBy("length").count().collect()}  # <= capacity rows
    places, used, sequences = [], dict.fromkeys(lengths, 0), 0
    for taken, times in plan_sequences(lengths, capacity):
        offset = 0
        for length in taken:
            places.append((length, used[length], sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 4)
    schema = T.StructType([*(f for f in ranked.schema.fields if f.name != "_rank"),
                           T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    # A run of ranks of one length begins at each row of the table; 2**44 ranks fit below a length.
    begins = (table[:, 0] << 44) + table[:, 1]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rank = frame["_rank"].to_numpy(dtype=np.int64)
            row = np.searchsorted(begins, (frame["length"].to_numpy(dtype=np.int64) << 44) + rank, side="right") - 1
            yield frame.drop(columns="_rank").assign(
                sequence_id=table[row, 2] + rank - table[row, 1], offset=table[row, 3])

    return ranked.mapInPandas(place, schema)
