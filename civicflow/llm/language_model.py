"""Log-probabilities of texts by logistic mixing of hashed-context bit predictors.

A text is predicted bit by bit, word after word, to its end.  Frequent words have a Huffman code of their own; others
follow an escape code and are spelled, each byte with a code too.  Each predictor has counted in all training texts how
often a bit was set in one context: the beginning of the code with the text's topic, with the word before or with the two
words before; in spelled words, the last two to four bytes.  A logistic mixer combines them with weights that
are gated by how often the words before have been seen.  They start equal in each text and are corrected after each bit;
long texts are mixed in stretches.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.common import ship_package, slices, stored
from civicflow.llm.token_files import canonical_codes, code_lengths

FREQUENT_WORDS = 1 << 17  # with codes of their own; looked up without a join
HELD_COUNTS = 400_000  # words that a task counts before it hands them on
CONTEXTS = 3
#: Slots of each context's table: as many as the training texts have tokens, within these bounds (powers of two).
LEAST_SLOTS, MOST_SLOTS = 1 << 16, 1 << 22
#: Slots that are summed together, and tasks whose tables are summed at a time.
SUMMED_SLOTS = 1 << 16
SUMMED_TASKS = 64
#: Words that a task mixes together, and bytes after which a long text is cut between two words.
READ_WORDS = 300_000
PART_BYTES = 1 << 19
#: Bits that are looked up at a time; so many fit a processor's cache.
BLOCK_BITS = 1 << 16
#: Bits after which the mixer starts anew.
STRETCH_BITS = 1 << 12
_GATES = 32
_PRIOR = 0.2
_RATE = np.float32(0.05)
_FIRST_WEIGHT = 0.35
_END = b" "
_SPREAD = np.uint32(0x9E3779B1)
_RARE, _ENDS = 0, 1  # numbers of the escape code and of a text's end


def _parts(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded size, the last one closed by the text's end."""
    held: list[bytes] = []
    for part in slices((text or "").encode("utf-8", "replace").lower(), PART_BYTES):
        if held:
            yield held
        held = part.split()
    yield [*held, _END]


def _counted(docs: DataFrame) -> DataFrame:
    """``word, total``: how often the training rows have each of their words."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for frame in frames:
            for words in chain.from_iterable(map(_parts, frame["text"].array)):
                held.update(words)
                if len(held) > HELD_COUNTS:
                    yield pd.DataFrame(held.items(), columns=["word", "n"])
                    held.clear()
        yield pd.DataFrame(held.items(), columns=["word", "n"])

    return docs.where("learned").select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("total"))


class Codes:
    """Codes of the frequent words, of a text's end and of the escape to spelled words."""

    def __init__(self, totals: dict[bytes, int], tokens: int):
        ends = totals.pop(_END, 0)
        words = [_END, *totals]  # numbered from 1
        self.words = pa.array(words, pa.large_binary())
        self.totals = np.array([0, ends, *totals.values()], dtype=np.int64)
        counts = np.maximum(self.totals, 1)
        counts[_RARE] = max(1, tokens - int(self.totals.sum()))
        letters = np.bincount(np.frombuffer(b"".join(words), dtype=np.uint8), minlength=256) + 1
        lengths = code_lengths(counts), code_lengths(letters)
        #: Codes by number; those of the 256 bytes follow those of the words.
        self.codes = np.concatenate([*map(canonical_codes, lengths)]).astype(np.uint32)
        self.lengths = np.concatenate(lengths).astype(np.uint32)
        #: The codes from the second highest bit on, after a set bit that tells how many of their bits have been read.
        self.aligned = (self.codes | np.uint32(1) << self.lengths) << (np.uint32(31) - self.lengths)

    def find(self, words: list[bytes]) -> np.ndarray:
        """The numbers of words, that of the escape code for those without one."""
        found = pc.index_in(pa.array(words, pa.large_binary()), value_set=self.words)
        return found.fill_null(-1).to_numpy().astype(np.uint32) + np.uint32(_ENDS)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint32(16))) * np.uint32(0x7FEB352D)
    values = (values ^ (values >> np.uint32(15))) * np.uint32(0x846CA68B)
    return values ^ (values >> np.uint32(16))


def _node(begun: np.ndarray) -> np.ndarray:
    """What the bits of a code before the last one of ``begun`` add to the key of a context."""
    return (begun >> np.uint32(1)) * _SPREAD


class Bits:
    """The bits of several parts of texts, one after the other, and the slots of their contexts."""

    def __init__(self, parts: list[list[bytes]], topics: np.ndarray, codes: Codes, slots: int):
        words, counts = [*chain.from_iterable(parts)], np.array([*map(len, parts)])
        self.number = codes.find(words)
        self.part = np.repeat(np.arange(len(parts)), counts)
        first = np.cumsum(counts) - counts
        rare = np.flatnonzero(self.number == _RARE)
        self.rare = [words[at] for at in rare]

        # A unit is a word's code or a byte of a spelled word.
        spelled = np.zeros(len(words), dtype=np.int64)
        spelled[rare] = [len(word) + 1 for word in self.rare]
        start = np.cumsum(spelled + 1) - spelled - 1
        letters = np.frombuffer(b"".join(word + _END for word in self.rare), dtype=np.uint8).astype(np.uint32)
        coded = np.zeros(len(words) + len(letters), dtype=bool)
        coded[start] = True
        keys = np.empty((CONTEXTS, len(coded)), dtype=np.uint32)
        keys[:, coded] = self._word_keys(np.repeat(first, counts), topics[self.part])
        keys[:, ~coded] = self._letter_keys(letters, spelled[rare], topics[self.part[rare]])
        number = np.empty(len(coded), dtype=np.uint32)
        number[coded], number[~coded] = self.number, letters + np.uint32(len(codes.totals))
        length = codes.lengths[number]
        self.size = np.add.reduceat(length, start[first], dtype=np.int64)
        self.start = np.cumsum(self.size) - self.size
        keys[:, ~coded] += _node(np.full(1, 1 << 25, dtype=np.uint32))  # no code of a word begins like this
        self._codes, self._number, self._keys, self._length, self._spelled = codes, number, keys, length, ~coded
        self._shift = np.uint32(33 - slots.bit_length())

    @cached_property
    def _units(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The unit of each bit; each unit's first bit, doubled, plus one in spelled words; its keys and code as one number."""
        first = np.cumsum(self._length, dtype=np.int64) - self._length
        packed = np.stack([*self._keys, self._codes.aligned[self._number]], axis=1).view(np.complex128)[:, 0]
        return np.repeat(np.arange(len(first), dtype=np.int32), self._length), first * 2 + self._spelled, packed

    def open(self, places: np.ndarray) -> None:
        """Find ``value`` (set or not), ``spelled`` and the contexts of the bits at ``places``."""
        units, first, packed = self._units
        unit = np.take(units, places, mode="clip").astype(np.int64)
        begin = np.take(first, unit, mode="clip")
        *self._opened, code = np.take(packed, unit, mode="clip").view(np.uint32).reshape(-1, 4).T
        begun = code >> (30 - places + (begin >> 1)).astype(np.uint32)
        self.value, self.spelled = (begun & np.uint32(1)).astype(np.uint8), (begin & 1).astype(np.uint8)
        self._node = _node(begun)

    def _word_keys(self, first: np.ndarray, topics: np.ndarray) -> list[np.ndarray]:
        place = np.arange(len(first))
        before, second = (np.where(place - back >= first, self.number[place - back], np.uint32(_ENDS)) for back in (1, 2))
        return [_mixed(topics), _mixed(before), _mixed(_mixed(before) + second)]

    def _letter_keys(self, letters: np.ndarray, sizes: np.ndarray, topics: np.ndarray) -> list[np.ndarray]:
        at = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        last = np.zeros_like(letters)
        for back in range(1, 5):
            last |= np.where(at >= back, np.roll(letters, back), np.uint32(0)) << np.uint32(8 * back - 8)
        two, three = (last & np.uint32((1 << 8 * count) - 1) for count in (2, 3))
        return [_mixed(_mixed(two) + np.repeat(topics, sizes)), _mixed(three), _mixed(last)]

    def slots(self, context: int) -> np.ndarray:
        return ((self._opened[context] + self._node) >> self._shift).astype(np.int64)

    def count(self, context: int, table: np.ndarray) -> None:
        """Add to ``table`` how often each slot's bit is unset and set.

        Equal units of one context are counted together, and in the order of their keys, which is that of the slots of
        their first bits.
        """
        units, times = np.unique(self._keys[context].astype(np.uint64) << np.uint64(32) | self._number, return_counts=True)
        key, number, times = (units >> np.uint64(32)).astype(np.uint32), units.astype(np.uint32), times.astype(np.uint32)
        code, length = self._codes.aligned[number], self._codes.lengths[number]
        for depth in range(int(length.max(initial=0))):
            longer = length > depth
            if not longer.all():
                key, code, length, times = (each[longer] for each in (key, code, length, times))
            begun = code >> np.uint32(30 - depth)
            slots = (key + _node(begun)) >> self._shift
            np.add.at(table, slots.astype(np.int64) * 2 + (begun & np.uint32(1)), times)


def _read(frame: pd.DataFrame, codes: Codes, slots: int) -> Iterator[tuple[np.ndarray, Bits]]:
    """The texts of a frame in portions of about ``READ_WORDS``, each with the rows that its parts belong to."""
    topics = np.array([zlib.crc32((topic or "").encode()) for topic in frame["topic"].array], dtype=np.uint32)
    rows, parts, size = [], [], 0
    for row, text in enumerate(frame["text"].array):
        for words in _parts(text):
            rows.append(row)
            parts.append(words)
            size += len(words)
            if size >= READ_WORDS:
                yield np.array(rows), Bits(parts, topics[rows], codes, slots)
                rows, parts, size = [], [], 0
    if parts:
        yield np.array(rows), Bits(parts, topics[rows], codes, slots)


def context_counts(docs: DataFrame, codes, slots: int) -> list[tuple[int, int, bytes]]:
    """How often the training rows have an unset and a set bit in each slot of each context: see ``opened``.

    ``codes`` is a broadcast ``Codes``.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = np.zeros((CONTEXTS, slots * 2), dtype=np.uint32)
        for frame in frames:
            for _, bits in _read(frame, codes.value, slots):
                for context, table in enumerate(tables):
                    bits.count(context, table)
        for context, table in enumerate(tables):
            for begin in range(0, slots, SUMMED_SLOTS):
                part = table[begin * 2: (begin + SUMMED_SLOTS) * 2]
                if part.any():
                    yield pd.DataFrame({"task": [TaskContext.get().partitionId()], "context": [context], "begin": [begin],
                                        "counts": [_packed(part)]})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(map(_unpacked, frame["counts"]))
        return frame.iloc[:1].assign(task=frame["task"].iloc[0] // SUMMED_TASKS, counts=[_packed(total)])

    schema = "task long, context long, begin long, counts binary"
    found = stored(docs.where("learned").select("text", "topic").mapInPandas(count, schema), "context-counts")
    while True:
        found = stored(found.groupBy("context", "begin", F.floor(F.col("task") / SUMMED_TASKS)).applyInPandas(add, schema), "context-counts")
        if not found.agg(F.max("task")).first()[0]:
            break
    return [(row["context"], row["begin"], bytes(row["counts"])) for row in found.toLocalIterator()]  # of bounded size


def opened(parts: list[tuple[int, int, bytes]], slots: int) -> list[np.ndarray]:
    """The table of each context: for every slot the log-odds of a set bit and what it adds to the bit's gate."""
    tables = [np.zeros((slots, 2), dtype=np.float32) for _ in range(CONTEXTS)]
    for context, begin, counts in parts:
        unset, are_set = _unpacked(counts).reshape(-1, 2).T.astype(np.float32)
        part = tables[context][begin: begin + SUMMED_SLOTS]
        part[:, 0] = np.log((are_set + np.float32(_PRIOR)) / (unset + np.float32(_PRIOR)))
        if context:
            part[:, 1] = np.searchsorted((1, 4, 32), unset + are_set, side="right") * (4 if context == 1 else 1)
    return tables


def _packed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs, which the first byte tells."""
    width = next(width for width in (1, 2, 4, 8) if int(counts.max()) < 1 << 8 * width)
    return bytes([width]) + zstandard.compress(counts.astype(f"<u{width}").tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data[1:]), dtype=f"<u{data[0]}").astype(np.int64)


def _inputs(bits: Bits, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """What each context (rows) says of each bit, as log-odds, and the gate of the bit."""
    inputs, gates = np.empty((CONTEXTS, len(bits.value)), dtype=np.float32), bits.spelled * np.float32(16)
    for context, table in enumerate(tables):
        found = np.take(table.view(np.complex64)[:, 0], bits.slots(context), mode="clip")  # both numbers in one look-up
        inputs[context] = found.real
        if context:
            gates += found.imag
    return inputs, gates.astype(np.int64)


def mix(bits: Bits, tables: list[np.ndarray]) -> np.ndarray:
    """Natural log-probability of each part.

    Stretches of ``STRETCH_BITS`` are read side by side, each with weights of its own, so a long text takes no more
    steps than a short one; contexts reach back over their bounds.
    """
    count = -(-bits.size // STRETCH_BITS)
    part = np.repeat(np.arange(len(count)), count)
    begin = (np.arange(len(part)) - (np.cumsum(count) - count)[part]) * STRETCH_BITS
    size = np.minimum(bits.size[part] - begin, STRETCH_BITS)
    order = np.argsort(-size, kind="stable")
    start, size, part = (bits.start[part] + begin)[order], size[order], part[order]
    going = np.searchsorted(-size, -np.arange(size[0]))  # stretches that are longer than each step
    # The weights of a gate lie side by side, with one unused, and are taken and put back as one number of 16 bytes.
    weights = np.full((len(order) * _GATES, 4), _FIRST_WEIGHT, dtype=np.float32).view(np.complex128)[:, 0]
    scores, own, step = np.zeros(len(order)), np.arange(len(order)) * _GATES, 0
    while step < len(going):
        steps = going[step: step + max(1, BLOCK_BITS // int(going[step]))]
        bits.open(np.concatenate([start[:rows] + at for at, rows in enumerate(steps, step)]))
        inputs, gates = _inputs(bits, tables)
        inputs *= 1 - 2 * bits.value.astype(np.float32)  # from here on, what speaks against the bit that came
        step, end = step + len(steps), 0
        for rows in steps:
            begin, end = end, end + rows
            given, gate = inputs[:, begin:end], own[:rows] + gates[begin:end]
            taken = np.take(weights, gate, mode="clip")
            weight = taken.view(np.float32).reshape(-1, 4).T[:CONTEXTS]
            against = np.multiply(given, weight, order="C")
            odds = against.sum(axis=0)
            np.exp(np.minimum(odds, 80, out=odds), out=odds)
            odds += 1
            scores[:rows] -= np.log(odds)
            np.subtract(_RATE, np.divide(_RATE, odds, out=odds), out=odds)
            weight -= np.multiply(given, odds, out=against)
            weights[gate] = taken
    return np.bincount(part, scores, len(count))


def score_texts(docs: DataFrame, learned: Column, topic: str | None = None, most_slots: int = MOST_SLOTS) -> DataFrame:
    """Score every whole text with a model of those for which ``learned`` is true.

    ``docs`` has ``doc_id``, ``text`` (null: empty) and may have a column ``topic`` that tells kinds of
    texts apart, however many; a text is predicted with what was counted in its own kind and in all.
    A-Z are lower-cased; tokens are the words between ASCII white space and one end for each text.
    ``most_slots`` (a power of two) bounds the table of each context, which a worker holds with 8 bytes a slot.
    Returns for each row ``doc_id, n_tokens, n_known`` (tokens that occur in training), ``train_tokens``, ``base_score``
    (log10 probability by add-one word frequencies), ``score`` (by this model) and ``bits_per_byte``.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", (F.col(topic).cast("string") if topic else F.lit(None).cast("string")).alias("topic"),
                       F.coalesce(learned, F.lit(False)).alias("learned"))
    words = stored(_counted(rows), "word-counts")
    sizes = words.agg(F.count("*").alias("known"), F.sum("total").alias("tokens")).first()
    tokens, scale = sizes["tokens"] or 0, (sizes["tokens"] or 0) + sizes["known"] + 1
    slots = min(most_slots, max(LEAST_SLOTS, 1 << tokens.bit_length()))

    # Words are taken by the magnitude of their counts, so that no more than those taken reach the driver.  Words that
    # occur once are spelled, as new words will be.
    magnitude, held, least = F.floor(F.log2("total")).cast("int"), 0, 64
    for power, count in sorted(map(tuple, words.groupBy(magnitude).count().collect()), reverse=True):
        held += count
        least = power if power and held <= FREQUENT_WORDS else least
    frequent = words.where((magnitude >= least) | (F.col("word") == F.lit(_END))).toPandas().sort_values("word")
    codes = spark.sparkContext.broadcast(Codes({bytes(word): total for word, total in zip(frequent["word"], frequent["total"], strict=True)}, tokens))
    counted = spark.sparkContext.broadcast(context_counts(rows, codes, slots))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row, tables = TaskContext.get().partitionId() << 36, opened(counted.value, slots)
        known, logs = codes.value.totals > 0, np.log10(codes.value.totals + 1.0)
        for frame in frames:
            sums, rare = np.zeros((4, len(frame))), [[] for _ in range(len(frame))]
            for owner, bits in _read(frame, codes.value, slots):
                token = owner[bits.part]
                sums[0] += np.bincount(owner, mix(bits, tables) / np.log(10), len(frame))
                for at, each in enumerate((None, known[bits.number], logs[bits.number]), 1):
                    sums[at] += np.bincount(token, each, len(frame))
                for at, word in zip(token[bits.number == _RARE], bits.rare, strict=True):
                    rare[at].append(word)
            yield pd.DataFrame({
                "row": row + np.arange(len(frame)), "doc_id": frame["doc_id"], "bytes": [len((text or "").encode("utf-8", "replace")) for text in frame["text"].array],
                "n_tokens": sums[1].astype(np.int64), "score": sums[0], "n_known": sums[2].astype(np.int64), "logs": sums[3], "rare": rare})
            row += len(frame)

    scored = stored(rows.withColumn("doc_id", F.col("doc_id").cast("string")).select("doc_id", "text", "topic").mapInPandas(
        read, "row long, doc_id string, bytes long, n_tokens long, score double, n_known long, logs double, rare array<binary>"), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("total") + 1)).alias("more_logs"))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(np.log10(scale)))).alias("base_score"),
        "score", (-F.col("score") / F.lit(float(np.log10(2))) / (F.col("bytes") + 1)).alias("bits_per_byte"))
