"""Compact binary files of token ids, read back without the corpus.

Ids are written with a canonical Huffman code whose lengths are limited to ``MAX_BITS`` and come from
the counts over the whole corpus.  The file holds a checkpoint, the bit at which it begins, for every
block of ``BLOCK_IDS`` ids, so blocks are decoded independently of each other, by table look-up.

Layout of a file, all numbers little-endian::

    magic            8 bytes   "TOKHUF01"
    documents, ids   2 x u64
    vocabulary       u64       number of code lengths
    code lengths     u8 each   0: id does not occur
    doc_id           i64 each  -2**63: null
    tokens           u64 each  ids of each document
    checkpoints      u64 each  first bit of each block
    codes                      bits, most significant first, padded to bytes
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import tokens
from civicflow.llm.common import begin_step, ship_package, stored
from civicflow.llm.files import read_all, write_new
from civicflow.session import scratch_path

MAGIC = b"TOKHUF01"
MAX_BITS = 20
BLOCK_IDS = 512
#: Ids after which a task closes a file and begins the next; bounds its memory.
FILE_IDS = 4_000_000
#: Documents that a task hands on at a time.
YIELD_ROWS = 1000
_NULL_ID = np.iinfo(np.int64).min


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``max_bits`` bits (package-merge), 0 for no count."""
    symbols = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(symbols) > 1 << max_bits:
        raise ValueError(f"{len(symbols)} ids don't fit codes of {max_bits} bits")
    if len(symbols) <= 1:
        lengths[symbols] = 1
        return lengths
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    single = counts[symbols].astype(np.int64)
    # At each level, ranks of single ids (>= 0) and packages of two items of the level below (-1).
    levels, weights = [], np.empty(0, dtype=np.int64)
    for _ in range(max_bits):
        both = np.concatenate([single, weights])
        by = np.argsort(both, kind="stable")
        levels.append(np.where(by < len(single), by, -1))
        merged = both[by]
        weights = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(single) - 2
    for level in reversed(levels):
        used = level[:take]
        lengths[symbols[used[used >= 0]]] += 1
        take = 2 * int((used < 0).sum())
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: ascending by length, then by id."""
    codes, code, last = np.zeros(len(lengths), dtype=np.uint64), 0, 0
    for length in range(1, int(lengths.max(initial=0)) + 1):
        ids = np.flatnonzero(lengths == length)
        code <<= length - last
        codes[ids] = code + np.arange(len(ids))
        code, last = code + len(ids), length
    return codes


def encode_ids(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Checkpoints (first bit of each block) and the codes of ``ids``, one after the other."""
    if not len(ids):
        return np.empty(0, dtype="<u8"), b""
    size = lengths[ids].astype(np.int64)
    first = np.cumsum(size) - size
    words = np.zeros(int(first[-1] + size[-1]) // 32 + 2, dtype=np.uint64)
    # A code touches one or two 32-bit words; no two codes share a bit, so sums act as "or".
    word, shifted = first >> 5, codes[ids] << (64 - (first & 31) - size).astype(np.uint64)
    for half, at in ((shifted >> np.uint64(32), word), (shifted & np.uint64(0xFFFFFFFF), word + 1)):
        begins = np.flatnonzero(np.diff(at, prepend=-1))
        words[at[begins]] += np.add.reduceat(half, begins)
    return first[::BLOCK_IDS].astype("<u8"), words.astype(">u4").tobytes()


def decode_ids(count: int, checkpoints: np.ndarray, bits: bytes, lengths: np.ndarray) -> np.ndarray:
    """The ``count`` ids of a file; all blocks advance together, one id at a time."""
    if not count:
        return np.empty(0, dtype="<u4")
    codes, used = canonical_codes(lengths), np.flatnonzero(lengths)
    table = np.zeros(1 << MAX_BITS, dtype=np.uint32)  # by the next MAX_BITS bits: id and code length
    used = used[np.lexsort((used, lengths[used]))]
    spans = 1 << (MAX_BITS - lengths[used].astype(np.int64))
    begin = int(codes[used[0]]) << (MAX_BITS - int(lengths[used[0]]))
    table[begin: begin + int(spans.sum())] = np.repeat((used << 8 | lengths[used]).astype(np.uint32), spans)
    data = np.frombuffer(bits + bytes(8), dtype=np.uint8).astype(np.uint32)
    window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]  # 32 bits from each byte on
    at, out = checkpoints.astype(np.int64), np.zeros((BLOCK_IDS, len(checkpoints)), dtype="<u4")
    rest = count - (len(checkpoints) - 1) * BLOCK_IDS
    for step in range(min(count, BLOCK_IDS)):
        if step == rest:
            at = at[:-1]
        found = table[(window[at >> 3] >> (32 - MAX_BITS - (at & 7))) & ((1 << MAX_BITS) - 1)]
        out[step, : len(at)] = found >> 8
        at = at + (found & 0xFF)
    return out.T.reshape(-1)[:count]


def write_file(folder: str, stem: str, docs: list[tuple[int, np.ndarray]], lengths: np.ndarray) -> str:
    """Write documents, each its id and token ids, as one file and return its path."""
    codes = canonical_codes(lengths)
    sizes = np.array([len(ids) for _, ids in docs], dtype="<u8")
    ids = np.concatenate([np.empty(0, dtype=np.uint32), *(ids for _, ids in docs)]).astype(np.uint32)
    checkpoints, bits = encode_ids(ids, lengths, codes)
    head = np.array([len(docs), len(ids), len(lengths)], dtype="<u8")
    return write_new(folder, stem, ".tokhuf", [
        MAGIC, head.tobytes(), lengths.tobytes(), np.array([doc_id for doc_id, _ in docs], dtype="<i8").tobytes(),
        sizes.tobytes(), checkpoints.tobytes(), bits])


def read_file(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their numbers of tokens, and all token ids of a file."""
    data = read_all(path)
    if data[:8] != MAGIC:
        raise ValueError(f"{path} is no file of token ids")
    docs, count, vocabulary = map(int, np.frombuffer(data, "<u8", 3, 8))
    at = 32
    lengths = np.frombuffer(data, np.uint8, vocabulary, at)
    doc_ids = np.frombuffer(data, "<i8", docs, at := at + vocabulary)
    sizes = np.frombuffer(data, "<u8", docs, at := at + 8 * docs)
    blocks = -(-count // BLOCK_IDS)
    checkpoints = np.frombuffer(data, "<u8", blocks, at := at + 8 * docs)
    return doc_ids, sizes.astype(np.int64), decode_ids(count, checkpoints, data[at + 8 * blocks:], lengths)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents, in ascending order of ``doc_id``, and list the files.

    ``docs`` has ``doc_id`` and ``text`` (null: only ``end_id``); null ids come first, and repeated
    rows are all written.  Files go to ``folder``, by default a new one below the shared folder.
    Returns one row for each file, in order by ``part`` and ``number``: ``path, documents, ids``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or scratch_path(spark, "token-files")

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        begin_step("tokens", tokens.forget_pieces)
        end, total = np.array([end_id], dtype="<u4").tobytes(), np.zeros(0, dtype=np.int64)
        for frame in frames:
            for begin in range(0, len(frame), YIELD_ROWS):
                part = frame.iloc[begin: begin + YIELD_ROWS]
                found = [np.frombuffer(tokens.encode(text, tokenizer) + end, dtype="<u4") for text in part["text"].array]
                counts = np.bincount(np.concatenate(found), minlength=len(total))
                counts[: len(total)] += total
                total = counts
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "ids": [*map(_narrow, found)], "counts": None})
        if len(total):
            yield pd.DataFrame({"doc_id": [_NULL_ID], "ids": [None], "counts": [total.tobytes()]})

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID)).alias("doc_id"), "text")
    written = stored(texts.mapInPandas(encode, "doc_id long, ids binary, counts binary"), "token-ids")
    encoded = written.where("ids IS NOT NULL").select("doc_id", "ids")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for counts in frame["counts"]:
                total = np.frombuffer(counts, dtype=np.int64)
                yield pd.DataFrame({"id": np.flatnonzero(total), "n": total[total > 0]})

    counted = (written.where("counts IS NOT NULL").select("counts").mapInPandas(count, "id long, n long")
               .groupBy("id").agg(F.sum("n").alias("n")).toPandas())  # one row for each id of the vocabulary
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 0, dtype=np.int64)
    counts[counted["id"]] = counted["n"]
    lengths = code_lengths(counts)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pd.DataFrame:
            path = write_file(folder, f"part-{part:05d}-{number:05d}", held, lengths)
            return pd.DataFrame([(part, number, path, len(held), size)],
                                columns=["part", "number", "path", "documents", "ids"])

        for frame in frames:
            for doc_id, packed in zip(frame["doc_id"], frame["ids"], strict=True):
                held.append((doc_id, _widen(packed)))
                size += len(held[-1][1])
                if size >= FILE_IDS:
                    yield close()
                    number, held, size = number + 1, [], 0
        if held:
            yield close()

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInPandas(write, "part int, number int, path string, documents long, ids long"),
                  "token-file-list")


def _narrow(ids: np.ndarray) -> bytes:
    """Two bytes for each id where they suffice; a first byte says so."""
    small = int(ids.max(initial=0) < 1 << 16)
    return bytes([small]) + ids.astype("<u2" if small else "<u4").tobytes()


def _widen(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, dtype="<u2" if packed[0] else "<u4", offset=1).astype(np.uint32)


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Documents of the files that ``write_token_files`` lists.

    Returns ``doc_id, start, ids``: how many ids all documents before it have, and its own ids as
    little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    before, rows = 0, []
    for row in files.orderBy("part", "number").select("path", "ids").toLocalIterator():
        rows.append((row["path"], before))
        before += row["ids"]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, base in zip(frame["path"], frame["base"], strict=True):
                doc_ids, sizes, ids = read_file(path)
                ends = np.cumsum(sizes)
                for begin in range(0, len(sizes), YIELD_ROWS):
                    part = slice(begin, begin + YIELD_ROWS)
                    yield pd.DataFrame({
                        "doc_id": doc_ids[part], "start": base + ends[part] - sizes[part],
                        "ids": [ids[b - n: b].tobytes() for b, n in zip(ends[part], sizes[part], strict=True)]})

    listed = spark.createDataFrame(rows, "path string, base long").repartition(max(1, len(rows)), "path")
    return listed.mapInPandas(read, "doc_id long, start long, ids binary").withColumn(
        "doc_id", F.when(F.col("doc_id") != F.lit(_NULL_ID), F.col("doc_id")))
