"""Links between documents whose sets of word n-grams are nearly equal, and the groups they form.

Overlaps are counted by sparse matrix products: a block of documents times the incidence of their
n-grams gives the overlap of each pair, and pairs below the bound that their sizes imply are
discarded.  Blocks hold only documents that can be linked at all:

Two linked sets differ in a bounded number of n-grams.  Cut the range of n-gram hashes into more parts
than that number, and at least one part is the same in both.  So documents are compared where a part
matches, and no link is lost.  Documents with equal sets are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.common import begin_step, ship_package, stored
from civicflow.llm.components import connected_components

#: Documents of a block, whose overlaps are counted together.
BLOCK_ROWS = 512
#: Distinct n-grams that are multiplied at a time; bounds the memory of a product.
PRODUCT_COLUMNS = 8192
REMEMBERED_WORDS = 300_000
#: Up to so many parts, sets that match in empty parts only must match in three.
FEW_PARTS = 64
#: Candidates up to this number (16 bytes each) are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
_SIZE_STEP = 1.5
_MIX = np.uint64(0x9E3779B97F4A7C15)
_NO_SET = 0
#: Text bytes whose part keys are matched in one task, and keys that a task gathers before it hands them on.
BUCKET_BYTES = 16 << 20
HELD_KEYS = 1_000_000
#: Candidates that a task sorts out together, and the most of one hub that it compares with each other.
SORTED_ROWS = 5_000
HUB_ROWS = 4096


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


_hashes = WordHashes()


def forget_words() -> None:
    _hashes.clear()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def ngram_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``words``-grams of a text.

    A-Z are lower-cased, and words end at ASCII white space.  A text with fewer words is one n-gram as a
    whole; one without words, or null, has none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(_hashes.__getitem__, found), dtype=np.uint64, count=len(found))
    size = min(words, len(hashes))
    grams = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for at in range(size):
        grams = _mixed(grams + hashes[at: at + len(grams)])
    return np.unique(grams)


@lru_cache(maxsize=4)
def _size_classes(percent: int) -> list[tuple[int, int]]:
    """Largest set size of each class, and the most n-grams in which two linked sets of it can differ."""
    tops, top = [], 1
    while top < 1 << 40:
        # overlap >= p/100 * union  <=>  difference <= (100 - p) / (100 + p) * (sum of the sizes)
        tops.append((top, (100 - percent) * 2 * top // (100 + percent)))
        top = max(top + 1, int(top * _SIZE_STEP))
    return tops


def part_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set of which it shares at least one with every different set that it is linked with."""
    classes, found = _size_classes(percent), []
    own = next(at for at, (top, _) in enumerate(classes) if len(grams) <= top)
    for at in range(own, len(classes)):
        if at > own and classes[at - 1][0] * percent >= 100 * len(grams):
            break  # every set of this class is too large
        differ = classes[at][1]
        if not differ:
            continue  # linked sets of this size are equal
        salt = _mixed(np.array([at], dtype=np.uint64))[0]
        if differ == 1:  # the larger set without one of its n-grams is the smaller one
            each = _mixed(grams)
            found.append(_mixed((np.bitwise_xor.reduce(each) ^ np.append(each, np.uint64(0))) + salt))
            continue
        # Parts without n-grams would match by chance; a few parts more make up for leaving them out.
        spare = 3 + differ // 6
        parts = differ + spare
        part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1))
        found.append(_mixed(np.add.reduceat(_mixed(grams), first) ^ _mixed(part[first] + salt)))
        if parts - len(first) >= spare:  # rare: all parts that match may be empty, at least three, in both sets
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[first])
            some = np.array([*combinations(empty, 3 if parts <= FEW_PARTS else 1)], dtype=np.uint64)
            for column in some.T:
                salt = _mixed(salt + column)
            found.append(_mixed(salt))
    return np.unique(np.concatenate(found)) if found else np.empty(0, dtype=np.uint64)


def overlaps(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each of ``sets`` (rows) has in common with each of ``others``."""
    sizes, widths = (np.array([len(x) for x in y], dtype=np.int64) for y in (sets, others))
    grams, rows = (np.concatenate(x) for x in ([*sets, *others], [np.repeat(np.arange(len(sets) + len(others)), [*sizes, *widths])]))
    values, column, count = np.unique(grams, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count > 1)  # others add to no overlap
    number = np.full(len(values), -1)
    number[shared] = np.arange(len(shared))
    column = number[column]
    overlap = np.zeros((len(sets), len(others)), dtype=np.float32)
    by = np.argsort(column, kind="stable")
    column, rows = column[by], rows[by]
    for begin in range(0, len(shared), PRODUCT_COLUMNS):
        part = slice(*np.searchsorted(column, [begin, begin + PRODUCT_COLUMNS]))
        incidence = np.zeros((len(sets) + len(others), min(PRODUCT_COLUMNS, len(shared) - begin)), dtype=np.float32)
        incidence[rows[part], column[part] - begin] = 1
        overlap += incidence[: len(sets)] @ incidence[len(sets):].T
    return overlap.astype(np.int64)  # exact: sets have fewer than 2**24 n-grams in common


def linked(sets: list[np.ndarray], others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of ``sets`` (rows) are linked with which of ``others``: their overlaps reach the bound."""
    sizes, widths = (np.array([len(x) for x in y], dtype=np.int64) for y in (sets, others))
    overlap = overlaps(sets, others)
    return 100 * overlap >= percent * (sizes[:, None] + widths[None, :] - overlap)


def sketch(grams: np.ndarray) -> np.ndarray:
    """At least one bit for each n-gram, in a power of two of 64-bit words: each n-gram flips one bit."""
    words = 1 << max(0, len(grams) - 1 >> 6).bit_length()
    flips = np.bincount((grams & np.uint64(words * 64 - 1)).astype(np.int64), minlength=words * 64)
    return np.packbits(flips & 1 == 1, bitorder="little").view(np.uint64)


def may_link(sketches: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which rows can be linked with any other, judged by their sketches.

    Two sketches differ in no more bits than their sets in n-grams, and linked sets differ in few.  A
    longer sketch is folded to the length of a shorter one.
    """
    widths, found = np.array([len(x) for x in sketches]), np.zeros(len(sketches), dtype=bool)
    for width in np.unique(widths):
        # The sets of much wider sketches are too large to be linked.
        near = np.flatnonzero((widths >= width) & (widths * percent <= 200 * width))
        folded = np.stack([np.bitwise_xor.reduce(sketches[at].reshape(-1, width), axis=0) for at in near])
        for place in np.flatnonzero(widths[near] == width):
            differ = np.bitwise_count(folded ^ folded[place]).sum(axis=1, dtype=np.int64)
            possible = (100 + percent) * differ <= (100 - percent) * (sizes[near] + sizes[near[place]])
            possible[place] = False
            if possible.any():
                found[near[place]] = True
                found[near[possible]] = True
    return found


def _stars(nodes: np.ndarray, others: np.ndarray, links: np.ndarray) -> pd.DataFrame:
    """Links of each node of a block with the least node of its group there: as few as connect them."""
    both = np.concatenate([nodes, others])
    labels = both.copy()
    while True:
        down = np.where(links, labels[None, len(nodes):], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        new = np.concatenate([np.minimum(labels[: len(nodes)], down), labels[len(nodes):]])
        across = np.where(links, new[: len(nodes), None], np.iinfo(np.int64).max).min(axis=0, initial=np.iinfo(np.int64).max)
        new[len(nodes):] = np.minimum(new[len(nodes):], across)
        if (new == labels).all():
            return pd.DataFrame({"a": both, "b": labels}).query("a != b").drop_duplicates()
        labels = new


def document_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, node, sketch, source`` of every row: its set's size, identity and sketch, and its text's hash.

    Of equal sets that a task reads, only the first has a sketch.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_step("n-grams", forget_words)
        seen = {_NO_SET}
        for batch in batches:
            sizes, nodes, sketches = [], [], []
            for text in batch.column(1).to_pylist():
                grams = ngram_set(text, words)
                sizes.append(len(grams))
                nodes.append(_node(grams))
                sketches.append(None if nodes[-1] in seen else sketch(grams).tobytes())
                seen.add(nodes[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(nodes, dtype=np.uint64).view(np.int64)),
                 pa.array(sketches, pa.binary()), batch.column(2)], names=["doc_id", "n_shingles", "node", "sketch", "source"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("source")).mapInArrow(
        read, "doc_id long, n_shingles long, node long, sketch binary, source long")


def _node(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) if len(grams) else _NO_SET


def _keys_in_buckets(docs: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """The part keys of all texts, packed into few rows: ``bucket, nodes, counts, keys``.

    A bucket has the keys of one range by their lower 32 bits, node after node.  Keys that agree in
    those alone make needless candidates, which the sketches sort out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_step("n-grams", forget_words)
        seen, nodes, keys, held = {_NO_SET}, [], [], 0

        def close() -> pa.RecordBatch:
            owner = np.repeat(np.arange(len(nodes)), [*map(len, keys)])
            every, ids = np.concatenate(keys), np.array(nodes, dtype=np.uint64)
            bucket = ((every >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            by = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[by], np.arange(buckets + 1))
            rows = []
            for at in np.flatnonzero(np.diff(ends)):
                part = by[ends[at]: ends[at + 1]]
                own, counts = np.unique(owner[part], return_counts=True)
                rows.append((int(at), ids[own].tobytes(), counts.astype(np.uint32).tobytes(), every[part].astype(np.uint32).tobytes()))
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), [pa.int64(), *[pa.binary()] * 3], strict=True)],
                names=["bucket", "nodes", "counts", "keys"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                grams = ngram_set(text, words)
                if (node := _node(grams)) in seen:
                    continue
                seen.add(node)
                found = part_keys(grams, percent)
                if len(found):
                    nodes.append(node)
                    keys.append(found)
                    held += len(found)
                if held > HELD_KEYS:
                    yield close()
                    nodes, keys, held = [], [], 0
        if held:
            yield close()

    return docs.select("text").mapInArrow(read, "bucket long, nodes binary, counts binary, keys binary")


def _sharing(table: pa.Table) -> pa.Table:
    """``hub, node`` for the nodes of a bucket that share a key; the least of them is the hub."""
    nodes, counts, keys = (np.concatenate([np.frombuffer(x.as_buffer(), dtype=kind) for x in table.column(name)])
                           for name, kind in (("nodes", np.int64), ("counts", np.uint32), ("keys", np.uint32)))
    names, number = np.unique(nodes, return_inverse=True)
    # Numbers follow the order of the nodes, so the first of each key's run is its hub.
    rows = keys.astype(np.uint64)
    rows <<= np.uint64(32)
    rows |= np.repeat(number.astype(np.uint32), counts)
    rows.sort()
    key, node = (rows >> np.uint64(32)).astype(np.uint32), rows.astype(np.uint32).astype(np.uint64)
    first = np.flatnonzero(np.diff(key, prepend=key[0] + np.uint32(1)))
    hub = np.repeat(node[first], np.diff([*first, len(rows)]))
    pairs = np.unique(hub[hub != node] << np.uint64(32) | node[hub != node])
    return pa.table({"hub": names[pairs >> np.uint64(32)], "node": names[pairs & np.uint64(0xFFFFFFFF)]})


def _in_blocks(near: DataFrame) -> DataFrame:
    """Add the number of ``blocks`` that a hub's candidates fill."""
    return near.join(near.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")), "hub")


def _linked_in_blocks(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Stars of the groups that form in each ``block``; rows with ``side`` 0 are compared with all others."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates(["side", "node"])
        grams = [np.frombuffer(x, dtype=np.uint64) for x in frame["grams"]]
        left = np.flatnonzero(frame["side"] == 0)
        nodes = frame["node"].to_numpy()
        return _stars(nodes[left], nodes, linked([grams[at] for at in left], grams, percent))

    return blocks.join(sets, "node").groupBy("hub", "block").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Two documents are linked when the
    sets of their ``words``-grams (see ``ngram_set``) have 100 * intersection >= ``percent`` * union; one
    without words is linked with nothing.  Returns ``doc_id, n_shingles, component_id`` for each row:
    the size of its set and the least ``doc_id`` reachable over links, its own included.  Sets are told
    apart by 64-bit hashes.
    """
    ship_package(docs.sparkSession)
    rows = stored(document_sets(docs, words), "ngram-sets")
    nodes = rows.where(F.col("node") != _NO_SET).groupBy("node").agg(F.min("doc_id").alias("first"), F.min("source").alias("source"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = stored(_keys_in_buckets(docs, words, percent, 1 + size // BUCKET_BYTES).groupBy("bucket")
                    .applyInArrow(_sharing, "hub long, node long").distinct(), "candidates")
    members = shared.unionByName(shared.select("hub", F.col("hub").alias("node")).distinct())
    held = members.groupBy("hub").agg(F.count("*").alias("members"))
    parts = 1 + shared.count() // SORTED_ROWS

    def sort_out(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates(["hub", "node"]).sort_values("hub", ignore_index=True)
        sketches = [np.frombuffer(x, dtype=np.uint64) for x in frame["sketch"]]
        hubs, sizes = frame["hub"].to_numpy(), frame["n_shingles"].to_numpy()
        first = [*np.flatnonzero(np.diff(hubs, prepend=hubs[0] - 1)), len(frame)]
        kept = [may_link(sketches[begin:end], sizes[begin:end], percent) for begin, end in zip(first, first[1:], strict=False)]
        return frame.loc[np.concatenate(kept), ["hub", "node"]]

    # Most candidates only share a passage.  Those that can't be linked with any other of their hub go.
    sketches = rows.where("sketch IS NOT NULL").select("node", "n_shingles", "sketch")
    sized = members.join(held, "hub")
    likely = (sized.where(F.col("members") <= HUB_ROWS).join(sketches, "node")
              .groupBy(F.pmod(F.xxhash64("hub"), F.lit(parts)).alias("part"))
              .applyInPandas(sort_out, "hub long, node long"))
    near = stored(likely.unionByName(sized.where(F.col("members") > HUB_ROWS).select("hub", "node")), "likely-candidates")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_step("n-grams", forget_words)
        seen = set()
        for batch in batches:
            found = {node: text for node, text in zip(*(column.to_pylist() for column in batch.columns), strict=True) if node not in seen}
            seen.update(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.int64()), pa.array([ngram_set(x, words).tobytes() for x in found.values()], pa.binary())],
                names=["node", "grams"])

    # Texts are found again by their own hash: ids may be missing or stand on several texts.
    wanted = nodes.select("node", "source").join(near.select("node").distinct(), "node", "left_semi")
    if near.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.xxhash64("text").alias("source"), "text").join(wanted, "source")
    sets = stored(texts.select("node", "text").mapInArrow(grams, "node long, grams binary")
                  .dropDuplicates(["node"]), "candidate-sets")

    # Candidates of a hub fill blocks; the hub is in each, so that what resembles it is linked at once.
    sized = _in_blocks(near)
    block = F.pmod(F.xxhash64("node"), "blocks")
    with_hub = F.when(F.col("node") == F.col("hub"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(block))
    links = stored(_linked_in_blocks(sized.select("hub", "node", F.lit(0).alias("side"), F.explode(with_hub).alias("block")),
                                     sets, percent), "links")
    groups = connected_components(links)

    # Where a hub has several blocks, what isn't in its own group is compared with the other blocks too.
    split = stored(sized.where("blocks > 1").select("hub", "node", block.alias("block"), "blocks")
                   .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
                   .join(groups.select(F.col("node").alias("hub"), F.col("component").alias("hub_component")), "hub", "left")
                   .withColumn("apart", F.col("component") != F.coalesce("hub_component", "hub")), "split-candidates")
    if not split.where("apart").isEmpty():
        apart = split.where("apart").join(split.where("apart").groupBy("hub").agg(
            F.ceil(F.count("*") / BLOCK_ROWS).alias("parts")), "hub").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
        left = apart.select("hub", "node", F.lit(0).alias("side"), F.explode(
            F.transform(every, lambda other: F.struct(F.col("part").alias("part"), other.alias("other")))).alias("block"))
        parts = apart.select("hub", F.sequence(F.lit(0).cast("long"), F.col("parts") - 1).alias("all")).distinct()
        right = split.join(parts, "hub").select("hub", "node", F.lit(1).alias("side"), F.explode(
            F.transform("all", lambda part: F.struct(part.alias("part"), F.col("block").alias("other")))).alias("block"))
        more = _linked_in_blocks(left.unionByName(right), sets, percent)
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    first = nodes.join(groups, "node").groupBy("component").agg(F.min("first").alias("component_id"))
    least = nodes.join(groups, "node", "left").join(first, "component", "left").select(
        "node", F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(least, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
