"""Quality scores of whole texts by a small neural network on pooled word vectors.

Words have random-indexing vectors: a random sparse vector of their own plus those of the words they
stand beside.  A document is the mean of its word vectors with a few figures on repetition, a network
with one hidden layer scores it, and a temperature fitted on texts the network hasn't seen calibrates
the scores.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.common import ship_package

#: Most labelled documents that the classifier is fitted on.
FIT_ROWS = 12_000
DIMENSIONS = 64
WORDS = 8192  # most frequent words with a vector of their own
SHAPES = 1024  # other words share the vector of their shape, such as "Aa," or "A!"
HIDDEN = 32
REMEMBERED_WORDS = 500_000
_RUNS = re.compile(rb"(.)\1+", re.DOTALL)
_TO_SHAPE = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b
                  for b in range(256))


def shape(word: bytes) -> bytes:
    """Classes of a word's characters, each run once: ``b"Words##"`` is ``b"Aa#"``."""
    return _RUNS.sub(rb"\1", word.translate(_TO_SHAPE))


class WordRows(dict):
    """Row of the vector table for each word: its own, that of its shape, or 0."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS + WORDS + SHAPES:
            for extra in list(self)[WORDS + SHAPES:]:
                del self[extra]
        row = self[word] = self.get(b" " + shape(word), 0)
        return row

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").split()
        return np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))


@dataclass
class Classifier:
    rows: dict[bytes, int]
    vectors: np.ndarray
    layers: list[np.ndarray]
    centre: np.ndarray
    spread: np.ndarray
    temperature: float

    def score(self, pooled: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of ``pooled``."""
        logits = _forward(self.layers, (pooled - self.centre) / self.spread)[1]
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -30, 30)))


def pool(words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A document's features: mean word vector, its length, share of distinct and of doubled words, size."""
    if not len(words):
        return np.zeros(DIMENSIONS + 4, dtype=np.float32)
    distinct = np.flatnonzero(found := np.bincount(words))
    mean = (found[distinct] @ vectors[distinct]) / len(words)
    return np.concatenate([mean, [np.linalg.norm(mean), len(distinct) / len(words),
                                  (words[1:] == words[:-1]).mean() if len(words) > 1 else 0, np.log(len(words))]])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


def word_vectors(texts: list[np.ndarray], rows: int, seed: int = 7) -> np.ndarray:
    """Random-indexing vectors of unit length from the words' neighbours in ``texts``."""
    random = np.random.default_rng(seed)
    index = random.choice(np.array([-1, 0, 1], dtype=np.float32), (rows, DIMENSIONS), p=[0.05, 0.9, 0.05])
    index[:, 0] += 1e-3  # no vector is zero
    beside = np.zeros((rows, DIMENSIONS), dtype=np.float32)
    for words in texts:
        if len(words) > 1:
            for word, other in ((words[1:], words[:-1]), (words[:-1], words[1:])):
                by = np.argsort(word, kind="stable")
                first = np.flatnonzero(np.diff(word[by], prepend=-1))
                beside[word[by][first]] += np.add.reduceat(index[other[by]], first, axis=0)
    return _unit(_unit(index) + _unit(beside))


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def train_network(x: np.ndarray, y: np.ndarray, steps: int = 1500, seed: int = 7) -> list[np.ndarray]:
    """Weights of the two layers, by Adam on the cross-entropy of random batches."""
    random = np.random.default_rng(seed)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    mean, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        batch = random.integers(0, len(x), 256)
        hidden, logits = _forward(layers, x[batch])
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y[batch]) / len(batch)
        back = np.outer(error, layers[2]) * (1 - hidden**2)
        slopes = [x[batch].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
        for at, (weights, slope) in enumerate(zip(layers, slopes, strict=True)):
            slope = slope + 1e-4 * weights
            mean[at] = 0.9 * mean[at] + 0.1 * slope
            square[at] = 0.999 * square[at] + 0.001 * slope**2
            weights -= 0.005 * (mean[at] / (1 - 0.9**step)) / (np.sqrt(square[at] / (1 - 0.999**step)) + 1e-8)
    return layers


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits that gives ``y`` the highest likelihood."""
    choices = np.geomspace(0.25, 8, 60)
    return float(min(choices, key=lambda t: np.logaddexp(0, np.where(y == 1, -logits, logits) / t).sum()))


def fit(texts: list[str | None], labels: np.ndarray) -> Classifier:
    """A classifier from texts and their labels, 1 for good quality; each fifth text calibrates it."""
    counts, shapes = Counter(), Counter()
    for text in texts:
        counts.update((text or "").encode("utf-8", "replace").split())
    for word, count in counts.items():
        shapes[b" " + shape(word)] += count
    names = [word for found, most in ((counts, WORDS), (shapes, SHAPES))
             for word, _ in sorted(found.items(), key=lambda item: (-item[1], item[0]))[:most]]
    rows = {name: at for at, name in enumerate(names, 1)}
    read = WordRows(rows)
    words = [read.of(text) for text in texts]
    vectors = word_vectors(words, len(rows) + 1)
    pooled = np.array([pool(ids, vectors) for ids in words]).reshape(len(texts), DIMENSIONS + 4)
    held = np.arange(len(texts)) % 5 == 4
    if len(texts) < 5 or len(np.unique(labels)) < 2:  # nothing to learn: the share of good labels is the score
        share = (np.sum(labels == 1) + 1) / (len(labels) + 2)
        layers = [np.zeros((DIMENSIONS + 4, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([np.log(share / (1 - share))])]
        return Classifier(rows, vectors, layers, np.zeros(DIMENSIONS + 4), np.ones(DIMENSIONS + 4), 1.0)
    centre, spread = pooled.mean(axis=0), pooled.std(axis=0) + 1e-3
    scaled = (pooled - centre) / spread
    layers = train_network(scaled[~held], labels[~held])
    return Classifier(rows, vectors, layers, centre, spread,
                      fit_temperature(_forward(layers, scaled[held])[1], labels[held]))


def fit_classifier(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Classifier:
    """Fit on the documents of ``labels`` (``doc_id, label``: 0 or 1), ``fit_rows`` of them at most.

    Where there are more labels, those whose ids have the smallest hashes are taken.  Null labels are
    left out.
    """
    ship_package(docs.sparkSession)
    usable = labels.where("label IN (0, 1)").select("doc_id", "label")
    # A sorted limit takes its full number of rows from every task, so most are left out before by their hash.
    share = (fit_rows + 10 * fit_rows**0.5) / max(1, usable.count())
    if share < 1:
        usable = usable.where(F.xxhash64("doc_id") < F.lit(int(share * 2**64) - 2**63))
    taken = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(fit_rows)
    rows = (docs.select("doc_id", "text").join(F.broadcast(taken), "doc_id")  # fit_rows ids at most
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").select("text", "label").coalesce(1))

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat([pd.DataFrame({"text": [], "label": []}), *frames])
        model = fit(sample["text"].tolist(), sample["label"].to_numpy(dtype=np.int64))
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    trained = rows.mapInPandas(train, "model binary").first()
    return pickle.loads(trained["model"]) if trained else fit([], np.empty(0, dtype=np.int64))


def score_quality(docs: DataFrame, model: Classifier) -> DataFrame:
    """Score every document by its whole ``text`` (null: empty).

    Uses only ``doc_id`` and ``text`` and returns ``doc_id, score``, from 0 to 1, higher where good
    quality is likelier.  Repeated rows are kept.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # size fixed by WORDS, SHAPES and DIMENSIONS

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = shared.value
        read = WordRows(found.rows)
        for frame in frames:
            pooled = np.array([pool(read.of(text), found.vectors) for text in frame["text"].array])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": found.score(pooled) if len(frame) else []})

    return (docs.selectExpr("cast(doc_id AS string) AS doc_id", "text")
            .mapInPandas(score, "doc_id string, score double")
            .selectExpr("cast(doc_id AS bigint) AS doc_id", "score"))
