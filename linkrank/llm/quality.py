"""Document quality by a factorisation machine.

Features are hashed words, statistics of the text's structure, and its size.
The machine adds a weight per feature and a weight per pair of features, the
latter as the product of two short vectors; the sum over all pairs comes from
sums and sums of squares in time linear in the features. It is trained on a
bounded sample of labelled documents and scores every document in place.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import slices

#: Labelled documents that suffice to train on; the bound on what training holds in memory.
TRAINING_ROWS = 4000
WORD_BUCKETS = 1 << 14
STATISTICS = ["bias", "size", "lines", "word_length", "distinct_words", "repeated_lines", "upper", "digits",
              "punctuation", "symbols", "marks_per_word", "one_mark_share", "non_ascii"]
WIDTH = WORD_BUCKETS + len(STATISTICS)

_PUNCTUATION = [ord(c) for c in ".,;:'\"()-"]
_SYMBOLS = [c for c in range(33, 127) if not chr(c).isalnum() and c not in _PUNCTUATION]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text; null counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    lines = raw.split(b"\n")
    held = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n, n_words = max(1, len(raw)), max(1, len(words))
    symbols = held[_SYMBOLS]
    statistics = np.array([
        1.0, math.log1p(len(raw)) / 10, math.log1p(len(lines)) / 5, min(3.0, len(raw) / n_words / 10),
        len(set(words)) / n_words, 1 - len(set(lines)) / len(lines), held[65:91].sum() / n, held[48:58].sum() / n,
        min(3.0, held[_PUNCTUATION].sum() / n_words), min(3.0, 10 * symbols.sum() / n),
        min(3.0, symbols.sum() / n_words), symbols.max() / max(1, symbols.sum()), held[128:].sum() / n,
    ])
    buckets = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % WORD_BUCKETS
    number, count = np.unique(buckets, return_counts=True)
    values = np.sqrt(count)
    values /= max(1.0, np.linalg.norm(values))
    return (np.concatenate((np.arange(len(STATISTICS)) + WORD_BUCKETS, number)).astype(np.int32),
            np.concatenate((statistics, values)).astype(np.float32))


@dataclass(frozen=True)
class FactorisationMachine:
    weights: np.ndarray  # one per feature
    factors: np.ndarray  # one short vector per feature

    def score(self, number: np.ndarray, value: np.ndarray) -> float:
        """Probability of label 1."""
        sums = value @ self.factors[number]
        squares = (value**2) @ (self.factors[number] ** 2).sum(axis=1)
        z = value @ self.weights[number] + 0.5 * (sums @ sums - squares)
        return float(1 / (1 + math.exp(-max(-30.0, min(30.0, z)))))


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], *, rank: int = 6, passes: int = 30, rate: float = 0.05,
          decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit by whole-batch Adam on the log loss; both labels weigh the same in total.

    Without rows of both labels the machine scores every text alike.
    """
    labels = np.array([r[2] for r in rows], np.float32)
    weights = np.zeros(WIDTH, np.float32)
    factors = np.random.default_rng(seed).normal(0, 0.05, (WIDTH, rank)).astype(np.float32)
    if not len(labels) or labels.min() == labels.max():
        weights[WORD_BUCKETS] = 0 if not len(labels) else 3 * (2 * labels[0] - 1)
        return FactorisationMachine(weights, factors * 0)
    number = np.concatenate([r[0] for r in rows])
    value = np.concatenate([r[1] for r in rows])
    first = np.concatenate(([0], np.cumsum([len(r[0]) for r in rows])[:-1]))
    row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())).astype(np.float32) / len(labels)
    state = [np.zeros((WIDTH, rank + 1), np.float32) for _ in range(2)]
    for step in range(1, passes + 1):
        held = factors[number] * value[:, None]
        sums = np.add.reduceat(held, first)
        pairs = 0.5 * ((sums**2).sum(axis=1) - np.add.reduceat((held**2).sum(axis=1), first))
        z = np.add.reduceat(weights[number] * value, first) + pairs
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) * balance
        pull = error[row] * value
        slope = np.empty((WIDTH, rank + 1), np.float32)
        slope[:, 0] = np.bincount(number, pull, WIDTH)
        for k in range(rank):
            slope[:, k + 1] = np.bincount(number, pull * (sums[row, k] - held[:, k]), WIDTH)
        slope += decay * np.column_stack((weights, factors))
        state[0] += 0.1 * (slope - state[0])
        state[1] += 0.01 * (slope**2 - state[1])
        move = rate * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights -= move[:, 0]
        factors -= move[:, 1:]
    return FactorisationMachine(weights, factors)


def train_on(labelled: DataFrame, *, text_col: str = "text", label_col: str = "quality", **options) -> FactorisationMachine:
    """A machine trained on all rows of ``labelled``, a sample of ``TRAINING_ROWS`` or so.

    Only features of these rows reach the driver, never texts. Rows without a
    label are left out.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [features(text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0].tobytes() for f in found], pa.binary()), pa.array([f[1].tobytes() for f in found], pa.binary()),
                 batch.column(1)], ["number", "value", "label"])

    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    got = rows.mapInArrow(extract, "number binary, value binary, label int").collect()
    got.sort(key=lambda r: (bytes(r.number), bytes(r.value), r.label))
    return train([(np.frombuffer(r.number, np.int32), np.frombuffer(r.value, np.float32), r.label) for r in got], **options)


def score_documents(docs: DataFrame, machine: FactorisationMachine, *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id, score`` of every row; null and empty texts are scored on their (empty) structure."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [shared.value.score(*features(text)) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        score, "id long, score double")


def keep_good(docs: DataFrame, machine: FactorisationMachine, threshold: float, *, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns.

    Only the texts go through Python, which answers yes or no for each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("boolean")
    def good(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([shared.value.score(*features(text.as_py())) >= threshold for text in batch], pa.bool_())

    return docs.where(good(F.col(text_col)))


def fold_of(id_column: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds
