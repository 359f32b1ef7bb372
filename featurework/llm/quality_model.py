"""Document quality by a factorisation machine.

Every word occurrence is a feature by its hash, and so are a few numbers about the structure
and the length of the text.  Besides a weight, each feature has a short vector; the product
of two vectors is the weight of the pair.  The sum over all pairs equals half of the squared
sum of the vectors less the sum of their squares, so a text is scored in linear time.

The machine is fitted by the driver on a bounded sample of labelled rows; scoring needs no
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurework.llm.tables import bounded_sample, fold
from featurework.llm.textarrays import SpanHashes, flat, row_slices, word_spans
from featurework.session import read_table

BUCKETS, FACTORS = 1 << 16, 8
#: Most labelled rows that the model is fitted on.
MAX_TRAINING_ROWS = 3000
#: Score from which a document counts as good.
GOOD = 0.3

#: Byte classes whose share of a text describes its structure.
_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "symbol": b"#*$%&|<>", "mark": b"!?",
            "stop": b".,;:", "line": b"\n"}
_CLASS = np.zeros(256, np.uint8)
for _number, _bytes in enumerate(_CLASSES.values(), 1):
    _CLASS[list(_bytes)] = _number


@dataclass
class Batch:
    """Features of some texts: hashed words in order with their first places, and structure numbers."""

    words: np.ndarray
    first: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray


def features(texts: pa.Array) -> Batch:
    """Features of texts; a null or empty text has no words and zeros."""
    text, offsets = flat(texts)
    starts, ends, rows = word_spans(text, offsets)
    hashes = SpanHashes(text).of(starts, ends)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    counts, sizes = np.diff(bounds), np.diff(offsets)

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])

    kinds = _CLASS[text]
    shares = [per_text(kinds == k, offsets) / np.maximum(sizes, 1) for k in range(1, len(_CLASSES) + 1)]
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    repeated = per_text(same, bounds) / np.maximum(counts, 1)
    length = per_text(ends - starts, bounds) / np.maximum(counts, 1)
    numbers = np.column_stack([*shares, repeated, length, np.log1p(counts), np.log1p(sizes)])
    return Batch((hashes >> np.uint64(48)).astype(np.uint16), bounds[:-1], counts, numbers)


def joined_features(texts: pa.Array) -> Batch:
    """Features of many texts, computed a few at a time to keep memory low."""
    parts = [features(texts.slice(a, b - a)) for a, b in row_slices(texts, 1 << 20)]
    counts = np.concatenate([x.counts for x in parts])
    return Batch(np.concatenate([x.words for x in parts]), np.cumsum(counts) - counts, counts,
                 np.vstack([x.numbers for x in parts]))


class FactorisationMachine:
    """Weights and vectors of hashed words and structure numbers; ``fit`` learns them by Adam."""

    def __init__(self, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.parts = {
            "bias": np.zeros(1, np.float32),
            "words": np.hstack([np.zeros((BUCKETS, 1)), random.normal(0, 0.05, (BUCKETS, FACTORS))]).astype(np.float32),
        }
        self.random = random

    def _sums(self, batch: Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Weight, summed vectors and summed squares of each text, and its standardised numbers."""
        weights = self.parts["words"][batch.words]
        share = (1 / np.sqrt(np.maximum(batch.counts, 1)))[:, None].astype(np.float32)
        sums, squares = np.zeros((len(batch.counts), 1 + FACTORS)), np.zeros((len(batch.counts), FACTORS))
        filled = batch.counts > 0
        if filled.any():
            sums[filled] = np.add.reduceat(weights, batch.first[filled], axis=0)
            squares[filled] = np.add.reduceat(weights[:, 1:] ** 2, batch.first[filled], axis=0)
        numbers = np.clip((batch.numbers - self.middle) / self.spread, -8, 8)
        own = self.parts["numbers"]
        sums = sums * share + numbers @ own
        squares = squares * share ** 2 + numbers ** 2 @ own[:, 1:] ** 2
        return sums[:, 0], sums[:, 1:], squares, numbers

    def scores(self, batch: Batch) -> np.ndarray:
        """Probability of a good document, in linear time."""
        weight, vectors, squares, _ = self._sums(batch)
        total = self.parts["bias"] + weight + 0.5 * (vectors ** 2 - squares).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def fit(self, texts: pa.Array, labels: np.ndarray, epochs: int = 6, rows: int = 64, rate: float = 0.02) -> None:
        whole = joined_features(texts)
        self.middle, self.spread = whole.numbers.mean(axis=0), whole.numbers.std(axis=0) + 1e-6
        width = whole.numbers.shape[1]
        self.parts["numbers"] = np.hstack([np.zeros((width, 1)), self.random.normal(0, 0.05, (width, FACTORS))])
        moments = {name: (np.zeros_like(part), np.zeros_like(part)) for name, part in self.parts.items()}
        step = 0
        for _ in range(epochs):
            for chosen in np.array_split(self.random.permutation(len(labels)), max(len(labels) // rows, 1)):
                step += 1
                index = np.concatenate([np.arange(whole.first[i], whole.first[i] + whole.counts[i]) for i in chosen])
                counts = whole.counts[chosen]
                batch = Batch(whole.words[index], np.cumsum(counts) - counts, counts, whole.numbers[chosen])
                self._step(batch, labels[chosen], moments, rate, step)

    def _step(self, batch: Batch, labels: np.ndarray, moments: dict, rate: float, step: int) -> None:
        error = (self.scores(batch) - labels) / len(labels)
        _, vectors, _, numbers = self._sums(batch)
        share = 1 / np.sqrt(np.maximum(batch.counts, 1))
        own = self.parts["numbers"]
        gradients = {"bias": error.sum(keepdims=True), "numbers": np.hstack([
            (numbers.T @ error)[:, None],
            numbers.T @ (error[:, None] * vectors) - (numbers ** 2).T @ error[:, None] * own[:, 1:]])}
        text = np.repeat(np.arange(len(labels)), batch.counts)
        scale = (error * share)[text][:, None]
        used, place = np.unique(batch.words, return_inverse=True)
        each = np.hstack([scale, scale * (vectors[text] - self.parts["words"][batch.words][:, 1:] * share[text][:, None])])
        summed = np.zeros((len(used), 1 + FACTORS))
        np.add.at(summed, place, each)
        gradients["words"] = summed
        for name, gradient in gradients.items():
            at = used if name == "words" else slice(None)
            mean, square = moments[name]
            mean[at] = 0.9 * mean[at] + 0.1 * gradient
            square[at] = 0.99 * square[at] + 0.01 * gradient ** 2
            self.parts[name][at] -= (rate * (mean[at] / (1 - 0.9 ** step)) / (
                np.sqrt(square[at] / (1 - 0.99 ** step)) + 1e-8)).astype(self.parts[name].dtype)


def fit_quality(documents: DataFrame, labels: DataFrame, held_out: Column, most: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """A model fitted on at most ``most`` labelled documents outside the held-out ones.

    Rows without a label or an id teach nothing; a document labelled twice counts once.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
    chosen = bounded_sample(known.groupBy("doc_id").agg(F.max("quality").alias("quality")), "doc_id", most)
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality").limit(most).toArrow()
    model = FactorisationMachine()
    texts = rows.column("text").combine_chunks() if rows.num_rows else pa.array([""], pa.string())
    quality = rows.column("quality").to_numpy().astype(float) if rows.num_rows else np.ones(1)
    model.fit(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts, quality)
    return model


def quality_score(text: Column, model: FactorisationMachine) -> Column:
    """Score of each text, 0 to 1; higher means better."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.scores(features(texts.slice(a, b - a))) for a, b in row_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text)


def score_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """``documents`` with ``quality_score``; the model learns from the labelled rows of the whole tables."""
    model = fit_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"), fold("doc_id", 5) == 0)
    return documents.withColumn("quality_score", quality_score(F.col("text"), model))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score and verdict for every row of ``documents``; one fold in five is never learned from."""
    scored = score_documents(spark, read_table(spark, root, "documents").select("doc_id", "text"), root)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))
