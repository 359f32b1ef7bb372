"""Language of texts by string kernels.

The kernel of two texts is the number of n-grams of one to three bytes that both hold,
divided by the geometric mean of how many each holds.  A few hundred training texts serve as
landmarks: kernels with them (Nystroem's method) describe any text, and ridge regression on
that description gives one score per language against the rest.  A batch of texts is scored
by two matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurework.llm.tables import bounded_sample_by, fold
from featurework.llm.textarrays import flat, row_slices
from featurework.session import read_table

#: Columns that n-grams are hashed to, and landmark texts.
GRAMS, LANDMARKS = 1 << 14, 192
#: Most labelled rows that the model is fitted on.
MAX_TRAINING_ROWS = 3000
RIDGE = 1e-2
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[0x41:0x5B] += 0x20


def presence(texts: pa.Array) -> np.ndarray:
    """A row per text with ones where its hashed n-grams stand, scaled to unit length."""
    text, offsets = flat(texts)
    text = _LOWER[text]
    rows = np.repeat(np.arange(len(texts), dtype=np.int64) * GRAMS, np.diff(offsets))
    found = np.zeros(len(texts) * GRAMS, bool)
    gram = text
    for n in range(1, 4):
        if n > 1:
            gram = (gram[:-1] << np.uint32(8)) | text[n - 1:]
        inside = rows[: len(gram)] == rows[n - 1:] if n > 1 else slice(None)
        column = ((gram + np.uint32(n << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(18)
        found[(rows[: len(gram)] + column)[inside]] = True
    found = found.reshape(len(texts), GRAMS).astype(np.float32)
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


class LanguageModel:
    """One-versus-rest kernel ridge regression over landmark texts."""

    def __init__(self, texts: pa.Array, languages: np.ndarray, seed: int = 7) -> None:
        self.names, wanted = np.unique(languages, return_inverse=True)
        # Every language gets its share of the landmarks, the rare ones too.
        order = np.random.default_rng(seed).permutation(len(texts))
        place = np.empty(len(texts), int)
        for k in range(len(self.names)):
            own = order[wanted[order] == k]
            place[own] = np.arange(len(own))
        self.landmarks = presence(texts.take(pa.array(np.argsort(place, kind="stable")[:LANDMARKS])))
        values, vectors = np.linalg.eigh((self.landmarks @ self.landmarks.T).astype(float))
        kept = values > 1e-6 * values[-1]
        mapping = vectors[:, kept] / np.sqrt(values[kept])
        described = np.vstack([self.kernels(texts.slice(a, b - a)) for a, b in _blocks(texts)]) @ mapping
        targets = np.where(wanted[:, None] == np.arange(len(self.names)), 1.0, -1.0)
        square = described.T @ described + RIDGE * len(texts) * np.eye(described.shape[1])
        self.weights = mapping @ np.linalg.solve(square, described.T @ targets)

    def kernels(self, texts: pa.Array) -> np.ndarray:
        return presence(texts) @ self.landmarks.T

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text and its score from 0 to 1."""
        scores = np.vstack([self.kernels(texts.slice(a, b - a)) @ self.weights for a, b in _blocks(texts)])
        best = scores.argmax(axis=1)
        return self.names[best], np.clip((scores[np.arange(len(best)), best] + 1) / 2, 0, 1)


def _blocks(texts: pa.Array, rows: int = 512):
    """Row ranges that are small both in texts and in bytes."""
    for begin, end in row_slices(texts, 2 << 20):
        for at in range(begin, end, rows):
            yield at, min(at + rows, end)


def fit_languages(documents: DataFrame, most: int = MAX_TRAINING_ROWS) -> LanguageModel | None:
    """A model fitted on at most ``most`` rows that have a text and a language; None without any.

    Rare languages get more than their share of these rows, so they are learnt too.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    rows = bounded_sample_by(known, "doc_id", "lang", most).select("text", "lang").toArrow()
    if not rows.num_rows:
        return None
    rows = rows.combine_chunks()
    return LanguageModel(rows.column("text").chunk(0), np.array(rows.column("lang").to_pylist()))


def language(text: Column, model: LanguageModel | None) -> Column:
    """Predicted language and score as a struct; ``und`` and 0 for texts that are null or without a letter."""
    kind = "struct<lang:string,score:double>"
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(kind)
    def predict(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64())]))
        names, scores = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every row of ``documents``; one fold in four is never learned from."""
    documents = read_table(spark, root, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
