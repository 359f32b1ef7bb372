"""Fitted feature transforms and fixed encodings.

Fitting reads the data once per transform family (one aggregate for all numeric
statistics, one grouped count for all vocabularies) and yields small statistics:
means and deviations, at most ``top_k`` vocabulary entries per column, at most
``n - 1`` boundaries per column.  Applying them is plain column arithmetic plus a
broadcast join to a vocabulary whose size is bounded by ``top_k``.  Fitted state is
saved as JSON and Parquet so scoring reuses exactly what training used.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurework.functions.hashing import h
from featurework.operators.ordering import exact_quantiles


def _long_form(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    """(feature, value) rows, one per input row and column."""
    arr = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(value_type).alias("value"))
                    for c in cols])
    return df.select(F.inline(arr))


# ---------------------------------------------------------------------------------
# Z-score


@dataclass
class ZScoreModel:
    """Mean and population deviation per column."""
    stats: dict[str, tuple[float | None, float | None]]

    def column(self, c: str, source: Column | None = None) -> Column:
        """(x - mean) / deviation, or x - mean when the deviation is 0."""
        mean, std = self.stats[c]
        x = (source if source is not None else F.col(c)).cast("double")
        m = F.lit(mean).cast("double")
        s = F.lit(std).cast("double")
        return F.when(s == 0, x - m).otherwise((x - m) / s)

    def to_json(self) -> dict:
        return {"stats": {k: list(v) for k, v in self.stats.items()}}

    @classmethod
    def from_json(cls, d: dict) -> "ZScoreModel":
        return cls({k: tuple(v) for k, v in d["stats"].items()})


def fit_zscore(df: DataFrame, cols: Sequence[str]) -> ZScoreModel:
    """One aggregate pass for every column's mean and population deviation.

    A NaN in a column makes its statistics NaN, as IEEE arithmetic does.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return ZScoreModel({c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols})


# ---------------------------------------------------------------------------------
# Vocabulary


@dataclass
class VocabularyModel:
    """Ids for the most frequent values of each column; others hash into OOV ids.

    ``vocab`` holds (feature, value, id, train_count) with at most ``top_k`` rows per
    feature; ``sizes`` is the fitted size V per feature.
    """
    vocab: DataFrame
    sizes: dict[str, int]
    oov: int

    def apply(self, df: DataFrame, cols: Mapping[str, str]) -> DataFrame:
        """Add an id column ``cols[c]`` for each input column ``c``.

        The vocabulary side is broadcast: it has at most ``top_k`` rows per feature.
        """
        out = df
        for c, name in cols.items():
            v = F.broadcast(self.vocab.where(F.col("feature") == c)
                            .select(F.col("value").alias(f"__v_{c}"), F.col("id").alias(f"__id_{c}")))
            out = out.join(v, out[c].eqNullSafe(v[f"__v_{c}"]), "left")
            unseen = F.lit(self.sizes.get(c, 0)) + F.pmod(h(F.col(c)), F.lit(self.oov))
            out = out.withColumn(name, F.coalesce(F.col(f"__id_{c}"), unseen).cast("bigint")) \
                .drop(f"__v_{c}", f"__id_{c}")
        return out

    def save(self, path: str) -> None:
        self.vocab.write.mode("overwrite").parquet(f"{path}/vocab")
        spark = self.vocab.sparkSession
        spark.createDataFrame([(json.dumps({"sizes": self.sizes, "oov": self.oov}),)], "meta string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VocabularyModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return cls(spark.read.parquet(f"{path}/vocab"), meta["sizes"], meta["oov"])


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(feature, value, count) over all rows; map-side combine keeps hot values cheap."""
    return _long_form(df, cols, "string").groupBy("feature", "value") \
        .agg(F.count(F.lit(1)).alias("train_count"))


def fit_vocabulary(df: DataFrame, cols: Sequence[str], top_k: int = 1000,
                   oov: int = 10) -> VocabularyModel:
    """Rank values by count descending then value ascending; keep the first ``top_k``.

    Nulls should be filled before fitting (a null value is never ranked).
    """
    counts = value_counts(df, cols).where(F.col("value").isNotNull())
    w = Window.partitionBy("feature").orderBy(F.col("train_count").desc(), F.col("value"))
    # Filtering on the bare rank lets Spark keep only top_k rows per task before the
    # shuffle (a partial window group limit), so a high-cardinality column never
    # sends all its values to one task.
    vocab = counts.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= top_k) \
        .select("feature", "value", (F.col("__rn") - 1).cast("bigint").alias("id"), "train_count")
    # Bounded by top_k rows per feature; cached because sizes and joins both read it.
    vocab = vocab.cache()
    sizes = {r["feature"]: int(r["n"]) for r in
             vocab.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    return VocabularyModel(vocab, {c: sizes.get(c, 0) for c in cols}, oov)


# ---------------------------------------------------------------------------------
# Quantile buckets


def bucketize(c, boundaries: Sequence[float]) -> Column:
    """Number of boundaries <= x (left-closed buckets 0 .. len(boundaries))."""
    x = F.col(c) if isinstance(c, str) else c
    if not boundaries:
        return F.lit(0).cast("bigint")
    arr = F.array(*[F.lit(float(b)) for b in boundaries])
    return F.size(F.filter(arr, lambda b: b <= x.cast("double"))).cast("bigint")


@dataclass
class QuantileModel:
    """Sorted distinct boundaries per column."""
    boundaries: dict[str, list[float]]

    def column(self, c: str, source: Column | None = None) -> Column:
        return bucketize(source if source is not None else F.col(c), self.boundaries[c])

    def to_json(self) -> dict:
        return {"boundaries": self.boundaries}

    @classmethod
    def from_json(cls, d: dict) -> "QuantileModel":
        return cls(d["boundaries"])


def quantile_table(df: DataFrame, cols: Sequence[str], n: int = 10,
                   exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """(feature, k, boundary) for k = 1 .. n-1.

    Exact: the smallest value with at least k/n of the rows at or below it, computed
    with a distributed cumulative count.  Approximate: one pass of a quantile sketch
    whose rank error is about 1/accuracy of the row count.
    """
    if exact:
        long = _long_form(df, cols, "double")
        return exact_quantiles(long, ["feature"], "value", n) \
            .select("feature", F.col("k").cast("int").alias("k"), F.col("value").alias("boundary"))
    probs = [k / n for k in range(1, n)]
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c)
                   for c in cols])
    arr = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("q")) for c in cols])
    return row.select(F.inline(arr)).select(
        "feature", F.posexplode("q").alias("k", "boundary")) \
        .select("feature", (F.col("k") + 1).cast("int").alias("k"), "boundary")


def fit_quantiles(df: DataFrame, cols: Sequence[str], n: int = 10,
                  exact: bool = True) -> QuantileModel:
    """Distinct boundaries per column, ascending (at most n - 1 per column)."""
    rows = quantile_table(df, cols, n, exact).collect()
    out: dict[str, list[float]] = {c: [] for c in cols}
    for r in sorted(rows, key=lambda r: (r["feature"], r["k"])):
        b = out[r["feature"]]
        if r["boundary"] is not None and (not b or r["boundary"] != b[-1]):
            b.append(r["boundary"])
    return QuantileModel({c: sorted(set(v)) for c, v in out.items()})


# ---------------------------------------------------------------------------------
# Fixed encodings


def index_of(c, values: Sequence[str]) -> Column:
    """0-based position of the exact value in ``values``; -1 when absent or null."""
    x = F.col(c) if isinstance(c, str) else c
    arr = F.array(*[F.lit(v) for v in values])
    return F.coalesce(F.array_position(arr, x) - 1, F.lit(-1)).cast("int")


def identity(c, n: int, default: int = 0) -> Column:
    """The integer itself when ``0 <= x < n``, else ``default``."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.between(0, n - 1), x).otherwise(F.lit(default)).cast("int")


def one_hot(c, n: int) -> Column:
    """Indicator array of length ``n``; all zeros for an id outside [0, n)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda i: F.when(i == x, F.lit(1.0)).otherwise(F.lit(0.0)))


def embed(df: DataFrame, id_col: str, table: DataFrame, out: str, width: int) -> DataFrame:
    """Attach the vector of ``table`` (id, vector) for each id; zeros when absent.

    Spark broadcasts ``table`` if it is small enough, and shuffles both sides otherwise.
    """
    t = table.select(F.col("id").alias("__eid"), F.col("vector").alias("__vec"))
    zeros = F.array_repeat(F.lit(0.0), width)
    return df.join(t, df[id_col] == t["__eid"], "left") \
        .withColumn(out, F.coalesce(F.col("__vec"), zeros)).drop("__eid", "__vec")


def hashed_embedding_table(spark: SparkSession, n_ids: int, width: int, seed: int = 0) -> DataFrame:
    """A deterministic table of ``n_ids`` dense vectors (values in [-1, 1))."""
    ids = spark.range(n_ids).select(F.col("id").cast("int").alias("id"))
    vec = F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                      lambda j: (F.pmod(h(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string"),
                                                   F.lit(":"), j.cast("string"))),
                                        F.lit(2000001)) / 1000000.0 - 1.0))
    return ids.select("id", vec.alias("vector"))


# ---------------------------------------------------------------------------------
# Pipeline of fitted transforms


@dataclass
class FittedTransform:
    """The fitted state of a feature recipe: z-scores, vocabularies and quantiles."""
    zscore: ZScoreModel | None = None
    vocabulary: VocabularyModel | None = None
    quantiles: QuantileModel | None = None
    extra: dict = field(default_factory=dict)

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"zscore": self.zscore.to_json() if self.zscore else None,
                "quantiles": self.quantiles.to_json() if self.quantiles else None,
                "vocabulary": self.vocabulary is not None, "extra": self.extra}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/transform")
        if self.vocabulary:
            self.vocabulary.save(f"{path}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedTransform":
        meta = json.loads(spark.read.text(f"{path}/transform").first()[0])
        vocab = VocabularyModel.load(spark, f"{path}/vocabulary") if meta["vocabulary"] else None
        return cls(ZScoreModel.from_json(meta["zscore"]) if meta["zscore"] else None, vocab,
                   QuantileModel.from_json(meta["quantiles"]) if meta["quantiles"] else None,
                   meta.get("extra") or {})


def custom_features(df: DataFrame, fn: Callable[[DataFrame, FittedTransform], Mapping[str, Column]],
                    fitted: FittedTransform, keep: Sequence[str] = ()) -> DataFrame:
    """Apply a user recipe: ``fn(df, fitted)`` returns output columns by name.

    Boolean outputs become 0/1 ids so every output is numeric.
    """
    outputs = fn(df, fitted)
    probe = df.select(*[c.alias(n) for n, c in outputs.items()])
    types = dict(probe.dtypes)
    cols = [c.cast("int").alias(n) if types[n] == "boolean" else c.alias(n)
            for n, c in outputs.items()]
    return df.select(*keep, *cols)
