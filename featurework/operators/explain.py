"""Feature attributions for single predictions and global importance.

Linear models get exact attributions ``w * (x - mean)``.  Any other fitted pipeline
gets sampled Shapley values (Strumbelj and Kononenko, 2014) against a baseline
example: for each row and sampled order of the features, the features change one by
one from the baseline's values to the row's, and each gets the change in prediction
that it brings.  Orders come from the portable hash of (seed, key, sample, feature),
so results repeat; all states in between are ordinary DataFrame rows scored by the
model in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurework.functions.hashing import h


def linear_attributions(df: DataFrame, key: str, weights: Mapping[str, float],
                        means: Mapping[str, float]) -> DataFrame:
    """(key, feature, attribution) with ``w * (x - mean)``; a null value gives 0."""
    entries = [F.struct(F.lit(f).alias("feature"),
                        F.coalesce(F.lit(float(w)) * (F.col(f).cast("double") - F.lit(means[f])),
                                   F.lit(0.0)).alias("attribution"))
               for f, w in weights.items()]
    return df.select(key, F.inline(F.array(*entries)))


def importance(attributions: DataFrame, top: int = 10) -> DataFrame:
    """Mean |attribution| per feature; top ``top`` by importance, ties by name descending."""
    agg = attributions.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("importance"))
    best = agg.orderBy(F.col("importance").desc(), F.col("feature").desc()).limit(top)
    from pyspark.sql import Window
    return best.select(F.row_number().over(Window.orderBy(F.col("importance").desc(),
                                                          F.col("feature").desc())).cast("int")
                       .alias("rank"), "feature", "importance")


def _u(seed: int, key: Column, m: Column, j: int) -> Column:
    return h(F.concat(F.lit(f"{seed}:"), key.cast("string"), F.lit(":"), m.cast("string"),
                      F.lit(f":{j}")))


def sampled_shapley(model, df: DataFrame, key: str, features: Sequence[str],
                    baseline: Mapping[str, object], samples: int = 4, seed: int = 0,
                    prediction: str = "prediction") -> DataFrame:
    """(key, feature, attribution) by permutation sampling against ``baseline``.

    The attribution of a feature is its mean effect over the sampled orders.  Attributions of
    one row sum to its prediction minus the baseline prediction.  Each row expands to
    ``samples * (len(features) + 1)`` states, as neighbours in an order share one.
    """
    feats = list(features)
    others = [c for c in df.columns if c not in feats and c != key]
    rows = df.select(key, *feats, *others,
                     F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("__m"))
    drawn = F.array_sort(F.array(*[F.struct(_u(seed, F.col(key), F.col("__m"), i).alias("u"), F.lit(i).alias("i"))
                                   for i in range(len(feats))]))
    rows = rows.withColumn("__order", F.transform(drawn, lambda x: x["i"]))
    rows = rows.withColumn("__step", F.explode(F.sequence(F.lit(0), F.lit(len(feats)))))
    states = [F.when(F.array_position("__order", i) <= F.col("__step"), F.col(c))
              .otherwise(F.lit(baseline[c]).cast(df.schema[c].dataType)).alias(c) for i, c in enumerate(feats)]
    names = F.array(*[F.lit(c) for c in feats])

    def feature_at(step: Column) -> Column:
        return F.get(names, F.get("__order", step))

    # The state after a feature's change is also the one before the next feature's.
    ends = F.array(F.struct(feature_at(F.col("__step") - 1).alias("feature"), F.lit(1.0).alias("sign")),
                   F.struct(feature_at(F.col("__step")).alias("feature"), F.lit(-1.0).alias("sign")))
    scored = model.transform(rows.select(key, *others, *states, ends.alias("__ends")))
    effects = scored.select(key, F.col(prediction).alias("__p"), F.inline("__ends")).where("feature IS NOT NULL")
    return effects.groupBy(key, "feature").agg((F.sum(F.col("sign") * F.col("__p")) / samples).alias("attribution"))


def baseline_example(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> dict:
    """Means of numbers and most frequent values of categories (one pass each)."""
    row = df.agg(*[F.avg(c).alias(c) for c in numeric]).first() if numeric else {}
    out = {c: row[c] for c in numeric}
    for c in categorical:
        top = df.where(F.col(c).isNotNull()).groupBy(c).count() \
            .orderBy(F.col("count").desc(), F.col(c)).limit(1).first()
        out[c] = top[c] if top else None
    return out
