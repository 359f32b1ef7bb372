"""Training-run records: metric histories, best epochs, best trials and latest exports.

Histories are small per run (one value per epoch), so per-run logic uses array
higher-order functions inside one projection; only cross-run rankings shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurework.operators.reports import top_per_group

HISTORY_TYPE = "map<string,array<double>>"


def parse_history(c) -> Column:
    """JSON object of metric name to per-epoch values; null when the text does not parse."""
    x = F.col(c) if isinstance(c, str) else c
    return F.from_json(x, HISTORY_TYPE, {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"})


def param_rows(df: DataFrame, key: str, params: str) -> DataFrame:
    """(key, param, value): one row per number in a JSON parameter set; none if it does not parse."""
    parsed = F.from_json(F.col(params), "map<string,double>", {"allowNonNumericNumbers": "true"})
    return df.select(key, F.explode(parsed).alias("param", "value"))


def metric(history: Column, name: str) -> Column:
    """The per-epoch array of one metric, null when absent."""
    return F.try_element_at(history, F.lit(name))


def history_rows(df: DataFrame, key: str, history: str) -> DataFrame:
    """(key, metric, epoch, value): one row per metric and epoch (1-based)."""
    h = parse_history(history)
    return df.select(key, F.explode(h).alias("metric", "__vals")) \
        .select(key, "metric", F.posexplode("__vals").alias("__pos", "value")) \
        .select(key, "metric", (F.col("__pos") + 1).cast("int").alias("epoch"), "value")


def finite(arr: Column) -> Column:
    return F.filter(arr, lambda x: ~F.isnan(x) & x.isNotNull())


def best_epoch(arr: Column, patience: int = 5) -> Column:
    """struct(best_epoch, best_value, stop_epoch) of a per-epoch loss array.

    The best epoch has the least value (earliest on ties; NaN never counts).  An epoch
    improves when its value is below every earlier non-NaN value; training stops at
    the first epoch ``patience`` epochs after the last improvement, else at the end.
    Null when no value is usable.
    """
    n = F.size(arr)
    good = finite(arr)
    best = F.array_min(good)
    epochs = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    improves = F.transform(epochs, lambda e: F.when(
        ~F.isnan(F.get(arr, e - 1)) & F.coalesce(
            F.get(arr, e - 1) < F.array_min(finite(F.slice(arr, 1, e - 1))), F.lit(True)), e))
    imp = F.filter(improves, lambda e: e.isNotNull())

    def last_imp(e):
        return F.coalesce(F.array_max(F.filter(imp, lambda i: i <= e)), F.lit(0))

    stop = F.coalesce(F.array_min(F.filter(epochs, lambda e: e - last_imp(e) >= patience)), n)
    return F.when(F.size(good) > 0, F.struct(
        F.array_position(arr, best).cast("int").alias("best_epoch"),
        best.alias("best_value"), stop.cast("int").alias("stop_epoch")))


def best_trials(runs: DataFrame, group: Sequence[str], trial: str, objective: str,
                params: str, n: int = 2) -> DataFrame:
    """The ``n`` trials per group with the lowest mean objective (ties by trial id)."""
    per_trial = runs.where(F.col(objective).isNotNull()).groupBy(*group, trial).agg(
        F.avg(objective).alias("score"), F.min(params).alias("params"))
    return top_per_group(per_trial, group, [F.col("score"), F.col(trial)], n, rank_col="rank") \
        .select(*group, F.col("rank").cast("int"), trial, "score", "params")


def latest(df: DataFrame, by: Sequence[str], version: str, key: str) -> DataFrame:
    """The row with the greatest version per group (greatest key on ties)."""
    m = F.max(F.struct(F.col(version).alias("v"), F.col(key).alias("k")))
    return df.groupBy(*by).agg(m.alias("__m")) \
        .select(*by, F.col("__m.v").alias(version), F.col("__m.k").alias(key))
