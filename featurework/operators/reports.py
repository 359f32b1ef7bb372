"""Grouped prediction reports over scored tables.

Each report is one hash aggregation (partial aggregation before the shuffle, so a
hot group costs one row per task) followed by a per-group top-N, which Spark runs as
a window group limit on both sides of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                  rank_col: str | None = None) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` (optionally numbering them)."""
    rn = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    out = df.withColumn("__rn", rn).where(F.col("__rn") <= n)
    if rank_col:
        return out.withColumnRenamed("__rn", rank_col)
    return out.drop("__rn")


def prediction_means(df: DataFrame, by: Sequence[str], pred: str, actual: str,
                     per: Sequence[str] = (), limit: int = 10000,
                     where: Column | None = None) -> DataFrame:
    """Mean prediction ``ad`` and mean actual ``adur`` per group, largest ``adur`` first.

    At most ``limit`` groups are kept per ``per`` key (e.g. per model).
    """
    if where is not None:
        df = df.where(where)
    keys = [*per, *by]
    agg = df.groupBy(*keys).agg(F.avg(pred).alias("ad"), F.avg(actual).alias("adur"))
    ordered = top_per_group(agg, per, [F.col("adur").desc_nulls_last(), *[F.col(c) for c in by]],
                            limit)
    return ordered


def residual_spread(df: DataFrame, by: Sequence[str], pred: str, actual: str,
                    per: Sequence[str] = (), limit: int = 1000,
                    where: Column | None = None) -> DataFrame:
    """Sample deviation ``sd`` and mean ``ad`` of ``pred - actual`` per group.

    Groups are ranked by ``sd`` descending (nulls last, ties by the group key) and the
    first ``limit`` per ``per`` key are kept.
    """
    if where is not None:
        df = df.where(where)
    err = (F.col(pred) - F.col(actual)).alias("__err")
    agg = df.select(*per, *by, err).groupBy(*per, *by).agg(
        F.stddev_samp("__err").alias("sd"), F.avg("__err").alias("ad"))
    return top_per_group(agg, per, [F.col("sd").desc_nulls_last(), *[F.col(c) for c in by]],
                         limit)
