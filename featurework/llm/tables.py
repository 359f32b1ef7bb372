"""Samples and folds of labelled tables for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurework.session import checked_broadcast

#: Tables of groups up to this many rows are sent to all executors.
FEW_GROUPS = 10_000


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, never more, chosen by the hash of their key; all rows if there are fewer.

    Meant for the training rows of a classifier, which the driver then fits.  The same keys give
    the same sample, however the rows are stored.
    """
    share = min(most / max(rows.select(key).count(), 1), 1.0)
    return rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).limit(most)


def bounded_sample_by(rows: DataFrame, key: str, group: str, most: int) -> DataFrame:
    """About ``most`` rows, never more, in which rare groups stand too.

    Half of the places are shared in proportion to the groups' sizes, half equally over the
    groups; rows are chosen by the hash of their key.  Rows without a group are left out.
    """
    if rows.count() <= most:
        return rows.where(F.col(group).isNotNull())
    sizes = rows.where(F.col(group).isNotNull()).groupBy(group).agg(F.count("*").alias("group_size"))
    groups, total = sizes.agg(F.count("*"), F.sum("group_size")).first()
    if not groups:
        return rows.limit(0)
    half = 0.95 * most / 2  # the rest is room for chance
    share = half / total + half / groups / F.col("group_size")
    shares = sizes.select(F.col(group).alias("group_name"), (share * (1 << 30)).cast("long").alias("group_share"))
    chosen = rows.join(checked_broadcast(shares, FEW_GROUPS), F.col(group) == F.col("group_name"))
    hashed = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30))
    return chosen.where(hashed <= F.col("group_share")).drop("group_name", "group_share").limit(most)


def fold(key: str, folds: int) -> Column:
    """The fold of a row, 0 to ``folds`` - 1, by the CRC-32 of its key written as text; null keys are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))
