"""Orders, row numbers and exact quantiles that scale past one task.

A window ordered over a whole table (or over a skewed group) runs in a single task.
These helpers split the order into many ranges first, number rows inside each range
in parallel, and add the running total of the earlier ranges, which is a small table
of one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurework.functions.hashing import range_bucket
from featurework.session import written

DEFAULT_RANGE_BITS = 10  # 1024 ranges per group


def range_bits(df: DataFrame) -> int:
    """Hash-range bits for a session: at least 1024 ranges, and at least twice as many
    ranges as shuffle partitions, so every task of a large cluster gets several."""
    try:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = 0
    return max(DEFAULT_RANGE_BITS, min(20, (2 * n).bit_length()))


def ordered_index(df: DataFrame, hash_col: str, tiebreak: Sequence[str] = (),
                  partition_by: Sequence[str] = (), out: str = "index",
                  bits: int | None = None, below: Column | None = None) -> DataFrame:
    """Number rows from 0 within each ``partition_by`` group in (hash, tiebreak) order.

    ``hash_col`` must hold a uniform 60-bit hash (see ``featurework.functions.hashing``):
    its top ``bits`` bits cut each group into equal ranges, so even a group holding a
    third of all rows is numbered by many tasks.  Rows with equal hashes share a range.

    With ``below``, an expression of the group's columns, only ranges that begin below that
    number are kept, and the rows of others are dropped before any row is numbered.
    """
    bits = range_bits(df) if bits is None else bits
    parts = list(partition_by)
    # One key for group and range.  It is never null, so null groups join as others do, and
    # the join reuses the window's partitioning: rows are shuffled once.
    keyed = df.withColumn("__key", F.struct(*parts, range_bucket(F.col(hash_col), bits).alias("__range")))
    local = F.row_number().over(
        Window.partitionBy("__key").orderBy(F.col(hash_col), *[F.col(c) for c in tiebreak])) - 1
    # At most 2**bits rows per group.
    offsets = keyed.groupBy("__key").agg(F.count(F.lit(1)).alias("__n")) \
        .select("__key", _before(F.col("__n"), "__key", parts).alias("__offset"))
    if below is not None:
        offsets = offsets.select("*", *(F.col("__key")[p].alias(p) for p in parts)).where(F.col("__offset") < below) \
            .select("__key", "__offset")
        keyed = keyed.join(offsets.select("__key"), "__key", "left_semi")
    return keyed.withColumn("__local", local).join(offsets, "__key") \
        .withColumn(out, (F.col("__offset") + F.col("__local")).cast("bigint")) \
        .drop("__key", "__local", "__offset")


def _before(amount: Column, key: str, parts: Sequence[str]) -> Column:
    """Sum of ``amount`` over the earlier ranges of a group; ``key`` holds the group's columns and ``__range``."""
    earlier = Window.partitionBy(*[F.col(key)[p] for p in parts]).orderBy(F.col(key)["__range"]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(earlier), F.lit(0))


def cumulative_sums(rows: DataFrame, group_cols: Sequence[str], value: str,
                    sums: Sequence[str]) -> DataFrame:
    """Add ``__cum_<c>`` (sum of ``c`` over rows with a value <= this one in the group)
    and ``__total_<c>`` for each column ``c`` in ``sums``.

    ``rows`` holds one row per group and distinct value.  They are sorted into ranges of
    (group, value) and written once to the shared folder, so what made them runs once.
    Running sums are taken per range in parallel, and each range adds the totals of its
    group's earlier ranges, so no group, however large, is ordered by one task.
    """
    g = list(group_cols)
    ranged = written(rows.repartitionByRange(*g, value).withColumn("__range", F.spark_partition_id()),
                     "running-sums")
    keyed = ranged.withColumn("__key", F.struct(*g, "__range")).drop("__range")
    # At most one row per group and one per range.
    totals = keyed.groupBy("__key").agg(*[F.sum(c).alias(c) for c in sums])
    group = Window.partitionBy(*[F.col("__key")[c] for c in g])
    totals = totals.select(
        "__key", *[_before(F.col(c), "__key", g).alias(f"__off_{c}") for c in sums],
        *[F.sum(c).over(group).alias(f"__total_{c}") for c in sums])
    so_far = Window.partitionBy("__key").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.select("*", *[F.sum(c).over(so_far).alias(f"__local_{c}") for c in sums])
    return local.join(totals, "__key").select(
        *rows.columns, *[(F.col(f"__off_{c}") + F.col(f"__local_{c}")).alias(f"__cum_{c}") for c in sums],
        *[f"__total_{c}" for c in sums])


def cumulative_counts(counts: DataFrame, group_cols: Sequence[str], value: str,
                      count: str) -> DataFrame:
    """Add ``__cum`` (rows with a value <= this one in the group) and ``__total``."""
    out = cumulative_sums(counts, group_cols, value, [count])
    return out.withColumnRenamed(f"__cum_{count}", "__cum") \
        .withColumnRenamed(f"__total_{count}", "__total")


def exact_quantiles(values: DataFrame, group_cols: Sequence[str], value: str, q: int,
                    ks: Sequence[int] | None = None) -> DataFrame:
    """Exact discrete q-quantiles per group: rows ``(group..., k, value)``.

    Quantile k is the smallest value with at least ``k / q`` of the group's rows at or
    below it (``percentile_disc``).  Nulls are ignored.  Only distinct values travel to
    the ordering step, and no group is sorted by one task.
    """
    g = list(group_cols)
    ks = list(ks) if ks is not None else list(range(1, q))
    kmin, kmax = min(ks), max(ks)
    counts = values.where(F.col(value).isNotNull()).groupBy(*g, value) \
        .agg(F.count(F.lit(1)).alias("__c"))
    cum = cumulative_counts(counts, g, value, "__c")
    prev = F.col("__cum") - F.col("__c")
    # k is reached at this value when prev * q < k * n <= cum * q.
    lo = F.greatest(F.floor(prev * q / F.col("__total")) + 1, F.lit(kmin)).cast("int")
    hi = F.least(F.floor(F.col("__cum") * q / F.col("__total")), F.lit(kmax)).cast("int")
    hit = cum.where(lo <= hi).select(*g, value, F.explode(F.sequence(lo, hi)).alias("k"))
    return hit.where(F.col("k").isin(ks)).select(*g, "k", value)


def fraction_cut(values: DataFrame, group_cols: Sequence[str], value: str,
                 fraction: float) -> DataFrame:
    """Smallest value per group with at least ``fraction`` of the rows at or below it."""
    g = list(group_cols)
    counts = values.where(F.col(value).isNotNull()).groupBy(*g, value) \
        .agg(F.count(F.lit(1)).alias("__c"))
    cum = cumulative_counts(counts, g, value, "__c")
    # In decimal digits, as 100 * 0.55 is a little more than 55 in binary ones.
    target = F.greatest(F.ceil(F.col("__total").cast("decimal(19,0)") * F.lit(Decimal(str(fraction)))), F.lit(1))
    return cum.where((F.col("__cum") >= target) & (F.col("__cum") - F.col("__c") < target)) \
        .select(*g, F.col(value).alias("cut"))


def first_rows(df: DataFrame, order: Sequence[Column], n: int, hash_col: str | None = None,
               tiebreak: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in ``order``.

    Small ``n`` uses Spark's top-k (each task keeps its best ``n`` rows); a large ``n``
    numbers rows with ``ordered_index`` on ``hash_col`` instead of gathering ``n`` rows
    into one task.
    """
    if n <= 200_000 or hash_col is None:
        return df.orderBy(*order).limit(n)
    return ordered_index(df, hash_col, tiebreak, out="__pos").where(F.col("__pos") < n) \
        .drop("__pos")
