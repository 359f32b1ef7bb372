"""Row preparation: extracts, filters, splits, missing values, labels and schemas.

All operators are column expressions or single-pass filters; splits hash the key, so
they need no shuffle and give the same answer under any partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurework.functions.hashing import h
from featurework.functions.scalars import ntz_literal, time_parts, to_epoch_seconds
from featurework.operators.ordering import fraction_cut


def require(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def between_times(df: DataFrame, col: str, ts1=None, ts2=None) -> DataFrame:
    """Keep ``ts1 < col < ts2`` in whole epoch seconds, only when both are given.

    The test is written on the raw timestamp (``col >= s1 + 1 s`` and ``col < s2``),
    which is exact for whole seconds and lets Parquet skip row groups.
    """
    if ts1 is None or ts2 is None:
        return df
    import datetime as dt
    s1, s2 = to_epoch_seconds(ts1), to_epoch_seconds(ts2)
    lo = dt.datetime.fromtimestamp(s1 + 1, dt.timezone.utc).replace(tzinfo=None)
    hi = dt.datetime.fromtimestamp(s2, dt.timezone.utc).replace(tzinfo=None)
    return df.where((F.col(col) >= ntz_literal(lo)) & (F.col(col) < ntz_literal(hi)))


def recent(df: DataFrame, col: str, days: float = 30, as_of=None) -> DataFrame:
    """Keep ``as_of - days < col <= as_of``; ``as_of`` defaults to the latest value."""
    if as_of is None:
        as_of_col = df.agg(F.max(col).alias("__as_of"))
        row = as_of_col.first()
        as_of = row["__as_of"] if row else None
        if as_of is None:
            return df.limit(0)
    micros = int(round(days * 86400 * 1_000_000))
    lo = F.timestamp_add("MICROSECOND", F.lit(-micros), ntz_literal(as_of))
    return df.where((F.col(col) > lo) & (F.col(col) <= ntz_literal(as_of)))


def hash_split(df: DataFrame, key: str, modulus: int = 3, eval_buckets=(0,),
               bucket_col: str = "bucket", split_col: str = "split") -> DataFrame:
    """Add ``bucket = h(key) mod modulus`` and ``split`` ('eval' for ``eval_buckets``)."""
    b = F.pmod(h(F.col(key).cast("string")), F.lit(modulus)).cast("int")
    return df.withColumn(bucket_col, b).withColumn(
        split_col, F.when(F.col(bucket_col).isin(list(eval_buckets)), F.lit("eval"))
        .otherwise(F.lit("train")))


def time_split(df: DataFrame, col: str, fraction: float = 0.5,
               part_col: str = "part") -> DataFrame:
    """'older' for rows with ``col <= cut``, else 'newer'.

    ``cut`` is the smallest value with at least ``fraction`` of the rows at or below it,
    found exactly without sorting the table in one task.
    """
    row = fraction_cut(df.select(col), [], col, fraction).first()
    if row is None:
        return df.withColumn(part_col, F.lit("newer"))
    cut = row["cut"]
    lit = ntz_literal(cut) if dict(df.dtypes)[col] == "timestamp_ntz" else F.lit(cut)
    return df.withColumn(part_col, F.when(F.col(col) <= lit, F.lit("older"))
                         .otherwise(F.lit("newer")))


def conform(df: DataFrame, strings: Sequence[str], numbers: Sequence[str] = (),
            zero_is_missing: bool = False) -> DataFrame:
    """Empty strings become null; with ``zero_is_missing`` numeric zeros do too."""
    out = df
    for c in strings:
        out = out.withColumn(c, F.when(F.length(c) > 0, F.col(c)))
    if zero_is_missing:
        for c in numbers:
            out = out.withColumn(c, F.when(F.col(c) != 0, F.col(c)))
    return out


def fill_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Null strings become '' and null numbers 0; NaN stays NaN."""
    types = dict(df.dtypes)
    out = df
    for c in cols:
        default = F.lit("") if types[c] == "string" else F.lit(0).cast(types[c])
        out = out.withColumn(c, F.coalesce(F.col(c), default))
    return out


def ratio_label(num, den, ratio: float = 0.2) -> Column:
    """1 when ``num > den * ratio`` after nulls become 0, 0 when either is NaN."""
    n = F.coalesce(F.col(num).cast("double"), F.lit(0.0)) if isinstance(num, str) else num
    d = F.coalesce(F.col(den).cast("double"), F.lit(0.0)) if isinstance(den, str) else den
    return F.when(F.isnan(n) | F.isnan(d), F.lit(0)) \
        .otherwise((n > d * F.lit(ratio)).cast("int")).cast("int")


ROLE_META = "role"


def override_schema(df: DataFrame, overrides: Mapping[str, str], target: str,
                    time_col: str | None = None,
                    categorical: Sequence[str] = ()) -> DataFrame:
    """Cast columns to new types (values that do not fit become null) and mark roles.

    Roles ('target', 'time', 'categorical', 'feature') are stored in each column's
    metadata, so they travel with the schema into saved tables.  The target is
    non-nullable: rows without one are dropped.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in overrides:
            c = c.try_cast(overrides[f.name])
        role = "target" if f.name == target else "time" if f.name == time_col else \
            "categorical" if f.name in categorical else "feature"
        # A CASE without ELSE is nullable: every column but the target may hold nulls.
        c = c if f.name == target else F.when(F.lit(True), c)
        cols.append(c.alias(f.name, metadata={ROLE_META: role}))
    out = df.select(*cols).where(F.col(target).isNotNull())
    # coalesce with a literal is non-nullable; the filter above makes it a no-op.
    tgt = [f for f in out.schema.fields if f.name == target][0]
    fill = F.lit(0).cast(tgt.dataType) if tgt.dataType.typeName() != "string" else F.lit("")
    return out.withColumn(target, F.coalesce(F.col(target), fill)
                          .alias(target, metadata={ROLE_META: "target"}))


def schema_table(df: DataFrame) -> list[tuple[str, str, bool, str]]:
    """(column, Spark type name, nullable, role) for each column of ``df``."""
    return [(f.name, f.dataType.simpleString(), f.nullable, f.metadata.get(ROLE_META, "feature"))
            for f in df.schema.fields]


def extract_trips(df: DataFrame, stage: str = "train", ts1=None, ts2=None,
                  modulus: int = 3) -> DataFrame:
    """The 18-column trip extract for one stage ('train' or 'eval').

    Keeps rows with a pickup latitude, the stage's hash split of ``unique_key`` and,
    when both are given, starts strictly between ``ts1`` and ``ts2`` in whole seconds.
    """
    rows = between_times(require(df, ["pickup_latitude"]), "trip_start_timestamp", ts1, ts2)
    bucket = F.pmod(h(F.col("unique_key")), F.lit(modulus))
    rows = rows.where(bucket == 0) if stage == "eval" else rows.where(bucket != 0)
    month, hour, day, epoch = time_parts("trip_start_timestamp", "trip_start")
    return rows.select(
        F.col("pickup_community_area").cast("string").alias("pickup_community_area"),
        F.col("dropoff_community_area").cast("string").alias("dropoff_community_area"),
        F.col("pickup_census_tract").cast("string").alias("pickup_census_tract"),
        F.col("dropoff_census_tract").cast("string").alias("dropoff_census_tract"),
        "fare", month, hour, day, epoch,
        "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude",
        "trip_miles", "payment_type", "company", "trip_seconds", "tips")


EXTRACT_SCHEMA = T.StructType([
    T.StructField("pickup_community_area", T.StringType()),
    T.StructField("dropoff_community_area", T.StringType()),
    T.StructField("pickup_census_tract", T.StringType()),
    T.StructField("dropoff_census_tract", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("trip_start_month", T.LongType()),
    T.StructField("trip_start_hour", T.LongType()),
    T.StructField("trip_start_day", T.LongType()),
    T.StructField("trip_start_timestamp", T.LongType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("trip_miles", T.DoubleType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("trip_seconds", T.LongType()),
    T.StructField("tips", T.DoubleType()),
])
