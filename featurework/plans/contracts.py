"""Data contracts inferred from one month of trips and checked on the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurework.functions.scalars import month_text
from featurework.plans import taxi
from featurework.session import fresh_dir

#: A text column with more distinct values than this accepts any value.
MOST_VALUES = 100


def month_contracts(trips: DataFrame, path: str, most_values: int = MOST_VALUES) -> tuple[DataFrame, DataFrame]:
    """Save and return the statistics of each month: counts by column, and by value where that is needed.

    The first table has, per ``month``, its ``baseline`` (the month before it that has trips), its
    ``trips``, and for each column the number of rows without a value and about how many values it has.
    The second counts the values of text columns that have few values in the month or in its baseline;
    other columns have no domain, so their values are never shuffled.
    """
    spark, types = trips.sparkSession, dict(trips.dtypes)
    texts = [c for c, t in types.items() if t == "string"]
    rows = trips.withColumn("__month", month_text("trip_start_timestamp"))

    def missing(column: str) -> Column:
        empty = F.col(column).isNull()
        return empty | F.isnan(column) if types[column] in ("double", "float") else empty

    found = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(f"missing{i}").alias("missing"),
                               (F.col(f"values{i}") if c in texts else F.lit(None).cast("long")).alias("about"))
                      for i, c in enumerate(types)))
    counts = [F.count_if(missing(c)).alias(f"missing{i}") for i, c in enumerate(types)]
    counts += [F.approx_count_distinct(c, 0.02).alias(f"values{i}") for i, c in enumerate(types) if c in texts]
    by_month = rows.groupBy("__month").agg(F.count("*").alias("trips"), *counts)
    order = Window.orderBy("month")  # one row per month
    by_month.select(F.col("__month").alias("month"), "trips", found.alias("columns")) \
        .withColumn("baseline", F.lag("month").over(order)).write.parquet(f"{path}/columns")
    columns = spark.read.parquet(f"{path}/columns").select("month", "baseline", "trips", F.inline("columns"))

    few = columns.where(F.col("about") <= 1.5 * most_values).select("month", "feature")
    after = columns.select("month", "baseline").distinct().join(few.withColumnRenamed("month", "baseline"), "baseline").select("month", "feature")
    needed = few.union(after).groupBy("month").agg(F.collect_set("feature").alias("__needed"))
    pairs = F.filter(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in texts)),
                     lambda x: x["value"].isNotNull() & F.array_contains("__needed", x["feature"]))
    rows.withColumnRenamed("__month", "month").join(F.broadcast(needed), "month").select("month", F.inline(pairs)) \
        .groupBy("month", "feature", "value").agg(F.count("*").alias("n")).write.parquet(f"{path}/values")
    return columns, spark.read.parquet(f"{path}/values")


def trip_monthly_validate(spark: SparkSession, root: str) -> DataFrame:
    """How each month of trips departs from a contract inferred from the month before it.

    'missing' counts trips without a value in a column that was always filled; 'out_of_domain' counts, per
    value, those with a text that the earlier month did not have in a column of few values.
    """
    columns, values = month_contracts(taxi.trips(spark, root), fresh_dir(spark, "trip-contracts"))
    required = columns.where("missing = 0").select(F.col("month").alias("baseline"), "feature")
    share = (F.col("n") / F.col("trips")).alias("share")
    missing = columns.where("missing > 0").join(required, ["baseline", "feature"]).select(
        "month", "baseline", "feature", F.lit("missing").alias("anomaly"), F.lit(None).cast("string").alias("value"),
        F.col("missing").alias("n"), "trips")
    closed = values.groupBy(F.col("month").alias("baseline"), "feature").agg(F.count("*").alias("distinct")).where(F.col("distinct") <= MOST_VALUES)
    allowed = values.select(F.col("month").alias("baseline"), "feature", "value")
    months = F.broadcast(columns.select("month", "baseline", "trips").distinct())
    unknown = (values.join(months, "month").join(F.broadcast(closed), ["baseline", "feature"])
               .join(allowed, ["baseline", "feature", "value"], "left_anti")
               .select("month", "baseline", "feature", F.lit("out_of_domain").alias("anomaly"), "value", "n", "trips"))
    return missing.unionByName(unknown).select("month", "baseline", "feature", "anomaly", "value", F.col("n").alias("trips"), share)


# Reference SQL (DuckDB) over the tables registered as views under their names.
TRIP_MONTHLY_VALIDATE_SQL = """
WITH t AS (SELECT strftime(trip_start_timestamp, '%Y-%m') AS month, * FROM trips),
m AS (SELECT month, lag(month) OVER (ORDER BY month) AS baseline, n FROM (SELECT month, count(*) AS n FROM t GROUP BY month)),
u AS (UNPIVOT (SELECT month, row_number() OVER () AS r, COLUMNS(* EXCLUDE month)::VARCHAR FROM t)
      ON COLUMNS(* EXCLUDE (month, r)) INTO NAME feature VALUE value),
p AS (SELECT month, feature, count(*) FILTER (WHERE value <> 'nan' OR feature IN ('payment_type', 'company')) AS present
      FROM u GROUP BY ALL),
f AS (SELECT DISTINCT feature FROM u),
x AS (SELECT m.month, baseline, n, feature, n - coalesce(present, 0) AS missing
      FROM m CROSS JOIN f LEFT JOIN p USING (month, feature)),
v AS (SELECT month, feature, value, count(*) AS c FROM u WHERE feature IN ('unique_key', 'taxi_id', 'payment_type', 'company') GROUP BY ALL),
d AS (SELECT month AS baseline, feature FROM v GROUP BY ALL HAVING count(*) <= 100)
SELECT a.month, a.baseline, a.feature, 'missing' AS anomaly, NULL AS value, a.missing AS trips, a.missing / a.n AS share
FROM x a JOIN x b ON b.month = a.baseline AND b.feature = a.feature WHERE b.missing = 0 AND a.missing > 0
UNION ALL
SELECT v.month, m.baseline, v.feature, 'out_of_domain', v.value, v.c, v.c / m.n
FROM v JOIN m USING (month) JOIN d ON d.baseline = m.baseline AND d.feature = v.feature
WHERE NOT EXISTS (SELECT 1 FROM v o WHERE o.month = m.baseline AND o.feature = v.feature AND o.value = v.value)
"""
