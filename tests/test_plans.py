"""Physical-plan checks: work stays in the JVM, filters reach the scan, top-k is partial."""

from pyspark.sql import functions as F

from featurework.operators import features as fx
from featurework.plans import  taxi


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_bounds_reach_the_parquet_scan(spark, data_dir):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        df = taxi.trip_time_window(spark, f"{data_dir}/sf0.001", "2023-03-01 00:00:00",
                                   "2023-04-01 00:00:00")
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "GreaterThanOrEqual(trip_start_timestamp,2023-03-01T00:00:01)" in plan
    assert "LessThan(trip_start_timestamp,2023-04-01T00:00)" in plan
    assert "ReadSchema: struct<unique_key:string,trip_start_timestamp:timestamp_ntz>" in plan


def test_vocabulary_top_k_is_limited_before_the_shuffle(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/sf0.001/trips.parquet").fillna("", ["company"])
    counts = fx.value_counts(trips, ["company"])
    from pyspark.sql import Window
    w = Window.partitionBy("feature").orderBy(F.col("train_count").desc(), F.col("value"))
    ranked = counts.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= 5)
    assert "WindowGroupLimit" in _plan(ranked)
