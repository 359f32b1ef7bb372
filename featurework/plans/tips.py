"""Use of saved tip models: scoring requests, comparing training windows, choosing thresholds."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurework.operators import evaluate as ev
from featurework.operators import models as ml
from featurework.operators.features import FittedTransform
from featurework.operators.prepare import between_times, hash_split, ratio_label, require
from featurework.plans import taxi
from featurework.session import fresh_dir, written

#: A request without one of these can't be scored.
REQUIRED = ["fare", "pickup_community_area", "pickup_latitude", "pickup_longitude", "trip_miles", "payment_type"]


def tip_probabilities(trips: DataFrame, saved: str) -> DataFrame:
    """Transformed columns and ``probability`` of a big tip, from the transform and model in ``saved``.

    Nothing is fitted here, and the trips' own tips are never read.
    """
    spark = trips.sparkSession
    transform, model = FittedTransform.load(spark, f"{saved}/transform"), PipelineModel.load(f"{saved}/model")
    ready = taxi.apply_tip_transform(taxi.fill_trips(trips.withColumn("tips", F.lit(0.0))), transform)
    raw = [F.col(c).alias(f"raw_{c}") for c in ("trip_miles_xf", "payment_type_xf", "company_xf")]
    scored = model.transform(taxi.tip_inputs(ready, *raw))
    return scored.select("unique_key", *(F.col(f"raw_{c}").alias(c) for c in ("trip_miles_xf", "payment_type_xf", "company_xf")),
                         ml.probability_of_one().alias("probability"))


def first_missing(columns: list[str]) -> Column:
    """The name of the first column that is null or, as text, empty; null if all have a value."""
    return F.coalesce(*(F.when(F.col(c).isNull() | (F.col(c).cast("string") == ""), F.lit(c)) for c in columns))


def taxi_tip_score_requests(spark: SparkSession, root: str, requests_from: str = "2024-12-01 00:00:00") -> DataFrame:
    """Score new trips with a transform and a model fitted on older ones and saved.

    Requests that lack a required value are written to a quarantine table and returned unscored.
    """
    trips = taxi.trips(spark, root)
    new = F.col("trip_start_timestamp") >= F.lit(requests_from).cast("timestamp_ntz")
    examples, _, saved = taxi.preprocess_trips(trips.where(~new), fresh_dir(spark, "tip-model"))
    taxi.train_tip_model(examples, saved)
    requests = trips.where(new).dropDuplicates(["unique_key"]).withColumn("missing", first_missing(REQUIRED))
    requests.where("missing IS NOT NULL").write.parquet(f"{saved}/quarantine")
    rejected = spark.read.parquet(f"{saved}/quarantine").select("unique_key", "missing")
    scored = tip_probabilities(requests.where("missing IS NULL").drop("missing"), saved)
    return scored.withColumn("class_id", (F.col("probability") > 0.5).cast("int")).unionByName(rejected, allowMissingColumns=True).select(
        "unique_key", "missing", "trip_miles_xf", "payment_type_xf", "company_xf", "probability", "class_id")


def taxi_training_window_compare(spark: SparkSession, root: str, recent: tuple[str, str] = ("2024-12-01", "2025-01-01"),
                                 long: tuple[str, str] = ("2023-01-01", "2025-01-01")) -> DataFrame:
    """Quality of two tip models on the same held-out recent trips, slice by slice.

    One is trained on a recent window of trips and one on a long one, each with its own transform.
    """
    def window(bounds: tuple[str, str]) -> DataFrame:
        return between_times(taxi.trips(spark, root), "trip_start_timestamp", *(f"{day} 00:00:00" for day in bounds))

    held_out = hash_split(require(window(recent), ["pickup_latitude"]), "unique_key").where("split = 'eval'").drop("split", "bucket")
    labelled = held_out.select(
        "unique_key", "company", ratio_label("tips", "fare", 0.2).alias("label"),
        F.hour("trip_start_timestamp").cast("bigint").alias("trip_start_hour"),
        F.dayofweek("trip_start_timestamp").cast("bigint").alias("trip_start_day"),
        F.month("trip_start_timestamp").cast("bigint").alias("trip_start_month"))
    results = []
    for name, bounds in (("recent", recent), ("long", long)):
        examples, _, saved = taxi.preprocess_trips(window(bounds), fresh_dir(spark, f"tip-model-{name}"))
        taxi.train_tip_model(examples, saved)
        scores = tip_probabilities(held_out.dropDuplicates(["unique_key"]), saved).select("unique_key", "probability")
        quality = ev.sliced_metrics(labelled.join(scores, "unique_key"), taxi.TAXI_SLICES, "label", "probability")
        results.append(written(quality.select(*ev.slice_keys(), "n", "mean_label", "auc"), f"quality-{name}"))
    both = ev.compare_runs(*results, ev.slice_keys(), ["n", "mean_label", "auc"])
    return both.select(*ev.slice_keys(), F.col("n_a").alias("n"), F.col("mean_label_a").alias("mean_label"),
                       F.col("auc_a").alias("auc_recent"), F.col("auc_b").alias("auc_long"))


def trip_operating_points(spark: SparkSession, root: str, levels: tuple[float, ...] = (0.5, 0.7, 0.9)) -> DataFrame:
    """Thresholds of each tip model with the best recall at a precision, and the best precision at a recall."""
    return ev.operating_points(taxi.scored_trips(spark, root), "label", "score", levels, by=["model_version"])


# Reference SQL (DuckDB) over the tables registered as views under their names.
TRIP_OPERATING_POINTS_SQL = taxi.SCORED_TRIPS_SQL + """,
h AS (SELECT DISTINCT model_version, score AS threshold FROM s),
c AS (SELECT h.model_version, threshold, sum(label) FILTER (WHERE score >= threshold) AS tp,
             count(*) FILTER (WHERE score >= threshold) AS predicted, sum(label) AS positive
      FROM h JOIN s USING (model_version) GROUP BY ALL),
p AS (SELECT model_version, threshold, tp / predicted AS precision, tp / nullif(positive, 0) AS recall FROM c),
w AS (SELECT DISTINCT model_version, given, level FROM s, (VALUES ('precision'), ('recall')) g(given),
             (VALUES (0.5::DOUBLE), (0.7::DOUBLE), (0.9::DOUBLE)) l(level)),
b AS (SELECT w.*, threshold, precision, recall FROM w JOIN p ON p.model_version = w.model_version AND recall IS NOT NULL
        AND CASE WHEN given = 'precision' THEN precision ELSE recall END >= level
      QUALIFY row_number() OVER (PARTITION BY w.model_version, given, level ORDER BY
        CASE WHEN given = 'precision' THEN recall ELSE precision END DESC,
        CASE WHEN given = 'precision' THEN precision ELSE recall END DESC) = 1)
SELECT model_version, given, level, threshold, precision, recall FROM w LEFT JOIN b USING (model_version, given, level)
"""
