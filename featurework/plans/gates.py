"""Deploy decisions on exported models, from the predictions exported with them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurework.operators import evaluate as ev
from featurework.plans import rentals, taxi
from featurework.session import read_table

#: Metric names as model reports give them, and the columns that hold them.
REGRESSION = {"root_mean_squared_error": "rmse", "mean_absolute_error": "mae", "r_squared": "r2",
              "mean_absolute_percentage_error": "mape", "root_mean_squared_log_error": "rmsle"}
RANKING = {"au_prc": "pr_auc", "au_roc": "auc", "log_loss": "log_loss"}
AT_HALF = {"recall": "recall", "precision": "precision", "f1_score": "f1"}
LIMITS = {"regression": {"mean_absolute_error": 460.0}, "classification": {"au_prc": 0.9}}


def _long(models: DataFrame, metrics: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """(model, metric, value) with every metric of every model."""
    rows = F.array(*(F.struct(F.lit(name).alias("metric"), F.col(c).cast("double").alias("value")) for name, c in names.items()))
    return models.join(metrics, "model", "left").select("model", F.inline(rows))


def decide(metrics: DataFrame, limits: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Adds ``limit``, ``passed`` and ``deploy`` to rows of ``kind``, ``model``, ``metric`` and ``value``.

    Errors and losses pass up to their limit, other metrics from it on; a missing value fails.  A model
    is deployed when none of its limits fails.
    """
    limit: Column = F.lit(None).cast("double")
    for kind, by_metric in limits.items():
        for metric, value in by_metric.items():
            limit = F.when((F.col("kind") == kind) & (F.col("metric") == metric), F.lit(float(value))).otherwise(limit)
    value = F.nanvl("value", F.lit(None).cast("double"))
    small = F.col("metric").contains("error") | (F.col("metric") == "log_loss")
    good = F.coalesce(F.when(small, value <= F.col("limit")).otherwise(value >= F.col("limit")), F.lit(False))
    judged = metrics.withColumn("limit", limit).withColumn("passed", F.when(F.col("limit").isNotNull(), good))
    of_model = Window.partitionBy("kind", "model")
    return judged.withColumn("deploy", F.coalesce(F.min("passed").over(of_model), F.lit(True)))


def exported_model_gate(spark: SparkSession, root: str, limits: Mapping[str, Mapping[str, float]] = LIMITS) -> DataFrame:
    """Metrics of every exported duration and tip model, and which of the models may be deployed."""
    durations = rentals.rental_regression_metrics(spark, root)
    scored = taxi.scored_trips(spark, root).withColumnRenamed("model_version", "model")
    curve = ev.threshold_curve(scored, "label", "score", by=["model"], steps=2).where(F.col("threshold") == 0.5)
    of_durations = read_table(spark, root, "rental_predictions").select("model").distinct()
    of_tips = read_table(spark, root, "trip_scores").select(F.col("model_version").alias("model")).distinct()
    classified = _long(of_tips, ev.binary_metrics(scored, "label", "score", by=["model"]), RANKING).unionByName(
        _long(of_tips, curve, AT_HALF))
    rows = _long(of_durations, durations, REGRESSION).select(F.lit("regression").alias("kind"), "*").unionByName(
        classified.select(F.lit("classification").alias("kind"), "*"))
    return decide(rows, limits).select("kind", "model", "metric", "value", "limit", "passed", "deploy")
