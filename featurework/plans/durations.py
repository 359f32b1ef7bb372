"""Jobs around the wide-and-deep model of rental durations: training, scoring, continuing, explaining."""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurework.functions.hashing import hash_bucket
from featurework.operators import wide_deep as wd
from featurework.operators.explain import baseline_example
from featurework.plans.rentals import EXAMPLE_COLUMNS, examples
from featurework.session import fresh_dir, written

#: Text features and the buckets their values are hashed into; stations have several times as many as there are.
BUCKETS = {"day_of_week": 64, "start_station_id": 1 << 13, "end_station_id": 1 << 13, "loc_cross": 1 << 16}
NUMBERS = ["euclidean", "prcp", "max", "min", "temp", "dewp"]
#: Rides from here on are new to a model that continues its training.
NEW_FROM = "2024-10-01 00:00:00"


def _id(column: str) -> str:
    return f"{column}__id"


def with_ids(rows: DataFrame) -> DataFrame:
    """Adds the bucket of each text feature; values never seen in training have one too."""
    return rows.withColumns({_id(c): hash_bucket(c, n) for c, n in BUCKETS.items()})


def layout(num_hidden_layers: int = 2, learning_rate: float = 0.02, hidden_size: int = 32) -> wd.Layout:
    ids = [_id(c) for c in BUCKETS]
    return wd.Layout(ids={_id(c): n for c, n in BUCKETS.items()}, wide=ids, deep=ids, numbers=NUMBERS, loss="squared",
                     hidden=[hidden_size] * num_hidden_layers, rate=learning_rate, penalty=0.01)


def duration_model(rows: DataFrame, epochs: int = 3, settings: wd.Layout | None = None,
                   after_epoch: Callable[[int, wd.WideDeepModel], None] | None = None) -> wd.WideDeepModel:
    """The model trained on examples that have their ids."""
    return wd.train(rows, "rental_id", "duration", wd.untrained(rows, settings or layout(), "duration"), epochs, after_epoch)


def _example_rows(spark: SparkSession, root: str) -> DataFrame:
    return written(with_ids(examples(spark, root)), "rental-examples")


def _saved(spark: SparkSession, model: wd.WideDeepModel, folder: str) -> wd.WideDeepModel:
    """The model as read back from a new version in the folder."""
    path = f"{folder}/{time.time_ns()}"
    model.save(spark, path)
    return wd.load(spark, path)


def rental_train_regressor(spark: SparkSession, root: str, epochs: int = 3, num_hidden_layers: int = 3,
                           learning_rate: float = 0.01, hidden_size: int = 64) -> DataFrame:
    """Train the duration model; mean squared error (loss), its root and mean absolute error per epoch.

    Metrics with the prefix ``val_`` are over the eval rows, the others over the train rows.
    """
    rows = _example_rows(spark, root)
    folder, history = fresh_dir(spark, "rental-regressor"), []

    def measure(epoch: int, model: wd.WideDeepModel) -> None:
        error = model.prediction() - F.col("duration")
        found = {r["split"]: r for r in rows.select("split", error.alias("e")).groupBy("split").agg(
            F.avg(F.col("e") ** 2).alias("loss"), F.avg(F.abs("e")).alias("mae")).collect()}
        for prefix, split in (("", "train"), ("val_", "eval")):
            loss, mae = (found[split]["loss"], found[split]["mae"]) if split in found else (None, None)
            history.extend([(epoch, f"{prefix}loss", loss), (epoch, f"{prefix}mae", mae),
                            (epoch, f"{prefix}root_mean_squared_error", None if loss is None else loss ** 0.5)])

    model = duration_model(rows.where("split = 'train'"), epochs, layout(num_hidden_layers, learning_rate, hidden_size), measure)
    model.save(spark, f"{folder}/{int(time.time())}")
    by_metric: dict[str, list] = {}
    for _, metric, value in history:
        by_metric.setdefault(metric, []).append(value)
    spark.createDataFrame([(json.dumps(by_metric),)], "history string").coalesce(1).write.text(f"{folder}/history")
    return spark.createDataFrame(history, "epoch int, metric string, value double")


def rental_evaluated_examples(spark: SparkSession, root: str) -> DataFrame:
    """Eval rides with the prediction of a model trained on the others, written as a table for error queries."""
    rows = _example_rows(spark, root)
    folder = fresh_dir(spark, "rental-duration-model")
    model = _saved(spark, duration_model(rows.where("split = 'train'")), folder)
    value = F.struct(F.struct(model.prediction().alias("value")).alias("tables"))
    return written(rows.where("split = 'eval'").select("rental_id", *EXAMPLE_COLUMNS, F.array(value).alias("predicted_duration")),
                   "rental-evaluated-examples")


def rental_continue_training(spark: SparkSession, root: str, new_from: str = NEW_FROM, epochs: int = 3) -> DataFrame:
    """Train on old rides, then load the saved model and train it further on new rides alone.

    One row per stage and epoch with the mean squared error over all new rides, of the train split
    (``loss``) and of the eval split (``val_loss``); null where there are none.
    """
    rows = _example_rows(spark, root)
    is_new = F.col("ts") >= F.unix_timestamp(F.lit(new_from).cast("timestamp"))
    new, folder, history = rows.where(is_new), fresh_dir(spark, "rental-duration-model"), []

    def measure(stage: str) -> Callable[[int, wd.WideDeepModel], None]:
        def add(epoch: int, model: wd.WideDeepModel) -> None:
            found = dict(new.select("split", ((model.prediction() - F.col("duration")) ** 2).alias("e"))
                         .groupBy("split").agg(F.avg("e")).collect())
            history.append((stage, epoch, found.get("train"), found.get("eval")))
        return add

    train = F.col("split") == "train"
    model = _saved(spark, duration_model(rows.where(train & ~is_new), epochs, after_epoch=measure("initial")), folder)
    measure("continued")(0, model)
    model = wd.train(new.where(train), "rental_id", "duration", model, epochs, measure("continued"))
    _saved(spark, model, folder)
    return spark.createDataFrame(history, "stage string, epoch int, loss double, val_loss double")


def rental_explained_predictions(spark: SparkSession, root: str) -> DataFrame:
    """How much each feature moves each eval ride's predicted duration away from the baseline example's.

    The baseline has the mean of each number and the most frequent value of each text feature of the
    train rides; a missing feature takes the baseline's value.
    """
    rows = _example_rows(spark, root)
    train = rows.where("split = 'train'")
    model = _saved(spark, duration_model(train), fresh_dir(spark, "rental-duration-model"))
    common = baseline_example(train, [], list(BUCKETS))
    filled = with_ids(rows.where("split = 'eval'").select(
        "rental_id", *NUMBERS, *(F.coalesce(c, F.lit(common[c])).alias(c) for c in BUCKETS)))
    ids = with_ids(spark.createDataFrame([tuple(common.values())], ", ".join(f"{c} string" for c in common))).first()
    start = {_id(c): -1 if ids[_id(c)] is None else ids[_id(c)] for c in BUCKETS}
    features = F.array(*map(F.lit, [*BUCKETS, *NUMBERS]))
    explained = filled.select("rental_id", model.explanation(start).alias("x"))
    return explained.select("rental_id", "x.prediction", "x.baseline", F.inline(F.arrays_zip(features.alias("feature"), F.col("x.effects")))
                            .alias("feature", "attribution")).select("rental_id", "feature", "attribution", "prediction", "baseline")
