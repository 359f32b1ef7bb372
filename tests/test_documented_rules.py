"""Results that the documented rules fix, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from featurework.operators import annotations, evaluate, features, ordering, runs
from featurework.plans import rentals


def test_fraction_cut_counts_exactly(spark):
    rows = spark.range(1, 101).withColumnRenamed("id", "v")
    for fraction, cut in ((0.55, 55), (0.5, 50), (0.07, 7), (0.555, 56), (1.0, 100)):
        assert [x.cut for x in ordering.fraction_cut(rows, [], "v", fraction).collect()] == [cut]


def test_only_scores_below_a_ten_thousandth_have_exponents(spark):
    rows = spark.createDataFrame([(0.00012,), (0.5,), (1.0,), (1.5e-7,), (None,)], "x double")
    assert [r.t for r in rows.select(annotations.number_text(F.col("x")).alias("t")).collect()] == [
        "0.00012", "0.5", "1.0", "1.5e-07", None]


def test_precision_recall_area_without_negatives(spark):
    rows = spark.createDataFrame([(1, 0.2), (1, 0.9)], "label int, score double")
    got = evaluate.binary_metrics(rows, "label", "score").first()
    assert got["auc"] is None and got["pr_auc"] == 1.0


def test_saved_transform_without_its_vocabulary_is_an_error(spark, tmp_path):
    features.FittedTransform(extra={"a": 1}).save(spark, str(tmp_path))
    assert features.FittedTransform.load(spark, str(tmp_path)).extra == {"a": 1}
    text = spark.read.text(f"{tmp_path}/transform").first()[0].replace('"vocabulary": false', '"vocabulary": true')
    spark.createDataFrame([(text,)], "meta string").coalesce(1).write.text(f"{tmp_path}/other/transform")
    try:
        features.FittedTransform.load(spark, f"{tmp_path}/other")
    except Exception as error:
        assert "vocabulary" in str(error)
    else:
        raise AssertionError("a missing vocabulary went unnoticed")


def test_parameter_sets_become_rows(spark):
    rows = spark.createDataFrame([("a", '{"hidden_size": 8, "rate": 0.5}'), ("b", None), ("c", '{"hidden'), ("d", "{}")],
                                 "run_id string, params string")
    assert sorted(map(tuple, runs.param_rows(rows, "run_id", "params").collect())) == [("a", "hidden_size", 8.0), ("a", "rate", 0.5)]


def test_feature_lists_take_example_columns():
    numeric, categorical = rentals.chosen_inputs(exclude=["day_of_week", "temp"])
    assert "temp" not in numeric and categorical == ["start_station_num", "end_station_num"]
    assert rentals.chosen_inputs(include=["euclidean", "end_station_id"]) == (["euclidean"], ["end_station_num"])
    with pytest.raises(ValueError, match="wekday"):
        rentals.chosen_inputs(exclude=["wekday"])


def test_embedding_of_unknown_ids_is_zero(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 4.0])], "id int, vector array<double>")
    rows = spark.createDataFrame([(1,), (7,), (None,)], "k int")
    got = features.embed(rows, "k", table, "v", 2).collect()
    assert {x.k: x.v for x in got} == {1: [3.0, 4.0], 7: [0.0, 0.0], None: [0.0, 0.0]}
