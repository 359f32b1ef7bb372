import itertools
import random

from pyspark.sql import functions as F

from featurework.operators import evaluate as ev


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_auc_equals_pairwise_count_with_ties(spark):
    rng = random.Random(7)
    rows = [(round(rng.random(), 1), rng.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(rows, "score double, label int")
    got = ev.binary_metrics(df, "label", "score").first()
    assert abs(got["auc"] - brute_auc(rows)) < 1e-12


def test_single_class_auc_is_null(spark):
    df = spark.createDataFrame([(0.3, 1), (0.6, 1)], "score double, label int")
    assert ev.binary_metrics(df, "label", "score").first()["auc"] is None


def test_threshold_curve_counts(spark):
    rows = [(0.29, 1), (0.5, 0), (0.5, 1), (0.91, 1), (0.0, 0)]
    df = spark.createDataFrame(rows, "score double, label int")
    curve = {round(r["threshold"], 2): r for r in ev.threshold_curve(df, "label", "score").collect()}
    assert len(curve) == 101
    for t, r in curve.items():
        tp = sum(1 for s, y in rows if s >= t and y == 1)
        fp = sum(1 for s, y in rows if s >= t and y == 0)
        assert (r["tp"], r["fp"]) == (tp, fp), t
    assert [t for t, r in curve.items() if r["chosen"]] == [0.5]


def test_gate_equality_passes_and_missing_fails(spark):
    df = spark.createDataFrame([({"mae": 460.0, "auc": 0.8},), ({"auc": 0.9},)],
                               "m map<string,double>")
    got = [r[0] for r in df.select(ev.gate(F.col("m"), {"mae": 460.0, "auc": 0.8})).collect()]
    assert got == [[], ["mae"]]


def test_confusion_drops_predictions_outside_targets(spark):
    df = spark.createDataFrame([(0, 0), (0, 2), (1, 1)], "t int, p int")
    rows = {(r["target"], r["predicted"]): r["count"] for r in ev.confusion(df, "t", "p").collect()}
    assert rows == {(0, 0): 1, (0, 1): 0, (1, 0): 0, (1, 1): 1}


def test_sliced_metrics_keep_a_null_slice_value(spark):
    rows = [(None, 0.9, 1), (None, 0.1, 0), ("x", 0.4, 1), ("x", 0.6, 0)]
    df = spark.createDataFrame(rows, "company string, score double, label int")
    slices = [ev.Slice(), ev.Slice(("company",))]
    got = {(r["slice"], r["value_1"]): (r["n"], r["auc"]) for r in
           ev.sliced_metrics(df, slices, "label", "score").collect()}
    assert got == {("overall", None): (4, 0.75), ("company", None): (2, 1.0), ("company", "x"): (2, 0.0)}


def test_counts_of_unequal_scores_are_sliced_and_merged_in_small_tasks(spark):
    scored = spark.range(400).selectExpr("id", "'m' AS model", "id % 24 AS hour", "id % 390 / 390D AS score", "int(id % 3 = 0) AS label")

    def counts(some):
        return ev.slice_score_counts(some, [ev.Slice(), ev.Slice(("hour",))], "label", "score", ["model"])

    whole, merged = counts(scored), ev.merged_score_counts(*(counts(scored.where(f"id % 2 = {i}")) for i in (0, 1)), ["model"])
    columns = whole.columns
    assert merged.exceptAll(whole).count() == whole.exceptAll(merged.select(columns)).count() == 0 and whole.count() > 390
    # Small tables would be read by one task if partitions were joined.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert merged.select(F.spark_partition_id()).distinct().count() == tasks
    assert "REPARTITION_BY_NUM" in whole._jdf.queryExecution().executedPlan().toString()
