"""Trained models, saved statistics and streams on small tables made up for these tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer

from featurework.operators import evaluate as ev
from featurework.operators import explain
from featurework.plans import census, gates, taxi, tips
from made_up_tables import  TIME, TRIP, h, rental, rows, trip

ARRIVAL = ("event_id string, bucket string, name string, generation bigint, metageneration bigint, time_created timestamp_ntz, "
           "updated timestamp_ntz, content string")


# Models


def test_a_saved_linear_classifier_scores_census_lines(spark, save):
    line = "39, Private, 7, Masters, 13, Single, Sales, Wife, Other, Male, 2174, 0, 40, Utopia, >50K"
    root = save("census_lines", "file string, line_no bigint, line string", [{"file": "income.data", "line_no": 1, "line": line}])
    got = census.census_batch_score(spark, root).first()
    logit = -8.5 + 0.33 * 13 + 0.03 * 40 + 0.0004 * 2174
    p = 1 / (1 + math.exp(-logit))
    assert (got.class_id, got.logit, got.probabilities) == (0, pytest.approx(logit), pytest.approx([1 - p, p]))


@pytest.fixture(scope="module")
def durations(spark):
    pick = random.Random(2)
    data = [(i, float(i % 40), i % 3, 10.0 * (i % 40) + 50 * (i % 3) + pick.gauss(0, 5)) for i in range(600)]
    return spark.createDataFrame(data, "key int, x double, c int, y double").cache()


def test_sampled_effects_add_up_and_equal_exact_ones_where_features_are_apart(spark):
    model = Pipeline(stages=[SQLTransformer(statement="SELECT *, 3 * a + b * b + IF(c = 'x', 5, 0) AS prediction FROM __THIS__")]).fit(spark.range(1))
    table = spark.createDataFrame([(1, 2.0, 3.0, "x"), (2, 0.0, -1.0, None)], "key int, a double, b double, c string")
    got = {(r.key, r.feature): r.attribution for r in explain.sampled_shapley(model, table, "key", ["a", "b", "c"], {"a": 1.0, "b": 1.0, "c": "y"}).collect()}
    assert got == pytest.approx({(1, "a"): 3, (1, "b"): 8, (1, "c"): 5, (2, "a"): -3, (2, "b"): 0, (2, "c"): 0})
    ranked = explain.importance(spark.createDataFrame([(*k, v) for k, v in got.items()], "key int, feature string, attribution double"), 2)
    assert rows(ranked) == [(1, "b", 4.0), (2, "a", 3.0)]


# Tip models


def taxi_trips():
    pick = random.Random(6)
    data = []
    for i in range(900):
        tips_well = pick.random() < (0.9 if i % 2 else 0.1)
        data.append(trip(f"k{i}", trip_start_timestamp=TIME + dt.timedelta(hours=i), fare=10.0, tips=5.0 * tips_well, trip_miles=1.0 + i % 7,
                         trip_seconds=60, payment_type="Card" if i % 2 else "Cash", company="c", pickup_longitude=-87.0, pickup_community_area=1,
                         dropoff_latitude=41.0, dropoff_longitude=-87.0))
    return data


def test_transform_statistics_come_from_train_rows(spark, save):
    data = taxi_trips()
    root = save("trips", TRIP, data)
    miles = [r["trip_miles"] for r in data if h(r["unique_key"]) % 3]
    got = {r.unique_key: r for r in taxi.taxi_tip_preprocess(spark, root).collect()}
    for r in data:
        x = got[r["unique_key"]]
        assert x.trip_miles_xf == pytest.approx((r["trip_miles"] - np.mean(miles)) / np.std(miles)) and x.fare_xf == 0
        assert x.tips_xf == (r["tips"] > 2) and x.split == ("train" if h(r["unique_key"]) % 3 else "eval")
    assert {x.payment_type_xf for x in got.values()} == {0, 1} and {x.pickup_latitude_xf for x in got.values()} == {1}
    own = taxi.trip_custom_preprocess(spark, root)
    assert dict(own.dtypes)["is_cash"] == "int" and {r.is_cash for r in own.collect()} == {0, 1}


def test_requests_are_scored_without_their_tips_or_set_aside(spark, save):
    data = taxi_trips()
    cut = TIME + dt.timedelta(hours=700)
    odd = [trip("no area", trip_start_timestamp=cut, fare=1.0), {**data[-1], "unique_key": "blank", "payment_type": ""}, {**data[-1], "unique_key": "nan", "fare": math.nan, "tips": None}]
    root = save("trips", TRIP, [*data, *odd, data[-1]])
    got = {r.unique_key: r for r in tips.taxi_tip_score_requests(spark, root, str(cut)).collect()}
    assert len(got) == 200 + 3 and (got["no area"].missing, got["blank"].missing) == ("pickup_community_area", "payment_type")
    assert got["blank"].probability is None and got["nan"].missing is None and 0 <= got["nan"].probability <= 1
    assert all(r.class_id == (int(k[1:]) % 2) == (r.probability > 0.5) for k, r in got.items() if k[1:].isdigit())
    window = ("2024-03-20", "2024-04-10")
    quality = tips.taxi_training_window_compare(spark, root, window, ("2024-03-01", "2024-04-10")).where("slice = 'overall'").first()
    held_out = [r for r in data if dt.datetime(2024, 3, 20) < r["trip_start_timestamp"] and h(r["unique_key"]) % 3 == 0]
    assert quality.n >= len(held_out) and min(quality.auc_recent, quality.auc_long) > 0.7


def test_operating_points_with_ties_and_without_positives(spark):
    data = [("m", 1, 0.9), ("m", 0, 0.7), ("m", 1, 0.6), ("m", 1, 0.6), ("m", 0, 0.2), ("w", 0, 0.9), ("w", 0, 0.1)]
    got = ev.operating_points(spark.createDataFrame(data, "model string, label int, score double"), "label", "score", [0.7, 1.0], ["model"])
    assert rows(got.where("model = 'm'")) == [("m", "precision", 0.7, 0.6, 0.75, 1.0), ("m", "precision", 1.0, 0.9, 1.0, pytest.approx(1 / 3)),
                                              ("m", "recall", 0.7, 0.6, 0.75, 1.0), ("m", "recall", 1.0, 0.6, 0.75, 1.0)]
    assert {tuple(r)[3:] for r in got.where("model = 'w'").collect()} == {(None, None, None)}


def test_a_model_is_deployed_when_no_limit_fails(spark):
    data = [("regression", "a", "mean_absolute_error", 460.0), ("regression", "a", "r_squared", 0.1), ("regression", "b", "mean_absolute_error", math.nan),
            ("regression", "c", "r_squared", 0.5), ("classification", "a", "au_prc", 0.89), ("classification", "a", "log_loss", 9.0)]
    got = gates.decide(spark.createDataFrame(data, "kind string, model string, metric string, value double"), gates.LIMITS)
    assert {(r.kind, r.model, r.metric): (r.passed, r.deploy) for r in got.collect()} == {
        ("regression", "a", "mean_absolute_error"): (True, True), ("regression", "a", "r_squared"): (None, True),
        ("regression", "b", "mean_absolute_error"): (False, False), ("regression", "c", "r_squared"): (None, True),
        ("classification", "a", "au_prc"): (False, False), ("classification", "a", "log_loss"): (None, False)}


# Drift


def plain_divergence(old, new):
    lo, hi = min(old), max(old)

    def shares(values):
        count = np.zeros(12)
        for v in values:
            count[0 if v < lo else 11 if v > hi else min(10 * (v - lo) // (hi - lo), 9) + 1] += 1
        return count / len(values)

    p, q = shares(old), shares(new)
    return sum(a * math.log2(2 * a / (a + b)) / 2 for a, b in [*zip(p, q), *zip(q, p)] if a)


def monthly_durations():
    pick = random.Random(3)
    return {f"2024-{m:02d}": [int(pick.gauss(1000 if m < 4 else 1400, 300)) for _ in range(400)] for m in range(1, 7)}


def month_rentals(months):
    return [rental(i, duration=d, start_date=dt.datetime(int(m[:4]), int(m[5:]), 3)) for m, values in months.items() for i, d in enumerate(values)]


# Streams


def notice(event, minute, generation=1, content="data/month=2024-05/\nstats/month=2024-01/s.pb", meta=1):
    return {"event_id": event, "bucket": "b", "name": "n", "generation": generation, "metageneration": meta,
            "time_created": TIME + dt.timedelta(minutes=minute), "updated": TIME + dt.timedelta(minutes=minute), "content": content}


def deliver(spark, root, name, schema, data):
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
