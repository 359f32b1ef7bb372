"""Wide-and-deep models on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurework.operators import wide_deep as wd


def layout(**changes):
    settings = {"ids": {"a": 2, "b": 2, "c": 100_000}, "wide": ["a", "b", "c"], "deep": ["a", "b"], "numbers": ["n"], "rate": 0.3}
    return wd.Layout(**{**settings, **changes})


@pytest.fixture(scope="module")
def rows(spark):
    # The label is 1 where exactly one id is 1: no sum of weights per id can tell.
    data = [(i, float(i % 5) if i % 9 else None, i % 2, i // 2 % 2, i % 7 * 10_000, int(i % 2 != i // 2 % 2)) for i in range(2800)]
    return spark.createDataFrame(data, "key long, n double, a int, b int, c int, label int").repartition(4).cache()


@pytest.mark.parametrize("most_per_task", [100_000, 700])
def test_interactions_are_learnt_saved_and_continued(spark, rows, tmp_path, monkeypatch, most_per_task):
    monkeypatch.setattr(wd, "ROWS_PER_TASK", most_per_task)
    losses = []

    def measure(epoch, model):
        p = F.col("p.wide") + F.col("p.deep")
        losses.append(rows.select("label", model.parts().alias("p")).agg(F.avg(F.log1p(F.exp(p)) - p * F.col("label"))).first()[0])

    model = wd.train(rows, "key", "label", wd.untrained(rows, layout(), "label"), 4, measure)
    assert losses[-1] < losses[0] and losses[-1] < 0.2
    model.save(spark, f"{tmp_path}/model")
    again = wd.load(spark, f"{tmp_path}/model")
    scored = rows.select("key", "a", "b", "c", "n", "label", model.parts().alias("p"), again.parts().alias("q")).collect()
    assert all(x.p == x.q and (x.p.wide + x.p.deep > 0) == (x.label == 1) for x in scored)
    assert len({(x.a, x.b, x.c, x.p.wide) for x in scored}) == len({(x.a, x.b, x.c) for x in scored})
    assert len({(x.a, x.b, x.n, x.p.deep) for x in scored}) == len({(x.a, x.b, x.n) for x in scored})
    measure(5, wd.train(rows, "key", "label", again, 1))
    assert losses[-1] < losses[-2]


def test_gradients_equal_small_differences_of_the_loss():
    net = wd.Network(layout(loss="squared", ids={"a": 3, "b": 2, "c": 2}, rate=1.0))
    draw = np.random.default_rng(4)
    ids, numbers, label = draw.integers(-1, 4, (6, 3)), draw.normal(size=(6, 1)), draw.normal(size=6) * 0.1
    places = net.places(ids)

    def loss(weights):
        wide, deep, _ = wd.Network(net.layout, weights).forward(*places, numbers)
        return ((wide + deep - label) ** 2).mean() / 2

    slope = np.zeros(len(net.weights))
    for k in range(len(slope)):
        up, down = net.weights.copy(), net.weights.copy()
        up[k] += 1e-6
        down[k] -= 1e-6
        slope[k] = (loss(up) - loss(down)) / 2e-6
    after = wd.Network(net.layout, net.weights.copy())
    after.step(*places, numbers, label)
    shortened = slope * min(1, 1 / np.linalg.norm(slope))
    np.testing.assert_allclose(after.squares - net.squares, shortened ** 2, atol=1e-6)
    np.testing.assert_allclose(net.weights - after.weights, shortened / np.sqrt(after.squares), atol=1e-5)


def test_effects_add_up_and_equal_features_have_none(spark, rows):
    model = wd.train(rows, "key", "n", wd.untrained(rows, layout(loss="squared", numbers=["label"]), "n"), 1)
    mean = rows.agg(F.avg("label")).first()[0]
    some = rows.limit(50).withColumn("label", F.when(F.col("key") % 2 == 0, F.lit(None)).otherwise(F.col("label") * 1.0))
    for x in some.select("a", "b", "c", "label", model.explanation({"a": 1, "b": 0, "c": 20_000}).alias("x"),
                         model.prediction().alias("p")).collect():
        assert abs(sum(x.x.effects) - (x.x.prediction - x.x.baseline)) < 1e-9 and abs(x.x.prediction - x.p) < 1e-9
        same = [x.a == 1, x.b == 0, x.c == 20_000, x.label is None or x.label == mean]
        assert all(e == 0 for e, s in zip(x.x.effects, same) if s)


def test_no_rows_leave_the_model_as_it_was(spark, rows):
    none = rows.limit(0)
    model = wd.untrained(none, layout(loss="squared"), "label")
    assert np.array_equal(wd.train(none, "key", "label", model, 1).network.weights, model.network.weights)
    assert none.select(model.prediction()).count() == 0
