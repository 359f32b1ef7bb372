import datetime as dt

from pyspark.sql import functions as F

from featurework.operators import features as fx
from featurework.operators import prepare as pp


def test_tip_label_guards_nan_and_null(spark):
    rows = [(10.0, 2.0), (10.0, 2.01), (float("nan"), 1.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "fare double, tips double")
    got = [r[0] for r in df.select(pp.ratio_label("tips", "fare", 0.2)).collect()]
    assert got == [0, 1, 0, 1]


def test_time_window_bounds_are_open_and_need_both(spark):
    ts = [dt.datetime(2024, 1, 1, 0, 0, s) for s in (0, 1, 2, 3)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    kept = pp.between_times(df, "t", "2024-01-01 00:00:00", "2024-01-01 00:00:03").count()
    assert kept == 2
    assert pp.between_times(df, "t", "2024-01-01 00:00:00", None).count() == 4


def test_fixed_buckets_and_ids(spark):
    df = spark.createDataFrame([(17,), (18,), (65,)], "age int")
    got = [r[0] for r in df.select(fx.bucketize("age", [18, 25, 30, 35, 40, 45, 50, 55, 60, 65])).collect()]
    assert got == [0, 1, 10]
    one = spark.createDataFrame([(12,)], "m int").select(fx.identity("m", 12)).first()[0]
    assert one == 0
    vec = spark.createDataFrame([(-1,), (1,)], "i int").select(fx.one_hot("i", 3)).collect()
    assert vec[0][0] == [0.0, 0.0, 0.0] and vec[1][0] == [0.0, 1.0, 0.0]
    idx = spark.createDataFrame([(" Male",), ("Male",)], "g string") \
        .select(fx.index_of("g", [" Female", " Male"])).collect()
    assert [r[0] for r in idx] == [1, -1]


def test_vocabulary_ranks_and_hashes_unseen(spark):
    train = spark.createDataFrame([("b",), ("a",), ("b",), ("c",)], "v string")
    model = fx.fit_vocabulary(train, ["v"], top_k=2, oov=10)
    test = spark.createDataFrame([("b",), ("a",), ("zz",)], "v string")
    got = {r["v"]: r["v_id"] for r in model.apply(test, {"v": "v_id"}).collect()}
    assert got["b"] == 0 and got["a"] == 1 and 2 <= got["zz"] < 12


def test_zscore_zero_deviation_only_centres(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    model = fx.fit_zscore(df, ["x"])
    assert [r[0] for r in df.select(model.column("x")).collect()] == [0.0, 0.0]
