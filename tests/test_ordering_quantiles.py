import random

import numpy as np
from pyspark.sql import functions as F

from featurework.functions.hashing import h_seeded
from featurework.operators.ordering import cumulative_sums, exact_quantiles, ordered_index


def test_ordered_index_is_a_gapless_global_order(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k")).repartition(7)
    df = df.withColumn("hv", h_seeded(3, "k"))
    got = ordered_index(df, "hv", ["k"], out="pos", bits=4).collect()
    expected = sorted(((r["hv"], r["k"]) for r in got))
    by_pos = sorted(got, key=lambda r: r["pos"])
    assert [r["pos"] for r in by_pos] == list(range(5000))
    assert [(r["hv"], r["k"]) for r in by_pos] == expected


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(1)
    vals = [float(rng.randint(0, 50)) for _ in range(997)] + [None] * 5
    df = spark.createDataFrame([("f", v) for v in vals], "feature string, value double")
    got = {r["k"]: r["value"] for r in exact_quantiles(df, ["feature"], "value", 10).collect()}
    xs = np.sort(np.array([v for v in vals if v is not None]))
    n = len(xs)
    for k in range(1, 10):
        expect = next(x for x in xs if (xs <= x).sum() * 10 >= k * n)
        assert got[k] == expect


def test_ordered_index_with_one_hot_group(spark):
    # Most rows share one group: numbering must still be gapless inside every group.
    rows = [("hot" if i % 10 else f"g{i % 3}", str(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k string").withColumn("hv", h_seeded(0, "k"))
    got = ordered_index(df, "hv", ["k"], partition_by=["g"], out="pos", bits=3).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["pos"], r["hv"], r["k"]))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _, _ in items] == list(range(len(items)))
        assert [(hv, k) for _, hv, k in items] == sorted((hv, k) for _, hv, k in items)


def test_cumulative_sums_keep_null_groups(spark):
    rows = [(None, 1.0, 1), (None, 2.0, 2), ("a", 1.0, 5)]
    df = spark.createDataFrame(rows, "g string, v double, c long")
    got = {(r["g"], r["v"]): r["__cum_c"] for r in cumulative_sums(df, ["g"], "v", ["c"]).collect()}
    assert got == {(None, 1.0): 1, (None, 2.0): 3, ("a", 1.0): 5}


def test_cumulative_sums_with_one_dominant_group(spark):
    rows = [("hot" if i % 20 else None, float(i * 7919 % 5003), i % 5) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, v double, c long")
    got = {(r["g"], r["v"]): (r["__cum_c"], r["__total_c"]) for r in cumulative_sums(df, ["g"], "v", ["c"]).collect()}
    sums, expected = {}, {}
    for g, v, c in sorted(rows, key=lambda r: r[1]):
        sums[g] = sums.get(g, 0) + c
        expected[g, v] = sums[g]
    assert got == {(g, v): (cum, sums[g]) for (g, v), cum in expected.items()}


def test_row_numbers_shuffle_whole_rows_once(spark):
    df = spark.range(1000).select("id", F.lit("payload").alias("payload"), h_seeded(3, "id").alias("hv"))
    indexed = ordered_index(df, "hv", ["id"])
    plan = indexed._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(__key" in line]
    assert len(exchanges) <= 3  # the rows; the sizes of the ranges, and their offsets unless broadcast
