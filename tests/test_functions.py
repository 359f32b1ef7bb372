import math

from pyspark.sql import functions as F

from featurework.functions.hashing import cross_text, h
from featurework.functions.scalars import epoch_seconds, haversine_m, loc_cross


def test_hash_matches_portable_value(spark):
    row = spark.createDataFrame([("abc",)], "s string").select(h("s").alias("v")).first()
    assert row["v"] == 648541476951500027


def test_cross_text_is_length_prefixed(spark):
    row = spark.createDataFrame([(" X", " Y")], "a string, b string") \
        .select(cross_text("a", "b").alias("t")).first()
    assert row["t"] == "2: X2: Y"


SAMPLES = [
    (51.51615461, -0.082422399, 51.50379168, -0.11282408, 2513.254048,
     "POINT(-0.08 51.52)POINT(-0.11 51.5)"),
    (51.52683806, -0.130504336, 51.52059681, -0.116688468, 1181.215448,
     "POINT(-0.13 51.53)POINT(-0.12 51.52)"),
    (51.52388, -0.065076, 51.52059681, -0.116688468, 3589.514621,
     "POINT(-0.07 51.52)POINT(-0.12 51.52)"),
]


def test_distance_and_location_cross(spark):
    df = spark.createDataFrame([s[:4] for s in SAMPLES], "a double, b double, c double, d double")
    rows = df.select(haversine_m("a", "b", "c", "d").alias("m"), loc_cross("a", "b", "c", "d").alias("x")).collect()
    for r, s in zip(rows, SAMPLES):
        assert math.isclose(r["m"], s[4], abs_tol=1e-3)
        assert r["x"] == s[5]


def test_epoch_seconds_and_weekday_are_utc(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2015-10-23 18:18:00' AS t")
    r = df.select(epoch_seconds("t").alias("s"), F.dayofweek("t").alias("d")).first()
    assert r["s"] == 1445624280 and r["d"] == 6
