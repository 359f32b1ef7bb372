from pyspark.sql import functions as F
from featurework.plans.rentals import js_between


def test_js_identical_is_zero_and_disjoint_is_one(spark):
    a = spark.createDataFrame([(float(x),) for x in range(100)], "duration double")
    b = spark.createDataFrame([(float(x) + 1000,) for x in range(100)], "duration double")
    assert abs(js_between(a, a)) < 1e-12
    assert abs(js_between(a, b) - 1.0) < 1e-12
