from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurework.session import fresh_dir
from featurework.sources.csv import decode_lines, parse_sparse, read_csv, write_csv


def test_decode_lines_quarantines_with_first_reason(spark):
    # Made-up census-like lines for the test.
    lines = ["39, State-gov, 77516", "x, A, 1", "1, B", "2, C, 99999999999", " 3 , D, "]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "n int, line string")
    good, bad = decode_lines(df, "line", [("age", "int"), ("w", "string"), ("f", "int")], keep=["n"])
    g = {r["n"]: r for r in good.collect()}
    b = {r["n"]: r["reason"] for r in bad.collect()}
    assert g[0]["w"] == " State-gov" and g[4]["age"] == 3 and g[4]["f"] == 0
    assert b == {1: "bad_number", 2: "field_count", 3: "bad_number"}


def test_csv_round_trip_keeps_leading_spaces(spark):
    df = spark.createDataFrame([(" Private", 1), (" ?", 2), ("", 3)], "s string, n int")
    path = fresh_dir(spark, "csv-test")
    write_csv(df, path, ["s", "n"], header=False)
    back = read_csv(spark, path, T.StructType([T.StructField("s", T.StringType()),
                                               T.StructField("n", T.IntegerType())]),
                    header=False, defaults={"s": ""})
    assert sorted(r["s"] for r in back.collect()) == ["", " ?", " Private"]


def test_sparse_pairs(spark):
    df = spark.createDataFrame([("0;3", "1;2"), ("4", "1"), ("1;2", "1"), ("", "")], "i string, v string")
    got = [r[0] for r in df.select(parse_sparse("i", "v", 4)).collect()]
    assert got[0]["vector"]["indices"] == [0, 3]
    assert got[1]["reason"] == "index" and got[2]["reason"] == "length"
    assert got[3]["vector"]["indices"] == [] and got[3]["reason"] is None
