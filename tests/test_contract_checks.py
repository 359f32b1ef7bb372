"""Contract checks, required fields and operating points on made-up rows."""

import pytest

from featurework.operators import evaluate as ev
from featurework.sources.csv import decode_lines


def test_blank_required_fields_are_quarantined(spark):
    lines = spark.createDataFrame([("x,1",), (" ,1",), ("x, ",), ("x,y",), ("x",), (",",)], "line string")
    good, bad = decode_lines(lines, "line", [("name", "string"), ("n", "int")], required=["name"])
    assert {tuple(r) for r in good.collect()} == {("x", 1), ("x", 0)}
    assert {tuple(r) for r in bad.collect()} == {
        (" ,1", "missing_value"), ("x,y", "bad_number"), ("x", "field_count"), (",", "missing_value")}


def test_recall_at_a_precision(spark):
    rows = [("m", 1, 0.9), ("m", 0, 0.7), ("m", 1, 0.6), ("m", 0, 0.2), ("w", 0, 0.9), ("w", 0, 0.1)]
    scored = spark.createDataFrame(rows, "model string, label int, score double")
    got = {(r["model"], r["given"], r["level"]): r for r in ev.operating_points(scored, "label", "score", [0.6, 0.9], ["model"]).collect()}
    assert got["m", "precision", 0.6]["recall"] == 1.0 and got["w", "precision", 0.6]["recall"] is None
    assert got["m", "recall", 0.9]["precision"] == pytest.approx(2 / 3)
