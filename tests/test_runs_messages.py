from pyspark.sql import functions as F

from featurework.operators import annotations as an
from featurework.operators import runs as rn


def test_best_epoch_ignores_nan_and_stops_after_patience(spark):
    arr = [5.0, float("nan"), 4.0, 4.5, 4.2, 4.1, 4.3, 4.4, 3.0]
    df = spark.createDataFrame([(arr,)], "a array<double>")
    r = df.select(rn.best_epoch(F.col("a"), 5).alias("b")).first()["b"]
    assert r["best_epoch"] == 9 and r["best_value"] == 3.0 and r["stop_epoch"] == 8


def test_first_attachment_decides(spark):
    media = [{"content_type": "image/gif", "url": "u1"}, {"content_type": "image/jpeg", "url": "u2"}]
    df = spark.createDataFrame([(2, media), (0, None)],
                               "num_media int, media array<struct<content_type:string,url:string>>")
    assert [r[0] for r in df.select(an.attachment_status()).collect()] == ["unsupported", "no_media"]
