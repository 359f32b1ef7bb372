"""Taxi-trip jobs: extracts, splits, cleaning, fitted features, profiles, contracts and
tip-model analysis.

Each public function takes ``(spark, root)``, where ``root`` holds the tables as
``{name}.parquet``, plus keyword parameters with the documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurework.functions.hashing import h_seeded
from featurework.functions.scalars import time_parts
from featurework.operators import evaluate as ev
from featurework.operators import features as fx
from featurework.operators import prepare as pp
from featurework.operators import profile as pr
from featurework.operators.ordering import first_rows, ordered_index
from featurework.session import fresh_dir, read_table

# Columns standardised, looked up in a vocabulary and bucketed by quantiles.
ZSCORE_COLUMNS = ["fare", "trip_miles", "trip_seconds"]
VOCAB_COLUMNS = ["payment_type", "company"]
BUCKET_COLUMNS = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
VOCAB_SIZE, OOV_SIZE, BUCKET_COUNT = 1000, 10, 10

# The declared trip contract: required columns and the closed payment-type domain.
REQUIRED_COLUMNS = ["unique_key", "trip_start_timestamp", "pickup_community_area",
                    "pickup_latitude", "pickup_longitude", "fare", "trip_miles", "payment_type",
                    "tips"]
PAYMENT_TYPES = ["Credit Card", "Cash", "Mobile", "No Charge", "Unknown", "Dispute"]

# The six standard analysis slices of the tip model.
TAXI_SLICES = [
    ev.Slice(),
    ev.Slice(("trip_start_hour",)),
    ev.Slice(("company",)),
    ev.Slice(("trip_start_day", "trip_start_month")),
    ev.Slice((), {"trip_start_hour": 12}),
    ev.Slice(("trip_start_day",), {"trip_start_hour": 12}),
]


def trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips")


def split_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips with a pickup latitude and their hash split (a third eval)."""
    return pp.hash_split(pp.require(trips(spark, root), ["pickup_latitude"]), "unique_key")


# ---------------------------------------------------------------------------------
# Extracts, filters and splits


def trip_extract(spark: SparkSession, root: str, stage: str = "train", ts1=None,
                 ts2=None) -> DataFrame:
    """The 18-column extract for one stage."""
    return pp.extract_trips(trips(spark, root), stage, ts1, ts2)


def trip_extract_eval_bounds(spark: SparkSession, root: str, ts1: str = "2024-02-01 00:00:00",
                             ts2: str = "2024-03-01 00:00:00") -> DataFrame:
    """The evaluation extract of one month: split, required latitude and both time bounds together."""
    return trip_extract(spark, root, "eval", ts1, ts2)


def trip_time_window(spark: SparkSession, root: str, ts1=None, ts2=None) -> DataFrame:
    """Trips starting strictly between ts1 and ts2 in whole seconds (both needed)."""
    return pp.between_times(trips(spark, root), "trip_start_timestamp", ts1, ts2) \
        .select("unique_key", "trip_start_timestamp")


def trip_recent_window(spark: SparkSession, root: str, days: float = 30, as_of=None) -> DataFrame:
    """The last ``days`` days of trips up to ``as_of`` (default the latest start)."""
    return pp.recent(trips(spark, root), "trip_start_timestamp", days, as_of) \
        .select("unique_key", "trip_start_timestamp")


def trip_hash_split(spark: SparkSession, root: str) -> DataFrame:
    """Bucket h(unique_key) mod 3 and split ('eval' for bucket 0)."""
    return pp.hash_split(trips(spark, root), "unique_key").select("unique_key", "bucket", "split")


def trip_conform_missing(spark: SparkSession, root: str, zero_is_missing: bool = False) -> DataFrame:
    """Empty strings (and optionally numeric zeros) become null."""
    cols = ["unique_key", "payment_type", "company", "fare", "tips", "trip_miles", "trip_seconds"]
    return pp.conform(trips(spark, root).select(*cols), ["payment_type", "company"],
                      ["fare", "tips", "trip_miles", "trip_seconds"], zero_is_missing)


def trip_fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """Null strings become '' and null numbers 0."""
    cols = ["unique_key", "payment_type", "company", "fare", "tips", "trip_miles", "trip_seconds",
            "pickup_latitude", "dropoff_latitude"]
    return pp.fill_missing(trips(spark, root).select(*cols), cols[1:])


def trip_tip_label(spark: SparkSession, root: str) -> DataFrame:
    """Big-tipper labels at 20% and 5% of the fare."""
    return trips(spark, root).select(
        "unique_key", pp.ratio_label("tips", "fare", 0.2).alias("label_20"),
        pp.ratio_label("tips", "fare", 0.05).alias("label_05"))


def trip_shuffle(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """A seeded, repeatable order: position 0..n-1 by h(seed:unique_key)."""
    df = trips(spark, root).select("unique_key", h_seeded(seed, "unique_key").alias("__h"))
    return ordered_index(df, "__h", ["unique_key"], out="position") \
        .select("position", "unique_key")


def trip_sample(spark: SparkSession, root: str, n: int = 10000, seed: int = 0) -> DataFrame:
    """The first ``n`` trips in h(seed:unique_key) order."""
    df = trips(spark, root).select("unique_key", "trip_start_timestamp", "fare", "company",
                                   h_seeded(seed, "unique_key").alias("__h"))
    return first_rows(df, [F.col("__h"), F.col("unique_key")], n, "__h", ["unique_key"]) \
        .select("unique_key", "trip_start_timestamp", "fare", "company")


def trip_identity_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Hour, weekday and month as their own ids; out of range gives 0."""
    t = F.col("trip_start_timestamp")
    return trips(spark, root).select(
        "unique_key", fx.identity(F.hour(t), 24).alias("hour_id"),
        fx.identity(F.dayofweek(t), 31).alias("day_id"),
        fx.identity(F.month(t), 13).alias("month_id"))


# ---------------------------------------------------------------------------------
# Fitted transforms


def _filled_split(spark: SparkSession, root: str) -> DataFrame:
    return pp.fill_missing(split_trips(spark, root), ZSCORE_COLUMNS + VOCAB_COLUMNS + BUCKET_COLUMNS)


def trip_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of fare, miles and seconds fitted on train rows, applied to both splits."""
    df = _filled_split(spark, root)
    model = fx.fit_zscore(df.where(F.col("split") == "train"), ZSCORE_COLUMNS)
    _save_json(spark, fresh_dir(spark, "trip-zscore"), model.to_json())
    return df.select("unique_key", "split",
                     *[model.column(c).alias(f"{c}_z") for c in ZSCORE_COLUMNS])


def trip_vocab_topk(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary ids of payment types and companies, fitted on train trips."""
    df = _filled_split(spark, root)
    model = fx.fit_vocabulary(df.where(F.col("split") == "train"), VOCAB_COLUMNS, VOCAB_SIZE, OOV_SIZE)
    model.save(fresh_dir(spark, "trip-vocab"))
    seen = fx.value_counts(df, VOCAB_COLUMNS).select("feature", "value")
    vocab = F.broadcast(model.vocab.select("feature", "value", "id", "train_count"))
    j = seen.join(vocab, ["feature", "value"], "left")
    sizes = F.create_map(*[x for c in VOCAB_COLUMNS for x in (F.lit(c), F.lit(model.sizes[c]))])
    from featurework.functions.hashing import h
    unseen = F.element_at(sizes, F.col("feature")) + F.pmod(h(F.col("value")), F.lit(OOV_SIZE))
    return j.select("feature", "value", F.coalesce("id", unseen).cast("bigint").alias("id"),
                    F.coalesce("train_count", F.lit(0)).cast("bigint").alias("train_count"))


def _bucket_rows(spark: SparkSession, root: str) -> DataFrame:
    return _filled_split(spark, root).where(F.col("split") == "train")


def trip_quantile_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Exact decile boundaries (distinct, numbered from 1) of trip coordinates."""
    table = fx.quantile_table(_bucket_rows(spark, root), BUCKET_COLUMNS, BUCKET_COUNT, exact=True)
    distinct = table.groupBy("feature").agg(F.array_sort(F.collect_set("boundary")).alias("b"))
    out = distinct.select("feature", F.posexplode("b").alias("k", "boundary")) \
        .select("feature", (F.col("k") + 1).cast("int").alias("k"), "boundary")
    path = fresh_dir(spark, "trip-quantiles")
    out.write.mode("overwrite").parquet(f"{path}/boundaries")
    return spark.read.parquet(f"{path}/boundaries")


def trip_quantile_buckets_approx(spark: SparkSession, root: str) -> DataFrame:
    """Decile boundaries of trip coordinates from a one-pass quantile sketch."""
    return fx.quantile_table(_bucket_rows(spark, root), BUCKET_COLUMNS, BUCKET_COUNT, exact=False)


# ---------------------------------------------------------------------------------
# Profiles and contracts

PROFILE_SKIP = ("trip_start_timestamp", "trip_end_timestamp")


def trip_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact per-column statistics of the trips table."""
    df = trips(spark, root)
    return pr.profile(df, [c for c in df.columns if c not in PROFILE_SKIP], exact=True)


def trip_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per-column statistics in one pass, with sketched median and distinct count."""
    df = trips(spark, root)
    return pr.profile(df, [c for c in df.columns if c not in PROFILE_SKIP], exact=False)


def trip_distributions(spark: SparkSession, root: str, bins: int = 10, top: int = 20) -> DataFrame:
    """Histograms of numeric trip columns and top values of string columns."""
    return pr.distributions(
        trips(spark, root),
        ["fare", "tips", "trip_miles", "trip_seconds", "pickup_latitude", "pickup_longitude"],
        ["payment_type", "company"], bins, top)


def trip_infer_contract(spark: SparkSession, root: str, max_domain: int = 100) -> DataFrame:
    """Infer and save the trips contract (type, required, closed domain)."""
    contract = pr.infer_contract(trips(spark, root), max_domain)
    path = fresh_dir(spark, "trip-contract")
    contract.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def trip_validate_contract(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the declared trip contract; the anomaly table is written out."""
    anomalies = pr.validate(trips(spark, root), REQUIRED_COLUMNS, {"payment_type": PAYMENT_TYPES})
    path = fresh_dir(spark, "trip-anomalies")
    anomalies.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------------
# Tip-model analysis


def labelled_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips, repeated ones once, with their label and the columns of the slices."""
    return trips(spark, root).dropDuplicates(["unique_key"]).select(
        "unique_key", "fare", "tips", "company",
        F.hour("trip_start_timestamp").cast("bigint").alias("trip_start_hour"),
        F.dayofweek("trip_start_timestamp").cast("bigint").alias("trip_start_day"),
        F.month("trip_start_timestamp").cast("bigint").alias("trip_start_month"),
        pp.ratio_label("tips", "fare", 0.2).alias("label"))


def scored_trips(spark: SparkSession, root: str) -> DataFrame:
    """Score rows joined to their trip."""
    s = read_table(spark, root, "trip_scores").select("model_version", "unique_key", "score")
    return s.join(labelled_trips(spark, root), "unique_key", "inner")


def analysis(scored: DataFrame) -> DataFrame:
    """n, mean_label, mean_score and auc per model and standard slice."""
    return ev.sliced_metrics(scored, TAXI_SLICES, "label", "score", by=["model_version"])


def taxi_model_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Tip-model quality on exported scores for the six standard slices."""
    return analysis(scored_trips(spark, root))


def trip_binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """ROC area, average precision and log loss per tip-model version."""
    return ev.binary_metrics(scored_trips(spark, root), "label", "score", by=["model_version"])


def trip_threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 at thresholds 0.00 .. 1.00."""
    return ev.threshold_curve(scored_trips(spark, root), "label", "score", by=["model_version"])


def trip_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean score and mean label in ten equal-width score buckets."""
    return ev.calibration(scored_trips(spark, root), "label", "score", by=["model_version"])


def trip_custom_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of every slice in long form: the built-in ones, and a user's own.

    The own ones are the share of scores above 0.5 and the mean fare.
    """
    fare = F.col("fare")
    metrics = {
        "share_above_half": F.avg((F.col("score") > 0.5).cast("double")),
        "mean_fare": F.avg(F.when(fare.isNotNull() & ~F.isnan(fare), fare)),
    }
    scored, keys = scored_trips(spark, root), ["model_version", *ev.slice_keys()]
    known = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in ("n", "mean_label", "mean_score", "auc")))
    return ev.custom_slice_metrics(scored, TAXI_SLICES, metrics, by=["model_version"]).unionByName(
        analysis(scored).select(*keys, F.inline(known)))


def compare_model_runs(spark: SparkSession, root: str, a: str | None = None,
                       b: str | None = None) -> DataFrame:
    """Slice n and auc of versions a and b side by side (default smallest vs largest)."""
    scored = scored_trips(spark, root)
    if a is None or b is None:
        row = read_table(spark, root, "trip_scores").agg(
            F.min("model_version").alias("a"), F.max("model_version").alias("b")).first()
        a, b = a or row["a"], b or row["b"]
    both = analysis(scored.where(F.col("model_version").isin(a, b)))
    keys = ["slice", "value_1", "value_2"]
    ra = both.where(F.col("model_version") == a).select(*keys, "n", "auc")
    rb = both.where(F.col("model_version") == b).select(*keys, "n", "auc")
    j = ev.compare_runs(ra, rb, keys, ["n", "auc"])
    return j.select(*keys, "n_a", "auc_a", "n_b", "auc_b",
                    (F.col("auc_b") - F.col("auc_a")).alias("auc_diff"))


# ---------------------------------------------------------------------------------
# Round trip through CSV


def trip_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the extract as headed CSV in declared order and read it back by position."""
    extract = pp.extract_trips(trips(spark, root), "train")
    path = fresh_dir(spark, "trip-csv")
    from featurework.sources.csv import read_csv, write_csv
    write_csv(extract, path, pp.EXTRACT_SCHEMA.fieldNames(), header=True)
    return read_csv(spark, path, pp.EXTRACT_SCHEMA, header=True)


# ---------------------------------------------------------------------------------
# Preprocessing for the tip classifier


def fit_tip_transform(train: DataFrame) -> fx.FittedTransform:
    """Fit z-scores, vocabularies and exact decile buckets on filled train rows."""
    return fx.FittedTransform(
        zscore=fx.fit_zscore(train, ZSCORE_COLUMNS),
        vocabulary=fx.fit_vocabulary(train, VOCAB_COLUMNS, VOCAB_SIZE, OOV_SIZE),
        quantiles=fx.fit_quantiles(train, BUCKET_COLUMNS, BUCKET_COUNT, exact=True))


def apply_tip_transform(df: DataFrame, fitted: fx.FittedTransform) -> DataFrame:
    """Transformed columns (``_xf``) next to the raw slice columns."""
    month, hour, day, epoch = time_parts("trip_start_timestamp", "trip_start")
    base = df.select("*", hour, day, month, epoch.alias("__epoch"))
    with_ids = fitted.vocabulary.apply(base, {c: f"{c}_xf" for c in VOCAB_COLUMNS})
    return with_ids.select(
        "split", "unique_key", F.col("__raw_company").alias("company"), "trip_start_hour",
        "trip_start_day", "trip_start_month", F.col("__epoch").alias("trip_start_timestamp"),
        *[fitted.zscore.column(c).alias(f"{c}_xf") for c in ZSCORE_COLUMNS],
        *[F.col(f"{c}_xf") for c in VOCAB_COLUMNS],
        *[fitted.quantiles.column(c).alias(f"{c}_xf") for c in BUCKET_COLUMNS],
        pp.ratio_label("tips", "fare", 0.2).cast("bigint").alias("tips_xf"))


def preprocess(spark: SparkSession, root: str, ts1=None, ts2=None,
               out: str | None = None) -> tuple[DataFrame, fx.FittedTransform, str]:
    """Extract, split, fit on train rows, and write transformed train and eval rows."""
    return preprocess_trips(pp.between_times(trips(spark, root), "trip_start_timestamp", ts1, ts2), out)


def fill_trips(rows: DataFrame) -> DataFrame:
    """Trips with their split and with '' or 0 in place of missing values, ready for the transform."""
    split = pp.hash_split(rows, "unique_key").withColumn("__raw_company", F.col("company"))
    return pp.fill_missing(split, ZSCORE_COLUMNS + VOCAB_COLUMNS + BUCKET_COLUMNS + ["tips"])


def preprocess_trips(rows: DataFrame, out: str | None = None) -> tuple[DataFrame, fx.FittedTransform, str]:
    """``preprocess`` for given trips; those without a pickup latitude are left out."""
    spark = rows.sparkSession
    filled = fill_trips(pp.require(rows, ["pickup_latitude"]))
    fitted = fit_tip_transform(filled.where(F.col("split") == "train"))
    out = out or fresh_dir(spark, "taxi-preprocess")
    fitted.save(spark, f"{out}/transform")
    xf = apply_tip_transform(filled, fitted)
    xf.write.mode("overwrite").partitionBy("split").parquet(f"{out}/examples")
    examples = spark.read.parquet(f"{out}/examples")
    return examples.select(*xf.columns), fitted, out


def taxi_tip_preprocess(spark: SparkSession, root: str, ts1=None, ts2=None) -> DataFrame:
    """Transformed train and eval trip examples; the fitted transform is saved beside them."""
    examples, _, _ = preprocess(spark, root, ts1, ts2)
    return examples


def trip_custom_preprocess(spark: SparkSession, root: str) -> DataFrame:
    """A user recipe replacing the default one, using the fitted transform."""
    raw = pp.hash_split(pp.require(trips(spark, root), ["pickup_latitude"]), "unique_key")
    filled = pp.fill_missing(raw, ZSCORE_COLUMNS + VOCAB_COLUMNS + BUCKET_COLUMNS + ["tips"])
    train = filled.where(F.col("split") == "train")
    fitted = fx.FittedTransform(zscore=fx.fit_zscore(train, ZSCORE_COLUMNS),
                                quantiles=fx.fit_quantiles(train, ["pickup_latitude"], 10, exact=False))

    def recipe(df, fit):
        return {
            "fare_xf": fit.zscore.column("fare"),
            "pickup_latitude_xf": fit.quantiles.column("pickup_latitude"),
            "is_cash": F.lower(F.trim("payment_type")) == "cash",
            "long_trip": F.col("trip_miles") > 10,
            "tips_xf": pp.ratio_label("tips", "fare", 0.2),
        }

    return fx.custom_features(filled, recipe, fitted, keep=["unique_key", "split"])


def _save_json(spark: SparkSession, path: str, payload: dict) -> None:
    import json
    spark.createDataFrame([(json.dumps(payload),)], "meta string").coalesce(1) \
        .write.mode("overwrite").text(path)


# ---------------------------------------------------------------------------------
# Tip classifier

TIP_NUMERIC = [f"{c}_xf" for c in ZSCORE_COLUMNS]
TIP_CATEGORICAL = [f"{c}_xf" for c in VOCAB_COLUMNS + BUCKET_COLUMNS] + \
    ["trip_start_hour", "trip_start_day", "trip_start_month"]


def tip_inputs(examples: DataFrame, *keep) -> DataFrame:
    """What the tip model reads.  A NaN fare makes the fitted fare statistics NaN; the model reads NaN as 0."""
    return examples.select("unique_key", *keep, *[F.nanvl(F.col(c), F.lit(0.0)).alias(c) for c in TIP_NUMERIC],
                           *[F.col(c).cast("int").alias(c) for c in TIP_CATEGORICAL])


def train_tip_model(examples: DataFrame, out: str) -> None:
    """Train the big-tipper classifier on transformed train trips and save it beside their transform."""
    from featurework.operators import models as ml
    inputs = tip_inputs(examples.where(F.col("split") == "train"), "tips_xf")
    model = ml.train_classifier(inputs, TIP_NUMERIC, TIP_CATEGORICAL, "tips_xf", max_iter=50)
    model.write().overwrite().save(f"{out}/model")


def taxi_tip_train_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Train the big-tipper classifier on transformed train trips; sliced eval quality."""
    from pyspark.ml import PipelineModel

    from featurework.operators import models as ml
    examples, _, out = preprocess(spark, root)
    train_tip_model(examples, out)
    model, inputs = PipelineModel.load(f"{out}/model"), tip_inputs(examples, "split", "tips_xf")
    scored = model.transform(inputs.where(F.col("split") == "eval")).select(
        "unique_key", "trip_start_hour", F.col("tips_xf").alias("label"),
        ml.probability_of_one().alias("probability"))
    scored.write.mode("overwrite").parquet(f"{out}/eval_scores")
    scored = spark.read.parquet(f"{out}/eval_scores")
    slices = [ev.Slice(), ev.Slice(("trip_start_hour",))]
    m = ev.sliced_metrics(scored, slices, "label", "probability", width=1) \
        .select("slice", F.col("value_1").alias("slice_value"), "n", "mean_label", "auc")
    m.write.mode("overwrite").parquet(f"{out}/sliced_metrics")
    return spark.read.parquet(f"{out}/sliced_metrics")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables registered as views under their names.

_H = "('0x' || substr(md5({x}), 1, 15))::BIGINT"

TRIP_EXTRACT_SQL = f"""
SELECT CAST(pickup_community_area AS VARCHAR) AS pickup_community_area,
  CAST(dropoff_community_area AS VARCHAR) AS dropoff_community_area,
  CAST(pickup_census_tract AS VARCHAR) AS pickup_census_tract,
  CAST(dropoff_census_tract AS VARCHAR) AS dropoff_census_tract, fare,
  CAST(month(trip_start_timestamp) AS BIGINT) AS trip_start_month,
  CAST(hour(trip_start_timestamp) AS BIGINT) AS trip_start_hour,
  CAST(dayofweek(trip_start_timestamp) + 1 AS BIGINT) AS trip_start_day,
  CAST(floor(epoch(trip_start_timestamp)) AS BIGINT) AS trip_start_timestamp,
  pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, trip_miles,
  payment_type, company, trip_seconds, tips
FROM trips WHERE pickup_latitude IS NOT NULL AND {_H.format(x='unique_key')} % 3 <> 0
"""

TRIP_EXTRACT_EVAL_BOUNDS_SQL = TRIP_EXTRACT_SQL.replace("% 3 <> 0", """% 3 = 0
  AND floor(epoch(trip_start_timestamp)) > epoch(TIMESTAMP '2024-02-01')
  AND floor(epoch(trip_start_timestamp)) < epoch(TIMESTAMP '2024-03-01')""")

TRIP_HASH_SPLIT_SQL = f"""
SELECT unique_key, CAST({_H.format(x='unique_key')} % 3 AS INTEGER) AS bucket,
  CASE WHEN {_H.format(x='unique_key')} % 3 = 0 THEN 'eval' ELSE 'train' END AS split FROM trips
"""

TRIP_TIP_LABEL_SQL = """
SELECT unique_key,
  CAST(CASE WHEN isnan(coalesce(fare, 0)) OR isnan(coalesce(tips, 0)) THEN 0
            WHEN coalesce(tips, 0) > 0.2 * coalesce(fare, 0) THEN 1 ELSE 0 END AS INTEGER) AS label_20,
  CAST(CASE WHEN isnan(coalesce(fare, 0)) OR isnan(coalesce(tips, 0)) THEN 0
            WHEN coalesce(tips, 0) > 0.05 * coalesce(fare, 0) THEN 1 ELSE 0 END AS INTEGER) AS label_05
FROM trips
"""

TRIP_IDENTITY_BUCKETS_SQL = """
SELECT unique_key,
  CAST(CASE WHEN hour(trip_start_timestamp) BETWEEN 0 AND 23 THEN hour(trip_start_timestamp) ELSE 0 END AS INTEGER) AS hour_id,
  CAST(CASE WHEN dayofweek(trip_start_timestamp) + 1 BETWEEN 0 AND 30 THEN dayofweek(trip_start_timestamp) + 1 ELSE 0 END AS INTEGER) AS day_id,
  CAST(CASE WHEN month(trip_start_timestamp) BETWEEN 0 AND 12 THEN month(trip_start_timestamp) ELSE 0 END AS INTEGER) AS month_id
FROM trips
"""

TRIP_FILL_MISSING_SQL = """
SELECT unique_key, coalesce(payment_type, '') AS payment_type, coalesce(company, '') AS company,
  coalesce(fare, 0) AS fare, coalesce(tips, 0) AS tips, coalesce(trip_miles, 0) AS trip_miles,
  coalesce(trip_seconds, 0) AS trip_seconds, coalesce(pickup_latitude, 0) AS pickup_latitude,
  coalesce(dropoff_latitude, 0) AS dropoff_latitude FROM trips
"""

TRIP_SAMPLE_SQL = f"""
SELECT unique_key, trip_start_timestamp, fare, company FROM trips
ORDER BY {_H.format(x="'0:' || unique_key")}, unique_key LIMIT 10000
"""

SCORED_TRIPS_SQL = """
WITH t AS (SELECT DISTINCT ON (unique_key) * FROM trips),
s AS (
  SELECT s.model_version, s.score,
    CASE WHEN isnan(coalesce(t.fare, 0)) OR isnan(coalesce(t.tips, 0)) THEN 0
         WHEN coalesce(t.tips, 0) > 0.2 * coalesce(t.fare, 0) THEN 1 ELSE 0 END AS label
  FROM trip_scores s JOIN t USING (unique_key))
"""

TRIP_CALIBRATION_SQL = SCORED_TRIPS_SQL + """
SELECT model_version, CAST(least(floor(score * 10), 9) + 1 AS INTEGER) AS bucket,
  (least(floor(score * 10), 9)) / 10.0 AS lower, (least(floor(score * 10), 9) + 1) / 10.0 AS upper,
  count(*) AS count, avg(score) AS mean_score, avg(label) AS mean_label
FROM s GROUP BY 1, 2, 3, 4
"""

TRIP_THRESHOLD_CURVE_SQL = SCORED_TRIPS_SQL + """,
g AS (SELECT DISTINCT model_version, i FROM s, range(0, 101) r(i)),
c AS (
  SELECT g.model_version, g.i / 100 AS threshold,
    count(*) FILTER (WHERE s.score >= g.i / 100 AND s.label = 1) AS tp,
    count(*) FILTER (WHERE s.score >= g.i / 100 AND s.label = 0) AS fp,
    count(*) FILTER (WHERE s.score < g.i / 100 AND s.label = 0) AS tn,
    count(*) FILTER (WHERE s.score < g.i / 100 AND s.label = 1) AS fn
  FROM g JOIN s USING (model_version) GROUP BY 1, 2)
SELECT model_version, threshold, tp, fp, tn, fn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN tp + fp > 0 AND tp + fn > 0 AND tp > 0
       THEN 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1,
  threshold = 0.5 AS chosen
FROM c
"""

def _slice_rows_sql(extra: str = "") -> str:
    """Scored trips (CTE ``s``) expanded to one row per standard slice (CTE ``k``)."""
    scored = SCORED_TRIPS_SQL.replace(
        "SELECT s.model_version, s.score,",
        "SELECT s.model_version, s.score, t.fare, t.company, hour(t.trip_start_timestamp) AS hr, "
        "dayofweek(t.trip_start_timestamp) + 1 AS dy, month(t.trip_start_timestamp) AS mo,")
    cols = f"score, label{extra}"
    return scored + f""",
k AS (
  SELECT model_version, 'overall' AS slice, NULL::VARCHAR AS value_1, NULL::VARCHAR AS value_2, {cols} FROM s
  UNION ALL SELECT model_version, 'trip_start_hour', CAST(hr AS VARCHAR), NULL, {cols} FROM s
  UNION ALL SELECT model_version, 'company', company, NULL, {cols} FROM s
  UNION ALL SELECT model_version, 'trip_start_day,trip_start_month', CAST(dy AS VARCHAR),
    CAST(mo AS VARCHAR), {cols} FROM s
  UNION ALL SELECT model_version, 'trip_start_hour=12', '12', NULL, {cols} FROM s WHERE hr = 12
  UNION ALL SELECT model_version, 'trip_start_day|trip_start_hour=12', CAST(dy AS VARCHAR), '12',
    {cols} FROM s WHERE hr = 12)
"""


_SLICED_SQL = _slice_rows_sql() + """,
c AS (
  SELECT model_version, slice, value_1, value_2, score,
         sum(label) AS pos, sum(1 - label) AS neg FROM k GROUP BY ALL),
r AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version, slice, value_1, value_2 ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM c)
SELECT model_version, slice, value_1, value_2, CAST(sum(pos + neg) AS BIGINT) AS n,
  sum(pos) / sum(pos + neg) AS mean_label, sum(score * (pos + neg)) / sum(pos + neg) AS mean_score,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
       THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY model_version, slice, value_1, value_2
"""

TAXI_MODEL_ANALYSIS_SQL = _SLICED_SQL

TRIP_BINARY_METRICS_SQL = SCORED_TRIPS_SQL.replace(
    "SELECT s.model_version, s.score,", "SELECT s.model_version, s.score, t.fare,") + """,
c AS (SELECT model_version, score, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY ALL),
r AS (
  SELECT *,
    coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY score
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
    sum(pos) OVER (PARTITION BY model_version ORDER BY score DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (PARTITION BY model_version ORDER BY score DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
  FROM c),
a AS (
  SELECT model_version,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0
         THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
    CASE WHEN sum(pos) > 0
         THEN sum(CASE WHEN pos > 0 THEN pos * tp / (tp + fp) ELSE 0 END) / sum(pos) END AS pr_auc
  FROM r GROUP BY model_version),
l AS (
  SELECT model_version, count(*) AS rows,
    avg(-(label * ln(least(greatest(score, 1e-15), 1 - 1e-15))
          + (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS log_loss
  FROM s GROUP BY model_version)
SELECT l.model_version, l.rows, a.auc, a.pr_auc, l.log_loss FROM l JOIN a USING (model_version)
"""

TRIP_CONFORM_MISSING_SQL = """
SELECT unique_key, CASE WHEN length(payment_type) > 0 THEN payment_type END AS payment_type,
  CASE WHEN length(company) > 0 THEN company END AS company, fare, tips, trip_miles, trip_seconds
FROM trips
"""

TRIP_TIME_WINDOW_SQL = "SELECT unique_key, trip_start_timestamp FROM trips"

TRIP_RECENT_WINDOW_SQL = """
WITH m AS (SELECT max(trip_start_timestamp) AS a FROM trips)
SELECT unique_key, trip_start_timestamp FROM trips, m
WHERE trip_start_timestamp > a - INTERVAL 30 DAY AND trip_start_timestamp <= a
"""

_FILLED_SPLIT_SQL = f"""
WITH r AS (
  SELECT unique_key, {_H.format(x='unique_key')} % 3 AS b,
    coalesce(fare, 0) AS fare, coalesce(trip_miles, 0) AS trip_miles,
    coalesce(trip_seconds, 0) AS trip_seconds, coalesce(payment_type, '') AS payment_type,
    coalesce(company, '') AS company, coalesce(pickup_latitude, 0) AS pickup_latitude,
    coalesce(pickup_longitude, 0) AS pickup_longitude, coalesce(dropoff_latitude, 0) AS dropoff_latitude,
    coalesce(dropoff_longitude, 0) AS dropoff_longitude
  FROM trips WHERE pickup_latitude IS NOT NULL)
"""

TRIP_ZSCORE_SQL = _FILLED_SPLIT_SQL + """,
st AS (
  SELECT avg(fare) AS mf, stddev_pop(fare) AS sf, avg(trip_miles) AS mm, stddev_pop(trip_miles) AS sm,
         avg(trip_seconds) AS ms, stddev_pop(trip_seconds) AS ss
  FROM r WHERE b <> 0)
SELECT unique_key, CASE WHEN b = 0 THEN 'eval' ELSE 'train' END AS split,
  CASE WHEN sf = 0 THEN fare - mf ELSE (fare - mf) / sf END AS fare_z,
  CASE WHEN sm = 0 THEN trip_miles - mm ELSE (trip_miles - mm) / sm END AS trip_miles_z,
  CASE WHEN ss = 0 THEN trip_seconds - ms ELSE (trip_seconds - ms) / ss END AS trip_seconds_z
FROM r, st
"""

TRIP_VOCAB_TOPK_SQL = _FILLED_SPLIT_SQL + f""",
l AS (SELECT b, 'payment_type' AS feature, payment_type AS value FROM r
      UNION ALL SELECT b, 'company', company FROM r),
tc AS (SELECT feature, value, count(*) AS c FROM l WHERE b <> 0 GROUP BY ALL),
v AS (SELECT feature, value, c, row_number() OVER (PARTITION BY feature ORDER BY c DESC, value) - 1 AS id
      FROM tc QUALIFY id < 1000),
sz AS (SELECT feature, count(*) AS n FROM v GROUP BY feature),
d AS (SELECT DISTINCT feature, value FROM l)
SELECT d.feature, d.value,
  coalesce(v.id, sz.n + {_H.format(x='d.value')} % 10) AS id, coalesce(v.c, 0) AS train_count
FROM d LEFT JOIN v USING (feature, value) LEFT JOIN sz USING (feature)
"""

TRIP_QUANTILE_BUCKETS_SQL = _FILLED_SPLIT_SQL + """,
l AS (SELECT 'pickup_latitude' AS feature, pickup_latitude AS value FROM r WHERE b <> 0
      UNION ALL SELECT 'pickup_longitude', pickup_longitude FROM r WHERE b <> 0
      UNION ALL SELECT 'dropoff_latitude', dropoff_latitude FROM r WHERE b <> 0
      UNION ALL SELECT 'dropoff_longitude', dropoff_longitude FROM r WHERE b <> 0),
c AS (SELECT feature, value, count(*) AS cnt FROM l GROUP BY ALL),
cum AS (SELECT *, sum(cnt) OVER (PARTITION BY feature ORDER BY value) AS cu,
               sum(cnt) OVER (PARTITION BY feature) AS tot FROM c),
ks AS (SELECT unnest(range(1, 10)) AS k),
cand AS (SELECT feature, k, min(value) AS b FROM cum, ks WHERE cu * 10 >= k * tot GROUP BY feature, k),
dist AS (SELECT DISTINCT feature, b FROM cand)
SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY b) AS INTEGER) AS k, b AS boundary
FROM dist
"""

# Columns of the trips table with their types, for the generated reference SQL below.
TRIP_COLUMN_TYPES = [
    ("unique_key", "string"), ("taxi_id", "string"), ("trip_start_timestamp", "timestamp_ntz"),
    ("trip_end_timestamp", "timestamp_ntz"), ("trip_seconds", "bigint"), ("trip_miles", "double"),
    ("pickup_census_tract", "bigint"), ("dropoff_census_tract", "bigint"),
    ("pickup_community_area", "bigint"), ("dropoff_community_area", "bigint"), ("fare", "double"),
    ("tips", "double"), ("tolls", "double"), ("extras", "double"), ("trip_total", "double"),
    ("payment_type", "string"), ("company", "string"), ("pickup_latitude", "double"),
    ("pickup_longitude", "double"), ("dropoff_latitude", "double"), ("dropoff_longitude", "double")]


def _present_sql(c: str, t: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END" if t == "double" else c


def _profile_sql() -> str:
    null = "CAST(NULL AS DOUBLE)"
    parts = []
    for c, t in TRIP_COLUMN_TYPES:
        if t == "timestamp_ntz":
            continue
        v = _present_sql(c, t)
        missing = f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))" if t == "double" \
            else f"count(*) FILTER (WHERE {c} IS NULL)"
        if t == "string":
            zeros = f"CASE WHEN count({v}) > 0 THEN 0 END"
            mean = std = mn = mx = median = null
            length = f"avg(length({v}))"
        else:
            d = f"CAST({v} AS DOUBLE)"
            zeros = f"CASE WHEN count({v}) > 0 THEN count(*) FILTER (WHERE {d} = 0) END"
            mean, std, mn, mx = f"avg({d})", f"stddev_pop({d})", f"min({d})", f"max({d})"
            median = (f"(SELECT min(x) FROM (SELECT x, sum(n) OVER (ORDER BY x) AS cu, "
                      f"sum(n) OVER () AS tot FROM (SELECT {d} AS x, count(*) AS n FROM trips "
                      f"WHERE {v} IS NOT NULL GROUP BY 1)) WHERE cu * 2 >= tot)")
            length = null
        parts.append(
            f"SELECT '{c}' AS feature, count(*) AS rows, {missing} AS missing, {zeros} AS zeros, "
            f"{mean} AS mean, {std} AS std, {mn} AS min, {median} AS median, {mx} AS max, "
            f"CASE WHEN count({v}) > 0 THEN count(DISTINCT {v}) END AS distinct, "
            f"{length} AS mean_length FROM trips")
    return "\nUNION ALL\n".join(parts)


TRIP_PROFILE_SQL = _profile_sql()

TRIP_INFER_CONTRACT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, '{t}' AS data_type, "
    + (f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) = 0" if t == "double"
       else f"count(*) FILTER (WHERE {c} IS NULL) = 0")
    + " AS required, "
    + (f"CASE WHEN count(DISTINCT {c}) <= 100 THEN list_sort(list(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL)) END"
       if t == "string" else "CAST(NULL AS VARCHAR[])")
    + " AS domain FROM trips"
    for c, t in TRIP_COLUMN_TYPES)

TRIP_VALIDATE_CONTRACT_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS feature, 'missing' AS anomaly, "
     + (f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))" if dict(TRIP_COLUMN_TYPES)[c] == "double"
        else f"count(*) FILTER (WHERE {c} IS NULL)")
     + " AS n_rows FROM trips" for c in REQUIRED_COLUMNS]
    + ["SELECT 'payment_type', 'out_of_domain', count(*) FILTER (WHERE payment_type IS NOT NULL AND "
       "payment_type NOT IN (" + ", ".join(f"'{v}'" for v in PAYMENT_TYPES) + ")) FROM trips"]) \
    + "\n) WHERE n_rows > 0"

TRIP_CSV_ROUND_TRIP_SQL = TRIP_EXTRACT_SQL.replace(
    "payment_type, company, trip_seconds, tips",
    "nullif(payment_type, '') AS payment_type, nullif(company, '') AS company, trip_seconds, tips")

TRIP_SHUFFLE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_H.format(x="'0:' || unique_key")}, unique_key) - 1 AS BIGINT)
  AS position, unique_key FROM trips
"""

TRIP_SOURCE_UNION_SQL = """
SELECT unique_key, taxi_id, trip_start_timestamp, trip_seconds, trip_miles, fare, tips, payment_type,
  company, pickup_latitude FROM trips
"""

COMPARE_MODEL_RUNS_SQL = f"""
WITH m AS ({TAXI_MODEL_ANALYSIS_SQL}),
v AS (SELECT min(model_version) AS a, max(model_version) AS b FROM trip_scores),
x AS (SELECT slice, value_1, value_2, n, auc FROM m, v WHERE model_version = a),
y AS (SELECT slice, value_1, value_2, n, auc FROM m, v WHERE model_version = b)
SELECT coalesce(x.slice, y.slice) AS slice, coalesce(x.value_1, y.value_1) AS value_1,
  coalesce(x.value_2, y.value_2) AS value_2, x.n AS n_a, x.auc AS auc_a, y.n AS n_b, y.auc AS auc_b,
  y.auc - x.auc AS auc_diff
FROM x FULL OUTER JOIN y ON x.slice = y.slice AND x.value_1 IS NOT DISTINCT FROM y.value_1
  AND x.value_2 IS NOT DISTINCT FROM y.value_2
"""

TRIP_CUSTOM_METRICS_SQL = _slice_rows_sql(", fare") + """,
g AS (SELECT model_version, slice, value_1, value_2,
        avg(CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END) AS share_above_half,
        avg(CASE WHEN fare IS NOT NULL AND NOT isnan(fare) THEN fare END) AS mean_fare
      FROM k GROUP BY ALL)
SELECT model_version, slice, value_1, value_2, 'share_above_half' AS metric, share_above_half AS value FROM g
UNION ALL SELECT model_version, slice, value_1, value_2, 'mean_fare', mean_fare FROM g
""" + "".join(f"""UNION ALL SELECT model_version, slice, value_1, value_2, '{m}', CAST({m} AS DOUBLE)
FROM ({TAXI_MODEL_ANALYSIS_SQL})
""" for m in ("n", "mean_label", "mean_score", "auc"))

TAXI_TIP_PREPROCESS_SQL = f"""
WITH r AS (
  SELECT unique_key, {_H.format(x='unique_key')} % 3 AS b, company AS raw_company,
    CAST(hour(trip_start_timestamp) AS BIGINT) AS trip_start_hour,
    CAST(dayofweek(trip_start_timestamp) + 1 AS BIGINT) AS trip_start_day,
    CAST(month(trip_start_timestamp) AS BIGINT) AS trip_start_month,
    CAST(floor(epoch(trip_start_timestamp)) AS BIGINT) AS trip_start_timestamp,
    coalesce(fare, 0) AS fare, coalesce(tips, 0) AS tips, coalesce(trip_miles, 0) AS trip_miles,
    coalesce(trip_seconds, 0) AS trip_seconds, coalesce(payment_type, '') AS payment_type,
    coalesce(company, '') AS company, coalesce(pickup_latitude, 0) AS pickup_latitude,
    coalesce(pickup_longitude, 0) AS pickup_longitude, coalesce(dropoff_latitude, 0) AS dropoff_latitude,
    coalesce(dropoff_longitude, 0) AS dropoff_longitude
  FROM trips WHERE pickup_latitude IS NOT NULL),
st AS (
  SELECT avg(fare) AS mf, stddev_pop(fare) AS sf, avg(trip_miles) AS mm, stddev_pop(trip_miles) AS sm,
         avg(trip_seconds) AS ms, stddev_pop(trip_seconds) AS ss FROM r WHERE b <> 0),
l AS (SELECT 'payment_type' AS feature, payment_type AS value FROM r WHERE b <> 0
      UNION ALL SELECT 'company', company FROM r WHERE b <> 0),
lc AS (SELECT feature, value, count(*) AS c FROM l GROUP BY feature, value),
v AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY c DESC, value) - 1 AS id
      FROM lc QUALIFY id < 1000),
sz AS (SELECT feature, count(*) AS n FROM v GROUP BY feature),
q AS (SELECT 'pickup_latitude' AS feature, pickup_latitude AS value FROM r WHERE b <> 0
      UNION ALL SELECT 'pickup_longitude', pickup_longitude FROM r WHERE b <> 0
      UNION ALL SELECT 'dropoff_latitude', dropoff_latitude FROM r WHERE b <> 0
      UNION ALL SELECT 'dropoff_longitude', dropoff_longitude FROM r WHERE b <> 0),
qc AS (SELECT feature, value, count(*) AS cnt FROM q GROUP BY ALL),
cum AS (SELECT *, sum(cnt) OVER (PARTITION BY feature ORDER BY value) AS cu,
               sum(cnt) OVER (PARTITION BY feature) AS tot FROM qc),
cand AS (SELECT feature, k, min(value) AS bd FROM cum, (SELECT unnest(range(1, 10)) AS k) ks
         WHERE cu * 10 >= k * tot GROUP BY feature, k),
bounds AS (SELECT feature, list_sort(list(DISTINCT bd)) AS bs FROM cand GROUP BY feature),
bm AS (SELECT map_from_entries(list((feature, bs))) AS m FROM bounds)
SELECT CASE WHEN r.b = 0 THEN 'eval' ELSE 'train' END AS split, r.unique_key, r.raw_company AS company,
  r.trip_start_hour, r.trip_start_day, r.trip_start_month, r.trip_start_timestamp,
  CASE WHEN sf = 0 THEN fare - mf ELSE (fare - mf) / sf END AS fare_xf,
  CASE WHEN sm = 0 THEN trip_miles - mm ELSE (trip_miles - mm) / sm END AS trip_miles_xf,
  CASE WHEN ss = 0 THEN trip_seconds - ms ELSE (trip_seconds - ms) / ss END AS trip_seconds_xf,
  CAST(coalesce(vp.id, (SELECT n FROM sz WHERE feature = 'payment_type')
                + {_H.format(x='r.payment_type')} % 10) AS BIGINT) AS payment_type_xf,
  CAST(coalesce(vc.id, (SELECT n FROM sz WHERE feature = 'company')
                + {_H.format(x='r.company')} % 10) AS BIGINT) AS company_xf,
  CAST(len(list_filter(bm.m['pickup_latitude'], lambda x: x <= r.pickup_latitude)) AS BIGINT) AS pickup_latitude_xf,
  CAST(len(list_filter(bm.m['pickup_longitude'], lambda x: x <= r.pickup_longitude)) AS BIGINT) AS pickup_longitude_xf,
  CAST(len(list_filter(bm.m['dropoff_latitude'], lambda x: x <= r.dropoff_latitude)) AS BIGINT) AS dropoff_latitude_xf,
  CAST(len(list_filter(bm.m['dropoff_longitude'], lambda x: x <= r.dropoff_longitude)) AS BIGINT) AS dropoff_longitude_xf,
  CAST(CASE WHEN isnan(r.fare) OR isnan(r.tips) THEN 0 WHEN r.tips > 0.2 * r.fare THEN 1 ELSE 0 END AS BIGINT) AS tips_xf
FROM r, st, bm
LEFT JOIN v vp ON vp.feature = 'payment_type' AND vp.value = r.payment_type
LEFT JOIN v vc ON vc.feature = 'company' AND vc.value = r.company
"""


def _distributions_sql() -> str:
    numeric = ["fare", "tips", "trip_miles", "trip_seconds", "pickup_latitude", "pickup_longitude"]
    parts = []
    for c in numeric:
        x = f"CAST({_present_sql(c, dict(TRIP_COLUMN_TYPES)[c])} AS DOUBLE)"
        parts.append(f"""SELECT '{c}' AS feature, CAST(CASE WHEN hi = lo THEN 1
            ELSE least(floor((x - lo) / ((hi - lo) / 10)) + 1, 10) END AS INTEGER) AS bin,
          lo, hi FROM (SELECT {x} AS x FROM trips) t,
          (SELECT min({x}) AS lo, max({x}) AS hi FROM trips) e WHERE x IS NOT NULL""")
    numeric_sql = "\nUNION ALL\n".join(parts)
    return f"""
WITH nb AS ({numeric_sql}),
n AS (SELECT feature, bin, lo + (bin - 1) * ((hi - lo) / 10) AS lower, lo + bin * ((hi - lo) / 10) AS upper,
             NULL::VARCHAR AS value, count(*) AS count FROM nb GROUP BY feature, bin, lo, hi),
sv AS (SELECT 'payment_type' AS feature, payment_type AS value FROM trips WHERE payment_type IS NOT NULL
       UNION ALL SELECT 'company', company FROM trips WHERE company IS NOT NULL),
s AS (SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) AS INTEGER) AS bin,
             NULL::DOUBLE AS lower, NULL::DOUBLE AS upper, value, count(*) AS count
      FROM sv GROUP BY feature, value QUALIFY bin <= 20)
SELECT * FROM n UNION ALL SELECT * FROM s
"""


TRIP_DISTRIBUTIONS_SQL = _distributions_sql()
