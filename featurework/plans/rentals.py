"""Bike-rental jobs: scored-prediction reports, the weather-joined training table,
splits and drift between months.

Each public function takes ``(spark, root)``, where ``root`` is the folder holding the
tables as ``{name}.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurework.functions.hashing import h
from featurework.functions.scalars import (
    epoch_seconds, first_prediction, haversine_m, loc_cross)
from featurework.operators.reports import prediction_means, residual_spread
from featurework.session import checked_broadcast, fresh_dir, read_table, written

# Station whose daily weather describes every rental.
WEATHER_STATION = "900101"
# Values the weather export uses for a missing reading.
MISSING_TEMP = 9999.9
MISSING_PRCP = 99.99
# The weather table holds a few rows per day; broadcast it only below this size.
WEATHER_BROADCAST_ROWS = 200_000


def scored_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Prediction rows joined to their rentals: model, pred, duration, distance, ...

    Exact repeated prediction rows count once (rows equal in model and rental_id are
    copies).  ``pred`` is the first element's value, null for a null or empty array.
    """
    preds = read_table(spark, root, "rental_predictions") \
        .dropDuplicates(["model", "rental_id"]) \
        .select("model", "rental_id", first_prediction("predicted_duration").alias("pred"))
    rentals = read_table(spark, root, "rentals").select(
        "rental_id", F.col("duration").cast("double").alias("duration"), "start_date",
        "start_station_id",
        haversine_m("start_latitude", "start_longitude", "end_latitude", "end_longitude")
        .alias("distance"))
    return preds.join(rentals, on="rental_id", how="inner")


def daily_weather(spark: SparkSession, root: str, station: str = WEATHER_STATION) -> DataFrame:
    """One weather row per date for ``station``; sentinels become null."""
    w = read_table(spark, root, "weather").where(F.col("station_id") == station) \
        .dropDuplicates(["station_id", "obs_date"])
    return w.select(
        "obs_date", "temp", "dewp",
        F.when(F.col("max") != MISSING_TEMP, F.col("max")).alias("max"),
        F.when(F.col("min") != MISSING_TEMP, F.col("min")).alias("min"),
        F.when(F.col("prcp") != MISSING_PRCP, F.col("prcp")).alias("prcp"))


def rental_pred_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted and actual duration per model and weekday over rides that moved."""
    df = scored_rentals(spark, root).withColumn(
        "day_of_week", F.dayofweek("start_date").cast("int"))
    out = prediction_means(df, ["day_of_week"], "pred", "duration", per=["model"],
                           limit=10000, where=F.col("distance") > 0)
    return out.select("model", "day_of_week", "ad", "adur") \
        .orderBy("model", F.col("adur").desc_nulls_last(), "day_of_week")


def rental_pred_by_extreme_temp(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted and actual duration per daily maximum above 70 F or below 40 F,
    over rides that moved."""
    weather = daily_weather(spark, root).where(F.col("max").isNotNull()) \
        .select("obs_date", "max")
    df = scored_rentals(spark, root).withColumn("obs_date", F.to_date("start_date"))
    df = df.join(checked_broadcast(weather, WEATHER_BROADCAST_ROWS), on="obs_date", how="inner")
    out = prediction_means(df, ["max"], "pred", "duration", per=["model"], limit=10000,
                           where=(F.col("distance") > 0) & ((F.col("max") > 70) | (F.col("max") < 40)))
    return out.select("model", "max", "ad", "adur") \
        .orderBy("model", F.col("adur").desc_nulls_last(), "max")


def rental_residual_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Start stations with the widest spread of prediction error, top 1000 per model."""
    out = residual_spread(scored_rentals(spark, root), ["start_station_id"], "pred", "duration",
                          per=["model"], limit=1000, where=F.col("distance") > 0)
    return out.select("model", "start_station_id", "sd", "ad") \
        .orderBy("model", F.col("sd").desc_nulls_last(), "start_station_id")


def rental_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MSE, RMSE, MAE, R squared, MAPE and RMSLE of each exported duration model."""
    from featurework.operators.evaluate import regression_metrics
    df = scored_rentals(spark, root)
    return regression_metrics(df, "duration", "pred", by=["model"]).orderBy("model")


# ---------------------------------------------------------------------------------
# Training table


EXAMPLE_COLUMNS = [
    "duration", "end_station_id", "bike_id", "ts", "day_of_week", "start_station_id",
    "start_latitude", "start_longitude", "end_latitude", "end_longitude", "euclidean",
    "loc_cross", "prcp", "max", "min", "temp", "dewp"]
NUMERIC_EXAMPLE_COLUMNS = [
    "duration", "ts", "start_latitude", "start_longitude", "end_latitude", "end_longitude",
    "euclidean", "prcp", "max", "min", "temp", "dewp"]


def build_examples(rentals: DataFrame, weather: DataFrame, eval_mod: int = 10,
                   require_coords: bool = True) -> DataFrame:
    """Rentals joined to the day's weather with time parts, distance and location cross.

    ``split`` is 'eval' when ``h(rental_id) mod eval_mod = 0``, else 'train'.  With
    ``require_coords`` rentals missing a coordinate are left out.
    """
    cond = F.col("duration").isNotNull()
    if require_coords:
        cond = cond & F.col("start_latitude").isNotNull() & F.col("start_longitude").isNotNull() \
            & F.col("end_latitude").isNotNull() & F.col("end_longitude").isNotNull()
    r = rentals.where(cond).withColumn("obs_date", F.to_date("start_date"))
    j = r.join(checked_broadcast(weather, WEATHER_BROADCAST_ROWS), on="obs_date", how="inner")
    return j.select(
        "rental_id",
        F.when(F.pmod(h(F.col("rental_id").cast("string")), F.lit(eval_mod)) == 0,
               F.lit("eval")).otherwise(F.lit("train")).alias("split"),
        F.col("duration").cast("double").alias("duration"),
        F.col("end_station_id").cast("string").alias("end_station_id"),
        F.col("bike_id").cast("string").alias("bike_id"),
        epoch_seconds("start_date").cast("double").alias("ts"),
        F.dayofweek("start_date").cast("string").alias("day_of_week"),
        F.col("start_station_id").cast("string").alias("start_station_id"),
        "start_latitude", "start_longitude", "end_latitude", "end_longitude",
        haversine_m("start_latitude", "start_longitude", "end_latitude", "end_longitude")
        .alias("euclidean"),
        loc_cross("start_latitude", "start_longitude", "end_latitude", "end_longitude")
        .alias("loc_cross"),
        "prcp", "max", "min", "temp", "dewp")


def examples(spark: SparkSession, root: str) -> DataFrame:
    """The rental duration training table (see ``build_examples``)."""
    return build_examples(read_table(spark, root, "rentals"), daily_weather(spark, root))


def write_example_files(df: DataFrame, path: str, header: bool = False) -> dict[str, str]:
    """Write train and eval CSV files in declared column order.

    Missing numbers are written as 0.0 and missing strings as 'na', the defaults the
    training reader expects.  Returns the folder of each split.
    """
    from featurework.sources.csv import write_csv
    filled = df.select(
        "split",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in NUMERIC_EXAMPLE_COLUMNS
          else F.coalesce(F.col(c), F.lit("na")).alias(c) for c in EXAMPLE_COLUMNS])
    out = {}
    for split in ("train", "eval"):
        target = f"{path}/{split}"
        write_csv(filled.where(F.col("split") == split), target, EXAMPLE_COLUMNS, header=header)
        out[split] = target
    return out


def rental_weather_examples_files(spark: SparkSession, root: str) -> DataFrame:
    """Write train and eval examples as CSV files and read both back, as a trainer does."""
    from featurework.sources.csv import read_csv
    df = examples(spark, root)
    schema = df.select(*EXAMPLE_COLUMNS).schema
    parts = [read_csv(spark, path, schema, header=True).select(F.lit(split).alias("file_set"), "*")
             for split, path in write_example_files(df, fresh_dir(spark, "rental-examples"), header=True).items()]
    return parts[0].unionByName(parts[1])


def rental_weather_examples(spark: SparkSession, root: str) -> DataFrame:
    """Build the training table, write train and eval files, and return the table."""
    df = examples(spark, root)
    write_example_files(df, fresh_dir(spark, "rental-examples"))
    return df


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables registered as views under their names.

_SCORED_SQL = """
WITH p AS (
  SELECT model, rental_id, any_value(predicted_duration)[1].tables.value AS pred
  FROM rental_predictions GROUP BY model, rental_id),
r AS (
  SELECT rental_id, CAST(duration AS DOUBLE) AS duration, start_date, start_station_id,
         2 * 6371010 * asin(sqrt(pow(sin((radians(end_latitude) - radians(start_latitude)) / 2), 2)
           + cos(radians(start_latitude)) * cos(radians(end_latitude))
             * pow(sin((radians(end_longitude) - radians(start_longitude)) / 2), 2))) AS distance
  FROM rentals),
s AS (SELECT p.*, r.duration, r.start_date, r.start_station_id, r.distance
      FROM p JOIN r USING (rental_id))
"""

RENTAL_PRED_BY_WEEKDAY_SQL = _SCORED_SQL + """
SELECT model, day_of_week, ad, adur FROM (
  SELECT model, CAST(dayofweek(start_date) + 1 AS INTEGER) AS day_of_week,
         avg(pred) AS ad, avg(duration) AS adur
  FROM s WHERE distance > 0 GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY model ORDER BY adur DESC NULLS LAST, day_of_week) <= 10000
"""

RENTAL_PRED_BY_EXTREME_TEMP_SQL = _SCORED_SQL + """,
w AS (SELECT DISTINCT obs_date, max FROM weather WHERE station_id = '900101' AND max <> 9999.9)
SELECT model, max, ad, adur FROM (
  SELECT model, w.max, avg(pred) AS ad, avg(duration) AS adur
  FROM s JOIN w ON CAST(s.start_date AS DATE) = w.obs_date
  WHERE s.distance > 0 AND (w.max > 70 OR w.max < 40) GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY model ORDER BY adur DESC NULLS LAST, max) <= 10000
"""

RENTAL_RESIDUAL_BY_STATION_SQL = _SCORED_SQL + """
SELECT model, start_station_id, sd, ad FROM (
  SELECT model, start_station_id, stddev_samp(pred - duration) AS sd, avg(pred - duration) AS ad
  FROM s WHERE distance > 0 GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY model ORDER BY sd DESC NULLS LAST, start_station_id) <= 1000
"""

RENTAL_REGRESSION_METRICS_SQL = _SCORED_SQL + """,
e AS (SELECT model, pred, duration, pred - duration AS err FROM s
      WHERE pred IS NOT NULL AND duration IS NOT NULL)
SELECT model, count(*) AS rows, avg(err * err) AS mse, sqrt(avg(err * err)) AS rmse,
       avg(abs(err)) AS mae,
       CASE WHEN var_pop(duration) = 0 THEN NULL
            ELSE 1 - sum(err * err) / (var_pop(duration) * count(*)) END AS r2,
       100 * avg(CASE WHEN duration <> 0 THEN abs(err) / abs(duration) END) AS mape,
       CASE WHEN min(pred) < 0 OR min(duration) < 0 THEN NULL
            ELSE sqrt(avg(pow(ln(1 + pred) - ln(1 + duration), 2))) END AS rmsle
FROM e GROUP BY model
"""

def _short_sql(x: str) -> str:
    """DuckDB text of a value rounded to 2 places without trailing zeros or a bare point."""
    s = f"CAST(round({x}, 2) + 0.0 AS VARCHAR)"
    return f"regexp_replace(regexp_replace({s}, '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"


RENTAL_WEATHER_EXAMPLES_SQL = f"""
WITH w AS (
  SELECT obs_date, any_value(temp) AS temp, any_value(dewp) AS dewp,
         any_value(CASE WHEN max <> 9999.9 THEN max END) AS max,
         any_value(CASE WHEN min <> 9999.9 THEN min END) AS min,
         any_value(CASE WHEN prcp <> 99.99 THEN prcp END) AS prcp
  FROM weather WHERE station_id = '900101' GROUP BY obs_date),
r AS (
  SELECT *, CAST(start_date AS DATE) AS d FROM rentals
  WHERE duration IS NOT NULL AND start_latitude IS NOT NULL AND start_longitude IS NOT NULL
    AND end_latitude IS NOT NULL AND end_longitude IS NOT NULL)
SELECT rental_id,
  CASE WHEN ('0x' || substr(md5(CAST(rental_id AS VARCHAR)), 1, 15))::BIGINT % 10 = 0
       THEN 'eval' ELSE 'train' END AS split,
  CAST(duration AS DOUBLE) AS duration, CAST(end_station_id AS VARCHAR) AS end_station_id,
  CAST(bike_id AS VARCHAR) AS bike_id, CAST(floor(epoch(start_date)) AS DOUBLE) AS ts,
  CAST(dayofweek(start_date) + 1 AS VARCHAR) AS day_of_week,
  CAST(start_station_id AS VARCHAR) AS start_station_id,
  start_latitude, start_longitude, end_latitude, end_longitude,
  2 * 6371010 * asin(sqrt(pow(sin((radians(end_latitude) - radians(start_latitude)) / 2), 2)
    + cos(radians(start_latitude)) * cos(radians(end_latitude))
      * pow(sin((radians(end_longitude) - radians(start_longitude)) / 2), 2))) AS euclidean,
  'POINT(' || {_short_sql('start_longitude')} || ' ' || {_short_sql('start_latitude')} || ')POINT('
    || {_short_sql('end_longitude')} || ' ' || {_short_sql('end_latitude')} || ')' AS loc_cross,
  w.prcp, w.max, w.min, w.temp, w.dewp
FROM r JOIN w ON r.d = w.obs_date
"""


# ---------------------------------------------------------------------------------
# Splits and drift


def rental_chronological_split(spark: SparkSession, root: str, fraction: float = 0.5) -> DataFrame:
    """'older' rentals up to the cut time holding ``fraction`` of rows, then 'newer'."""
    from featurework.operators.prepare import time_split
    r = read_table(spark, root, "rentals").select("rental_id", "start_date")
    return time_split(r, "start_date", fraction).select("rental_id", "start_date", "part")


def durations(spark: SparkSession, root: str) -> DataFrame:
    """(month 'YYYY-MM', duration) of rentals with a duration."""
    from featurework.functions.scalars import month_text
    return read_table(spark, root, "rentals").where(F.col("duration").isNotNull()) \
        .select(month_text("start_date").alias("month"),
                F.col("duration").cast("double").alias("duration"))


def _month_bounds(month: str):
    import datetime as dt
    y, m = int(month[:4]), int(month[5:7])
    start = dt.datetime(y, m, 1)
    end = dt.datetime(y + (m == 12), m % 12 + 1, 1)
    return start, end


def month_rows(spark: SparkSession, root: str, month: str) -> DataFrame:
    """Durations of rentals starting in ``month`` (a range filter Parquet can skip on)."""
    from featurework.functions.scalars import ntz_literal
    start, end = _month_bounds(month)
    return read_table(spark, root, "rentals").where(
        (F.col("start_date") >= ntz_literal(start)) & (F.col("start_date") < ntz_literal(end))
        & F.col("duration").isNotNull()).select(F.col("duration").cast("double").alias("duration"))


def js_between(old: DataFrame, new: DataFrame, col: str = "duration", bins: int = 10) -> float | None:
    """Base-2 JS divergence of ``col`` on the old version's 10 bins plus under/overflow."""
    from featurework.operators.profile import equal_width_bin, js_from_bin_counts
    lo_hi = old.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if lo_hi["lo"] is None:
        return None
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    b = equal_width_bin(F.col(col), lo, hi, bins).alias("bin")
    both = old.select(b, F.lit(1).alias("o"), F.lit(0).alias("n")) \
        .unionByName(new.select(b, F.lit(0).alias("o"), F.lit(1).alias("n")))
    counts = both.groupBy("bin").agg(F.sum("o").alias("n_old"), F.sum("n").alias("n_new")) \
        .withColumn("__k", F.lit(0))
    row = js_from_bin_counts(counts, ["__k"]).first()
    return row["js"] if row else None


def rental_drift_js(spark: SparkSession, root: str, old: str | None = None,
                    new: str | None = None, threshold: float = 0.01) -> DataFrame:
    """JS divergence of duration between two months and the drift decision.

    ``old`` may be 'none' (no baseline: js is null and drift is true).  Defaults:
    the first and the last month with rentals.
    """
    if old is None or new is None:
        span = durations(spark, root).agg(F.min("month").alias("a"), F.max("month").alias("b")).first()
        old, new = old or span["a"], new or span["b"]
    if old == "none":
        js = None
    else:
        js = js_between(month_rows(spark, root, old), month_rows(spark, root, new))
    drift = js is None or js >= threshold
    return spark.createDataFrame([(old, new, js, drift)],
                                 "old string, new string, js double, drift boolean")


def _shift_month(month: Column, k: int) -> Column:
    d = F.add_months(F.to_date(F.concat(month, F.lit("-01"))), k)
    return F.date_format(d, "yyyy-MM")


def monthly_statistics(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Per month: rows, min and max duration, and counts on the month's own bins."""
    from featurework.operators.profile import equal_width_bin_cols
    d = durations(spark, root)
    stats = d.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.min("duration").alias("lo"),
                                   F.max("duration").alias("hi"))
    # One row per month of the span.
    j = d.join(F.broadcast(stats), "month")
    hist = j.groupBy("month", equal_width_bin_cols(F.col("duration"), F.col("lo"), F.col("hi"), bins)
                     .alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return stats.join(hist.groupBy("month").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("histogram")), "month")


def rental_monthly_drift(spark: SparkSession, root: str, bins: int = 10,
                         threshold: float = 0.01) -> DataFrame:
    """Every month against the previous calendar month, in one pass over the rentals.

    Each duration is binned twice: on its own month's edges (as the baseline of the
    next month) and on the previous month's edges (as the new side of its own
    comparison).  Monthly statistics are saved for reuse as baselines.
    """
    from featurework.functions.scalars import month_text
    from featurework.operators.profile import equal_width_bin_cols, js_from_bin_counts
    stats_path = fresh_dir(spark, "rental-monthly-stats")
    monthly_statistics(spark, root, bins).write.mode("overwrite").parquet(stats_path)
    stats = spark.read.parquet(stats_path).select("month", "rows", "lo", "hi")
    months = read_table(spark, root, "rentals").select(month_text("start_date").alias("month")).distinct()
    d = durations(spark, root).withColumn("prev", _shift_month(F.col("month"), -1)) \
        .withColumn("next", _shift_month(F.col("month"), 1))
    own = F.broadcast(stats.select(F.col("month"), F.col("lo").alias("lo_own"), F.col("hi").alias("hi_own")))
    prev = F.broadcast(stats.select(F.col("month").alias("prev"), F.col("lo").alias("lo_prev"),
                                    F.col("hi").alias("hi_prev")))
    j = d.join(own, "month", "left").join(prev, "prev", "left")
    sides = F.array(
        F.struct(F.col("next").alias("pair"), F.lit("old").alias("side"),
                 equal_width_bin_cols(F.col("duration"), F.col("lo_own"), F.col("hi_own"), bins).alias("bin")),
        F.struct(F.col("month").alias("pair"), F.lit("new").alias("side"),
                 F.when(F.col("lo_prev").isNotNull(),
                        equal_width_bin_cols(F.col("duration"), F.col("lo_prev"), F.col("hi_prev"), bins))
                 .alias("bin")))
    tagged = j.select(F.inline(sides)).where(F.col("bin").isNotNull())
    counts = tagged.groupBy("pair", "bin").agg(F.count_if(F.col("side") == "old").alias("n_old"),
                                               F.count_if(F.col("side") == "new").alias("n_new"))
    js = js_from_bin_counts(counts, ["pair"])
    first = months.agg(F.min("month")).first()[0]
    cur = months.where(F.col("month") != F.lit(first)) \
        .withColumn("prev", _shift_month(F.col("month"), -1))
    out = cur.join(stats.select(F.col("month").alias("prev"), F.lit(True).alias("has_prev")), "prev", "left") \
        .join(stats.select("month", F.col("rows").alias("rows_new")), "month", "left") \
        .join(js.withColumnRenamed("pair", "month"), "month", "left")
    has_prev = F.coalesce(F.col("has_prev"), F.lit(False))
    jsv = F.when(has_prev, F.col("js"))
    return out.select(F.when(has_prev, F.col("prev")).otherwise(F.lit("none")).alias("old"),
                      F.col("month").alias("new"),
                      F.coalesce(F.col("rows_new"), F.lit(0)).cast("bigint").alias("rows_new"),
                      jsv.alias("js"), (jsv.isNull() | (jsv >= threshold)).alias("drift"))


# ---------------------------------------------------------------------------------
# Models over the training table

MODEL_NUMERIC = ["ts", "euclidean", "prcp", "max", "min", "temp", "dewp", "start_latitude",
                 "start_longitude", "end_latitude", "end_longitude"]
MODEL_CATEGORICAL = ["day_of_week_id", "start_station_num", "end_station_num"]


#: Columns of the examples whose ids the models read under another name.
MODEL_NAMES = {"day_of_week": "day_of_week_id", "start_station_id": "start_station_num",
               "end_station_id": "end_station_num"}


def chosen_inputs(include=None, exclude=()) -> tuple[list[str], list[str]]:
    """Numeric and categorical model inputs left by lists of example columns.

    Names that are not feature columns of the examples are an error, as a misspelt one would
    otherwise change nothing.
    """
    known = [*MODEL_NUMERIC, *MODEL_NAMES]
    unknown = sorted({*(include or ()), *exclude} - {*known})
    if unknown:
        raise ValueError(f"no such feature columns: {', '.join(unknown)}; there are {', '.join(known)}")
    left = {MODEL_NAMES.get(c, c) for c in known if (include is None or c in include) and c not in exclude}
    return [c for c in MODEL_NUMERIC if c in left], [c for c in MODEL_CATEGORICAL if c in left]


def model_inputs(df: DataFrame, keep=()) -> DataFrame:
    """Numbers with missing values as 0.0 (as in the files) and integer category ids."""
    return df.select(
        "rental_id", "split", "duration", *keep,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MODEL_NUMERIC],
        F.coalesce(F.col("day_of_week").try_cast("int"), F.lit(0)).alias("day_of_week_id"),
        F.coalesce(F.col("start_station_id").try_cast("int"), F.lit(0)).alias("start_station_num"),
        F.coalesce(F.col("end_station_id").try_cast("int"), F.lit(0)).alias("end_station_num"))


def rental_fit_line(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares duration on distance, with train and eval loss."""
    from featurework.operators.models import fit_line
    return fit_line(examples(spark, root), "euclidean", "duration")


# Stand-in linear duration model used for attributions.
LINEAR_INTERCEPT = 240.0
LINEAR_WEIGHTS = {"euclidean": 0.21, "temp": 4.0, "prcp": -30.0}


def rental_explain_local(spark: SparkSession, root: str) -> DataFrame:
    """Signed per-feature contributions of the linear model on eval rows, vs train means."""
    from featurework.operators.explain import linear_attributions
    ex = examples(spark, root)
    row = ex.where(F.col("split") == "train").agg(*[F.avg(f).alias(f) for f in LINEAR_WEIGHTS]).first()
    means = {f: row[f] for f in LINEAR_WEIGHTS}
    return linear_attributions(ex.where(F.col("split") == "eval"), "rental_id", LINEAR_WEIGHTS, means)


def rental_explain_global(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Mean |attribution| per feature over eval rows, top 10."""
    from featurework.operators.explain import importance
    return importance(rental_explain_local(spark, root), top)


CATEGORICAL_EXAMPLE_COLUMNS = ["start_station_id", "end_station_id", "bike_id", "day_of_week"]


def overridden_examples(spark: SparkSession, root: str) -> DataFrame:
    from featurework.operators.prepare import override_schema
    ex = examples(spark, root)
    overrides = {c: "string" for c in CATEGORICAL_EXAMPLE_COLUMNS}
    overrides["duration"] = "double"
    return override_schema(ex, overrides, target="duration", time_col="ts",
                           categorical=CATEGORICAL_EXAMPLE_COLUMNS)


def rental_schema_override(spark: SparkSession, root: str) -> DataFrame:
    """The overridden schema (type, nullable, role per column); roles saved with the data."""
    from featurework.operators.prepare import schema_table
    df = overridden_examples(spark, root)
    path = fresh_dir(spark, "rental-typed")
    df.write.mode("overwrite").parquet(path)
    saved = spark.read.parquet(path)
    rows = schema_table(df)
    roles = {f.name: f.metadata.get("role") for f in saved.schema.fields}
    rows = [(c, t, n, roles.get(c) or r) for c, t, n, r in rows]
    return spark.createDataFrame(rows, "column string, data_type string, nullable boolean, role string")


def rental_scoring_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each example (without split and duration) as a base64 JSON scoring request."""
    from featurework.functions.scalars import b64_json_request
    ex = examples(spark, root).drop("split", "duration")
    return ex.select("rental_id", b64_json_request(F.struct(*ex.columns)).alias("request"))


def rental_random_search(spark: SparkSession, root: str, max_trials: int = 20, repeats: int = 2,
                         seed: int = 0) -> DataFrame:
    """Random search of the duration model; one row per trial and repeat."""
    from featurework.operators import models as ml
    data = ml.training_rows(written(model_inputs(examples(spark, root)), "search-examples"))
    rows = ml.random_search(data.where(F.col("split") == "train"), data.where(F.col("split") == "eval"),
                            MODEL_NUMERIC, MODEL_CATEGORICAL, "duration", max_trials, repeats, seed)
    data.unpersist()
    return spark.createDataFrame(
        [(r["trial"], r["repeat"], r["num_hidden_layers"], float(r["learning_rate"]), r["hidden_size"],
          r["val_rmse"]) for r in rows],
        "trial int, repeat int, num_hidden_layers int, learning_rate double, hidden_size int, "
        "val_rmse double")


def rental_auto_train(spark: SparkSession, root: str, objective: str = "mae", budget: int = 10,
                      include=None, exclude=()) -> DataFrame:
    """Trials of automatic model choice; the chosen model is saved.

    ``include`` and ``exclude`` take feature columns by their names in the examples.
    """
    from featurework.operators import models as ml
    data = ml.training_rows(written(model_inputs(overridden_examples(spark, root)), "training-examples"))
    numeric, cats = chosen_inputs(include, exclude)
    trials, model = ml.auto_train(data.where(F.col("split") == "train"),
                                  data.where(F.col("split") == "eval"), numeric, cats, "duration",
                                  budget, objective)
    data.unpersist()
    model.write().overwrite().save(fresh_dir(spark, "rental-auto-model"))
    best = min((t for t in trials if t["objective"] is not None),
               key=lambda t: (t["objective"], t["trial"]))
    return spark.createDataFrame(
        [(t["trial"], t["kind"], t["objective"], t["trial"] == best["trial"]) for t in trials],
        "trial int, kind string, objective double, chosen boolean")


def duration_examples(spark: SparkSession, root: str) -> DataFrame:
    """Rentals with a duration joined to the day's weather (coordinates may be missing)."""
    return build_examples(read_table(spark, root, "rentals"), daily_weather(spark, root),
                          require_coords=False)


def bike_tune_refit_gate(spark: SparkSession, root: str, max_trials: int = 10, repeats: int = 2,
                         seed: int = 0, refit_epochs: int = 5, rmse_limit: float = 2000.0) -> DataFrame:
    """Random search, refit of the two best parameter sets, and a last-epoch RMSE gate."""
    from featurework.operators import models as ml
    out = fresh_dir(spark, "bike-tune")
    data = ml.training_rows(model_inputs(duration_examples(spark, root)))
    train, val = data.where(F.col("split") == "train"), data.where(F.col("split") == "eval")
    runs = ml.random_search(train, val, MODEL_NUMERIC, MODEL_CATEGORICAL, "duration", max_trials,
                            repeats, seed, staged=True)
    trials = spark.createDataFrame(
        [(r["trial"], r["repeat"], r["num_hidden_layers"], float(r["learning_rate"]),
          r["hidden_size"], r["best_val_mae"]) for r in runs],
        "trial int, repeat int, num_hidden_layers int, learning_rate double, hidden_size int, "
        "objective double")
    trials.write.mode("overwrite").parquet(f"{out}/trials")
    ranked = trials.groupBy("trial", "num_hidden_layers", "learning_rate", "hidden_size") \
        .agg(F.avg("objective").alias("score")).orderBy("score", "trial").limit(2).collect()
    def refit(rank, t):
        def task():
            params = ml.RegressorParams(t["num_hidden_layers"], t["learning_rate"], t["hidden_size"],
                                        refit_epochs)
            model = ml.fit_regressor(data, MODEL_NUMERIC, MODEL_CATEGORICAL, "duration", params, seed)
            model.write().overwrite().save(f"{out}/refit_{rank}")
            hist = ml.epoch_history(model, data, val, "duration", refit_epochs)
            hist.write.mode("overwrite").parquet(f"{out}/history_{rank}")
            last = {r["metric"]: r["value"] for r in spark.read.parquet(f"{out}/history_{rank}")
                    .where(F.col("epoch") == refit_epochs).collect()}
            rmse, mae = last.get("root_mean_squared_error"), last.get("mae")
            deploy = rmse is not None and rmse == rmse and rmse <= rmse_limit
            return (rank, t["num_hidden_layers"], t["learning_rate"], t["hidden_size"], rmse, mae, deploy)
        return task

    # The refits are independent: train them at the same time.
    rows = ml._parallel([refit(rank, t) for rank, t in enumerate(ranked, start=1)], len(ranked) or 1)
    data.unpersist()
    return spark.createDataFrame(rows, "rank int, num_hidden_layers int, learning_rate double, "
                                       "hidden_size int, final_rmse double, final_mae double, "
                                       "deploy boolean")


def tabular_auto_train_explain(spark: SparkSession, root: str, budget: int = 10,
                               mae_limit: float = 480.0, top: int = 10,
                               samples: int = 4) -> DataFrame:
    """Typed import, automatic model choice, test metrics, MAE gate and top importances.

    The newest 20% of examples by start time are the test set.  Importances are mean
    absolute sampled Shapley attributions over the test rows.
    """
    from featurework.operators import models as ml
    from featurework.operators.evaluate import regression_metrics
    from featurework.operators.explain import baseline_example, importance, sampled_shapley
    from featurework.operators.prepare import override_schema, time_split
    out = fresh_dir(spark, "tabular-auto")
    overrides = {c: "string" for c in CATEGORICAL_EXAMPLE_COLUMNS}
    overrides["duration"] = "double"
    typed = override_schema(duration_examples(spark, root), overrides, target="duration",
                            time_col="ts", categorical=CATEGORICAL_EXAMPLE_COLUMNS)
    typed.write.mode("overwrite").parquet(f"{out}/typed")
    typed = spark.read.parquet(f"{out}/typed")
    parts = time_split(typed, "ts", 0.8)
    data = ml.training_rows(model_inputs(parts, keep=["part"]))
    older = data.where(F.col("part") == "older")
    test = data.where(F.col("part") == "newer")
    trials, model = ml.auto_train(older.where(F.col("split") == "train"),
                                  older.where(F.col("split") == "eval"),
                                  MODEL_NUMERIC, MODEL_CATEGORICAL, "duration", budget)
    model.write().overwrite().save(f"{out}/model")
    scored = model.transform(test)
    metrics = regression_metrics(scored, "duration", "prediction")
    metrics.write.mode("overwrite").parquet(f"{out}/test_metrics")
    mae = spark.read.parquet(f"{out}/test_metrics").first()["mae"]
    spark.createDataFrame([(mae, mae is not None and mae <= mae_limit)], "mae double, deploy boolean") \
        .write.mode("overwrite").parquet(f"{out}/decision")
    feats = MODEL_NUMERIC + MODEL_CATEGORICAL
    base = baseline_example(older, MODEL_NUMERIC, MODEL_CATEGORICAL)
    attributions = sampled_shapley(model, test.select("rental_id", *feats), "rental_id", feats,
                                   base, samples=samples)
    result = importance(attributions, top)
    result.write.mode("overwrite").parquet(f"{out}/importance")
    data.unpersist()
    return spark.read.parquet(f"{out}/importance")


# ---------------------------------------------------------------------------------
# Reference SQL for splits, drift, the line fit and attributions.

RENTAL_CHRONOLOGICAL_SPLIT_SQL = """
WITH c AS (SELECT start_date, count(*) AS n FROM rentals GROUP BY 1),
cu AS (SELECT start_date, sum(n) OVER (ORDER BY start_date) AS cum, sum(n) OVER () AS tot FROM c),
cut AS (SELECT min(start_date) AS cut FROM cu WHERE cum >= ceil(0.5 * tot))
SELECT rental_id, start_date, CASE WHEN start_date <= cut THEN 'older' ELSE 'newer' END AS part
FROM rentals, cut
"""

_BIN_SQL = ("CASE WHEN d < lo THEN 0 WHEN d > hi THEN 11 WHEN hi = lo THEN 1 "
            "ELSE least(floor((d - lo) / ((hi - lo) / 10)) + 1, 10) END")
_JS_TERM_SQL = ("(CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END"
                " + CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END) / 2")

RENTAL_DRIFT_JS_SQL = f"""
WITH r AS (SELECT strftime(start_date, '%Y-%m') AS m, CAST(duration AS DOUBLE) AS d
           FROM rentals WHERE duration IS NOT NULL),
mm AS (SELECT min(m) AS o, max(m) AS nw FROM r),
e AS (SELECT min(d) AS lo, max(d) AS hi FROM r, mm WHERE m = o),
b AS (SELECT 'o' AS side, {_BIN_SQL} AS bin FROM r, mm, e WHERE m = o
      UNION ALL SELECT 'n', {_BIN_SQL} FROM r, mm, e WHERE m = nw),
c AS (SELECT bin, count(*) FILTER (WHERE side = 'o') AS no, count(*) FILTER (WHERE side = 'n') AS nn
      FROM b GROUP BY bin),
pq AS (SELECT no / sum(no) OVER () AS p, nn / sum(nn) OVER () AS q FROM c),
j AS (SELECT sum({_JS_TERM_SQL}) AS js FROM pq)
SELECT o AS old, nw AS new, js, js >= 0.01 AS drift FROM mm, j
"""

RENTAL_MONTHLY_DRIFT_SQL = f"""
WITH r AS (SELECT strftime(start_date, '%Y-%m') AS m, CAST(duration AS DOUBLE) AS d
           FROM rentals WHERE duration IS NOT NULL),
months AS (SELECT DISTINCT strftime(start_date, '%Y-%m') AS m FROM rentals),
st AS (SELECT m, min(d) AS lo, max(d) AS hi, count(*) AS n FROM r GROUP BY m),
pairs AS (SELECT m AS new, strftime(CAST(m || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS old
          FROM months WHERE m > (SELECT min(m) FROM months)),
b AS (
  SELECT p.new, 'o' AS side, {_BIN_SQL} AS bin
  FROM pairs p JOIN st s ON s.m = p.old JOIN r ON r.m = p.old
  UNION ALL
  SELECT p.new, 'n', {_BIN_SQL}
  FROM pairs p JOIN st s ON s.m = p.old JOIN r ON r.m = p.new),
c AS (SELECT new, bin, count(*) FILTER (WHERE side = 'o') AS no, count(*) FILTER (WHERE side = 'n') AS nn
      FROM b GROUP BY ALL),
pq AS (SELECT new, no / sum(no) OVER (PARTITION BY new) AS p, nn / sum(nn) OVER (PARTITION BY new) AS q
       FROM c),
j AS (SELECT new, sum({_JS_TERM_SQL}) AS js FROM pq GROUP BY new)
SELECT CASE WHEN s.m IS NULL THEN 'none' ELSE p.old END AS old, p.new,
  coalesce(sn.n, 0) AS rows_new, CASE WHEN s.m IS NOT NULL THEN j.js END AS js,
  s.m IS NULL OR j.js >= 0.01 AS drift
FROM pairs p LEFT JOIN st s ON s.m = p.old LEFT JOIN st sn ON sn.m = p.new LEFT JOIN j ON j.new = p.new
"""

RENTAL_FIT_LINE_SQL = f"""
WITH ex AS ({RENTAL_WEATHER_EXAMPLES_SQL}),
c AS (SELECT regr_slope(duration, euclidean) AS s, regr_intercept(duration, euclidean) AS i,
             count(*) AS n FROM ex WHERE split = 'train')
SELECT s AS slope, i AS intercept,
  avg(CASE WHEN split = 'train' THEN pow(duration - (s * euclidean + i), 2) END) AS train_loss,
  avg(CASE WHEN split = 'eval' THEN pow(duration - (s * euclidean + i), 2) END) AS eval_loss,
  n AS train_rows
FROM ex, c GROUP BY s, i, n
"""

RENTAL_EXPLAIN_LOCAL_SQL = f"""
WITH ex AS ({RENTAL_WEATHER_EXAMPLES_SQL}),
m AS (SELECT avg(euclidean) AS me, avg(temp) AS mt, avg(prcp) AS mp FROM ex WHERE split = 'train')
SELECT rental_id, 'euclidean' AS feature, coalesce(0.21 * (euclidean - me), 0) AS attribution
FROM ex, m WHERE split = 'eval'
UNION ALL SELECT rental_id, 'temp', coalesce(4.0 * (temp - mt), 0) FROM ex, m WHERE split = 'eval'
UNION ALL SELECT rental_id, 'prcp', coalesce(-30.0 * (prcp - mp), 0) FROM ex, m WHERE split = 'eval'
"""

RENTAL_EXPLAIN_GLOBAL_SQL = f"""
WITH a AS ({RENTAL_EXPLAIN_LOCAL_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg(abs(attribution)) DESC, feature DESC) AS INTEGER) AS rank,
  feature, avg(abs(attribution)) AS importance
FROM a GROUP BY feature ORDER BY rank LIMIT 10
"""

RENTAL_SPLIT_FILES_SQL = f"""
SELECT split AS file_set, rental_id, duration FROM ({RENTAL_WEATHER_EXAMPLES_SQL})
"""

RENTAL_JSON_INSTANCES_SQL = f"""
WITH ex AS ({RENTAL_WEATHER_EXAMPLES_SQL})
SELECT f.form, rental_id, start_station_id, day_of_week, euclidean, loc_cross, max
FROM ex, (VALUES ('lines'), ('instances')) f(form)
"""
