"""Jobs over tuning trials and training runs of the rental duration model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurework.operators import evaluate as ev
from featurework.operators import runs as rn
from featurework.session import fresh_dir, read_table

# Default deploy limits: validation RMSE and MAE of the duration model.
DEFAULT_LIMITS = {"val_root_mean_squared_error": 2000.0, "val_mae": 460.0}
# The last-epoch gate tests training RMSE and MAE only.
LAST_EPOCH_METRICS = ("root_mean_squared_error", "mae")
DEFAULT_LAST_EPOCH_LIMITS = {"root_mean_squared_error": 2000.0}


def runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "runs")


def run_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """Long rows (run, metric, epoch, value); runs whose history fails to parse are reported."""
    df = runs(spark, root)
    bad = df.where(rn.parse_history("history").isNull()).select("run_id", "history")
    bad.write.mode("overwrite").parquet(fresh_dir(spark, "unparsed-histories"))
    return rn.history_rows(df, "run_id", "history")


def run_param_rows(spark: SparkSession, root: str) -> DataFrame:
    """Long rows (run, param, value) of the parameters each run was trained with."""
    return rn.param_rows(runs(spark, root), "run_id", "params")


def run_best_checkpoint(spark: SparkSession, root: str, patience: int = 5) -> DataFrame:
    """Per run, the epoch of least validation loss and the early-stopping epoch."""
    h = rn.parse_history("history")
    b = rn.best_epoch(rn.metric(h, "val_loss"), patience)
    return runs(spark, root).select("run_id", b.alias("b")).where(F.col("b").isNotNull()) \
        .select("run_id", "b.best_epoch", F.col("b.best_value").alias("best_val_loss"),
                "b.stop_epoch")


def run_best_trials(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The n best trials per study by mean over runs of each run's least val_mae."""
    h = rn.parse_history("history")
    objective = F.array_min(rn.finite(rn.metric(h, "val_mae")))
    df = runs(spark, root).select("study_id", "trial_id", "params", objective.alias("objective"))
    return rn.best_trials(df, ["study_id"], "trial_id", "objective", "params", n) \
        .select("study_id", "rank", "trial_id", "score", "params")


def run_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest export of each model (greatest run_id on ties)."""
    return rn.latest(runs(spark, root), ["model_name"], "export_version", "run_id")


def run_gate_thresholds(spark: SparkSession, root: str,
                        limits: Mapping[str, float] | None = None) -> DataFrame:
    """Deploy decision per run from the last value of each metric against its limit."""
    limits = DEFAULT_LIMITS if limits is None else limits
    last = ev.last_values(rn.parse_history("history"))
    failed = ev.gate(last, limits)
    return runs(spark, root).select("run_id", failed.alias("failed")) \
        .select("run_id", (F.size("failed") == 0).alias("deploy"), "failed")


def run_gate_last_epoch(spark: SparkSession, root: str,
                        limits: Mapping[str, float] | None = None) -> DataFrame:
    """Deploy decision from the last epoch's training RMSE and MAE only."""
    limits = DEFAULT_LAST_EPOCH_LIMITS if limits is None else limits
    tested = {k: v for k, v in limits.items() if k in LAST_EPOCH_METRICS}
    last = ev.last_values(rn.parse_history("history"))
    return runs(spark, root).select("run_id", (F.size(ev.gate(last, tested)) == 0).alias("deploy"))


RUN_LATEST_VERSION_SQL = """
SELECT model_name, export_version, run_id FROM runs
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY export_version DESC, run_id DESC) = 1
"""

# The reference SQL reads NaN values as null: DuckDB's JSON reader rejects bare NaN, and
# every job here treats a NaN like a missing value (history rows map it back to NaN).
_RUNS_JSON_SQL = """
WITH j AS (
  SELECT *, CASE WHEN json_valid(replace(history, 'NaN', 'null'))
                 THEN replace(history, 'NaN', 'null') END AS hj FROM runs)
"""


def _metric_sql(name: str) -> str:
    return f"CAST(json_extract(hj, '$.{name}') AS DOUBLE[])"


RUN_BEST_TRIALS_SQL = _RUNS_JSON_SQL + f""",
o AS (SELECT study_id, trial_id, params,
        list_min(list_filter({_metric_sql('val_mae')}, lambda x: x IS NOT NULL)) AS obj FROM j),
t AS (SELECT study_id, trial_id, avg(obj) AS score, min(params) AS params
      FROM o WHERE obj IS NOT NULL GROUP BY ALL)
SELECT study_id, CAST(row_number() OVER (PARTITION BY study_id ORDER BY score, trial_id) AS INTEGER) AS rank,
  trial_id, score, params
FROM t QUALIFY rank <= 2
"""

RUN_GATE_THRESHOLDS_SQL = _RUNS_JSON_SQL + f""",
l AS (SELECT run_id, {_metric_sql('val_mae')}[-1] AS mae,
             {_metric_sql('val_root_mean_squared_error')}[-1] AS rmse FROM j),
f AS (SELECT run_id, list_filter([
        CASE WHEN mae IS NULL OR mae > 460 THEN 'val_mae' END,
        CASE WHEN rmse IS NULL OR rmse > 2000 THEN 'val_root_mean_squared_error' END],
        lambda x: x IS NOT NULL) AS failed FROM l)
SELECT run_id, len(failed) = 0 AS deploy, failed FROM f
"""

RUN_GATE_LAST_EPOCH_SQL = _RUNS_JSON_SQL + f"""
SELECT run_id, coalesce({_metric_sql('root_mean_squared_error')}[-1] <= 2000, false) AS deploy FROM j
"""

RUN_BEST_CHECKPOINT_SQL = _RUNS_JSON_SQL + f""",
v AS (SELECT run_id, {_metric_sql('val_loss')} AS v FROM j),
e AS (SELECT run_id, unnest(v) AS x, generate_subscripts(v, 1) AS ep, len(v) AS n FROM v WHERE v IS NOT NULL),
w AS (SELECT *, min(x) OVER (PARTITION BY run_id ORDER BY ep
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prevmin FROM e),
i AS (SELECT *, coalesce(max(CASE WHEN x IS NOT NULL AND (prevmin IS NULL OR x < prevmin) THEN ep END)
                 OVER (PARTITION BY run_id ORDER BY ep ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
               AS last_imp FROM w),
b AS (SELECT run_id, min(x) AS best, max(n) AS n FROM i GROUP BY run_id)
SELECT b.run_id, CAST(min(i.ep) FILTER (WHERE i.x = b.best) AS INTEGER) AS best_epoch,
  b.best AS best_val_loss,
  CAST(coalesce(min(i.ep) FILTER (WHERE i.ep - i.last_imp >= 5), b.n) AS INTEGER) AS stop_epoch
FROM b JOIN i USING (run_id) WHERE b.best IS NOT NULL GROUP BY b.run_id, b.best, b.n
"""

RUN_PARAM_ROWS_SQL = """
WITH p AS (SELECT run_id, CAST(params AS JSON) AS j FROM runs WHERE json_valid(params)),
k AS (SELECT run_id, j, unnest(json_keys(j)) AS param FROM p)
SELECT run_id, param, CAST(json_extract(j, '$."' || param || '"') AS DOUBLE) AS value FROM k
"""

RUN_HISTORY_ROWS_SQL = _RUNS_JSON_SQL + """,
k AS (SELECT run_id, hj, unnest(json_keys(hj)) AS metric FROM j WHERE hj IS NOT NULL),
a AS (SELECT run_id, metric, CAST(json_extract(hj, '$."' || metric || '"') AS DOUBLE[]) AS v FROM k),
u AS (SELECT run_id, metric, generate_subscripts(v, 1) AS epoch, unnest(v) AS value FROM a)
SELECT run_id, metric, CAST(epoch AS INTEGER) AS epoch, coalesce(value, 'NaN'::DOUBLE) AS value FROM u
"""
