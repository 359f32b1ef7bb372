"""Model quality metrics, sliced evaluation and deploy gates.

Every metric takes a scored table and an optional ``by`` list, so one job computes it
for many models or slices.  Ranking metrics first aggregate rows to one row per group
and distinct score (the map side combines repeated scores), so the ordered pass that
follows touches distinct scores only, never raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurework.operators.ordering import cumulative_sums
from featurework.session import shuffle_partitions

PROB_CLIP = 1e-15


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------------
# Regression


def regression_metrics(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """rows, mse, rmse, mae, r2, mape (percent, non-zero labels), rmsle per group.

    Only rows with both values count.  r2 is null when the label does not vary; rmsle
    is null when any prediction or label is negative.
    """
    y, p = F.col(label).cast("double"), F.col(pred).cast("double")
    e = df.where(y.isNotNull() & p.isNotNull()).select(
        *by, y.alias("__y"), p.alias("__p"), (p - y).alias("__e"))
    agg = e.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("__e") * F.col("__e")).alias("mse"),
        F.avg(F.abs("__e")).alias("mae"),
        F.sum(F.col("__e") * F.col("__e")).alias("__sse"),
        F.var_pop("__y").alias("__var"),
        F.avg(F.when(F.col("__y") != 0, F.abs("__e") / F.abs("__y"))).alias("__ape"),
        F.min(F.least("__p", "__y")).alias("__lo"),
        F.avg(F.pow(F.log1p(F.greatest("__p", F.lit(0.0))) - F.log1p(F.greatest("__y", F.lit(0.0))),
                    2)).alias("__msle"))
    return agg.select(
        *by, "rows", "mse", F.sqrt("mse").alias("rmse"), "mae",
        F.when(F.col("__var") == 0, F.lit(None).cast("double"))
        .otherwise(1 - F.col("__sse") / (F.col("__var") * F.col("rows"))).alias("r2"),
        (F.col("__ape") * 100).alias("mape"),
        F.when(F.col("__lo") < 0, F.lit(None).cast("double")).otherwise(F.sqrt("__msle"))
        .alias("rmsle"))


# ---------------------------------------------------------------------------------
# Binary classification


def score_counts(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct score with positive and negative counts."""
    y = F.col(label).cast("long")
    return df.groupBy(*by, F.col(score).alias("__s")).agg(
        F.sum(y).alias("__pos"), F.sum(1 - y).alias("__neg"))


def roc_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ROC area (trapezoid over distinct scores), average precision, n, mean label and
    mean score per group, from one row per group and distinct score.

    Scores are taken as thresholds in descending order (score >= t is positive), so
    tied scores form one step.  The running counts come from range-cut cumulative sums
    (``operators.ordering.cumulative_sums``), so a slice with many distinct scores is
    never ordered by a single task.  The areas are null when a class is absent.
    """
    cum = cumulative_sums(counts, by, "__s", ["__pos", "__neg"])
    # Rows scoring at or above this threshold: everything not strictly below it.
    tp = F.col("__total___pos") - F.col("__cum___pos") + F.col("__pos")
    fp = F.col("__total___neg") - F.col("__cum___neg") + F.col("__neg")
    steps = cum.select(
        *by, "__pos", "__neg", (F.col("__s") * (F.col("__pos") + F.col("__neg"))).alias("__sw"),
        (F.col("__neg") * (tp + (tp - F.col("__pos"))) / 2.0).alias("__area"),
        F.when(F.col("__pos") > 0, F.col("__pos") * tp / (tp + fp)).alias("__ap"))
    agg = steps.groupBy(*by).agg(
        F.sum("__pos").alias("__P"), F.sum("__neg").alias("__N"),
        F.sum("__area").alias("__area"), F.sum("__ap").alias("__ap"), F.sum("__sw").alias("__sw"))
    ok = (F.col("__P") > 0) & (F.col("__N") > 0)
    n = F.col("__P") + F.col("__N")
    return agg.select(
        *by,
        F.when(ok, F.col("__area") / (F.col("__P") * F.col("__N"))).alias("auc"),
        F.when(F.col("__P") > 0, F.coalesce(F.col("__ap"), F.lit(0.0)) / F.col("__P")).alias("pr_auc"),
        n.cast("long").alias("n"), (F.col("__P") / n).alias("mean_label"),
        (F.col("__sw") / n).alias("mean_score"))


def log_loss_col(label: str, score: str) -> Column:
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(PROB_CLIP)), F.lit(1 - PROB_CLIP))
    y = F.col(label).cast("double")
    return -(y * F.log(p) + (1 - y) * F.log(1 - p))


def _grouped(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Give an ungrouped table a constant group key so results join on a key."""
    if by:
        return df, list(by)
    return df.withColumn("__g", F.lit(0)), ["__g"]


def binary_metrics(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """rows, auc, pr_auc and log_loss per group."""
    df, g = _grouped(df, by)
    base = df.groupBy(*g).agg(F.count(F.lit(1)).alias("rows"),
                              F.avg(log_loss_col(label, score)).alias("log_loss"))
    roc = roc_from_counts(score_counts(df, label, score, g), g)
    return base.join(roc, on=g, how="left") \
        .select(*by, "rows", "auc", "pr_auc", "log_loss")


def threshold_index(score: Column, steps: int) -> Column:
    """Largest i in [0, steps] with score >= i / steps, -1 below 0.

    Compares against the double nearest ``i / steps``, exactly as a literal threshold
    would, so scores sitting on a threshold are never misplaced by rounding.
    """
    s = score.cast("double")
    c = F.floor(s * steps).cast("long")
    idx = F.when(s >= (c + 1) / float(steps), c + 1).when(s >= c / float(steps), c).otherwise(c - 1)
    return F.least(F.greatest(idx, F.lit(-1)), F.lit(steps))


def threshold_curve(df: DataFrame, label: str, score: str, by: Sequence[str] = (),
                    steps: int = 100, operating: float = 0.5) -> DataFrame:
    """Confusion counts, precision, recall and F1 at thresholds 0, 1/steps, ..., 1.

    ``chosen`` marks the first threshold >= ``operating``.
    """
    df, g = _grouped(df, by)
    keep, by = list(by), g
    y = F.col(label).cast("long")
    counts = df.groupBy(*by, threshold_index(F.col(score), steps).alias("__i")).agg(
        F.sum(y).alias("__pos"), F.sum(1 - y).alias("__neg"))
    grid = counts.select(*by).distinct() \
        .select(*by, F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("__i"))
    tot = counts.groupBy(*by).agg(F.sum("__pos").alias("__P"), F.sum("__neg").alias("__N"))
    # Rows with index >= i are predicted positive at threshold i.
    above = counts.select(*by, "__i", "__pos", "__neg")
    w = Window.partitionBy(*by).orderBy(F.col("__i").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dense = grid.join(above.where(F.col("__i") >= 0), on=[*by, "__i"], how="left") \
        .withColumn("tp", F.sum(F.coalesce("__pos", F.lit(0))).over(w).cast("long")) \
        .withColumn("fp", F.sum(F.coalesce("__neg", F.lit(0))).over(w).cast("long"))
    dense = dense.join(tot, on=list(by), how="inner")
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("__P") - tp, F.col("__N") - fp
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    out = dense.select(
        *keep, (F.col("__i") / float(steps)).alias("threshold"), "tp", "fp",
        tn.cast("long").alias("tn"), fn.cast("long").alias("fn"),
        precision.alias("precision"), recall.alias("recall"))
    first = int(-(-operating * steps // 1))
    f1 = F.when(F.col("precision").isNotNull() & F.col("recall").isNotNull()
                & ((F.col("precision") + F.col("recall")) > 0),
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1) \
        .withColumn("chosen", F.round(F.col("threshold") * steps) == first)


def operating_points(df: DataFrame, label: str, score: str, levels: Sequence[float],
                     by: Sequence[str] = ()) -> DataFrame:
    """The best recall at each required precision and the best precision at each required recall.

    Every distinct score is a threshold; rows with at least that score are predicted positive.  Of
    equally good thresholds the one with more of the required measure counts.  One row per group,
    ``given`` and ``level``, with nulls where no threshold reaches the level.
    """
    df, g = _grouped(df, by)
    running = cumulative_sums(score_counts(df, label, score, g), g, "__s", ["__pos", "__neg"])
    tp = F.col("__total___pos") - F.col("__cum___pos") + F.col("__pos")
    fp = F.col("__total___neg") - F.col("__cum___neg") + F.col("__neg")
    curve = running.select(*g, F.struct(F.col("__s").alias("threshold"), (tp / (tp + fp)).alias("precision"),
                                        F.try_divide(tp, "__total___pos").alias("recall")).alias("p"))
    wanted = [(given, best, float(level)) for given, best in (("precision", "recall"), ("recall", "precision")) for level in levels]
    # Without positive rows no recall exists, and no threshold is any good.
    points = curve.groupBy(*g).agg(*(
        F.max_by("p", F.when((F.col("p")[given] >= level) & F.col("p.recall").isNotNull(), F.struct(F.col("p")[best], F.col("p")[given])))
        .alias(f"p{i}") for i, (given, best, level) in enumerate(wanted)))
    rows = F.array(*(F.struct(F.lit(given).alias("given"), F.lit(level).alias("level"), F.col(f"p{i}").alias("p"))
                     for i, (given, _, level) in enumerate(wanted)))
    return points.select(*by, F.inline(rows)).select(*by, "given", "level", "p.threshold", "p.precision", "p.recall")


def calibration(df: DataFrame, label: str, score: str, by: Sequence[str] = (),
                bins: int = 10) -> DataFrame:
    """Count, mean score and mean label per equal-width score bucket (1 .. bins)."""
    b = (F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)) + 1).cast("int")
    agg = df.groupBy(*by, b.alias("bucket")).agg(
        F.count(F.lit(1)).alias("count"), F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("mean_label"))
    return agg.select(*by, "bucket", ((F.col("bucket") - 1) / float(bins)).alias("lower"),
                      (F.col("bucket") / float(bins)).alias("upper"),
                      "count", "mean_score", "mean_label")


# ---------------------------------------------------------------------------------
# Slices


@dataclass(frozen=True)
class Slice:
    """A slice: group by ``columns`` among rows where ``values`` hold.

    ``name`` defaults to the column list joined by ',' with fixed values appended as
    ``col=value`` (joined to the columns by '|').
    """
    columns: tuple[str, ...] = ()
    values: Mapping[str, object] = field(default_factory=dict)

    @property
    def name(self) -> str:
        fixed = ",".join(f"{k}={v}" for k, v in self.values.items())
        cols = ",".join(self.columns)
        if cols and fixed:
            return f"{cols}|{fixed}"
        return cols or fixed or "overall"

    def keys(self) -> list[Column]:
        """Slice value columns as text: grouped columns first, then fixed values."""
        vals = [F.col(c).cast("string") for c in self.columns]
        vals += [F.lit(str(v)) for v in self.values.values()]
        return vals

    def condition(self) -> Column | None:
        cond = None
        for k, v in self.values.items():
            c = F.col(k) == F.lit(v)
            cond = c if cond is None else cond & c
        return cond


def _slice_key_array(slices: Sequence[Slice], width: int) -> Column:
    """An array with one (slice, value_1, ...) struct per slice the row belongs to."""
    entries = []
    for s in slices:
        vals = s.keys()
        vals = vals + [F.lit(None).cast("string")] * (width - len(vals))
        st = F.struct(F.lit(s.name).alias("slice"),
                      *[v.alias(f"value_{i + 1}") for i, v in enumerate(vals)])
        cond = s.condition()
        entries.append(st if cond is None else F.when(cond, st))
    return F.filter(F.array(*entries), lambda x: x.isNotNull())


def explode_slices(df: DataFrame, slices: Sequence[Slice], width: int = 2) -> DataFrame:
    """One row per input row and slice it belongs to, with slice and value columns."""
    keyed = df.withColumn("__sk", F.explode(_slice_key_array(slices, width)))
    return keyed.select("*", *[F.col(f"__sk.{n}").alias(n)
                               for n in ["slice", *[f"value_{i + 1}" for i in range(width)]]]) \
        .drop("__sk")


def slice_keys(width: int = 2) -> list[str]:
    return ["slice", *[f"value_{i + 1}" for i in range(width)]]


def slice_score_counts(df: DataFrame, slices: Sequence[Slice], label: str, score: str,
                       by: Sequence[str] = (), width: int = 2) -> DataFrame:
    """(by..., slice, values..., __s, __pos, __neg): label counts per slice and score.

    Rows are first reduced to one row per group, slicing feature values and distinct
    score; slices are then expanded on that compact table, so the overall slice (every
    row) costs one row per distinct score and not one per input row.  The result can
    be summed across batches, which is how a stream keeps it current.
    """
    feats = sorted({c for s in slices for c in (*s.columns, *s.values.keys())})
    y = F.col(label).cast("long")
    compact = df.groupBy(*by, *feats, F.col(score).alias("__s")).agg(
        F.sum(y).alias("__pos"), F.sum(1 - y).alias("__neg"))
    # Each row becomes several.  With all shuffle partitions kept, every task's table of counts stays
    # small, also when nearly all scores differ.
    compact = compact.repartition(shuffle_partitions(df.sparkSession), "__s", *feats)
    keys = slice_keys(width)
    return explode_slices(compact, slices, width).groupBy(*by, *keys, "__s").agg(
        F.sum("__pos").alias("__pos"), F.sum("__neg").alias("__neg"))


def merged_score_counts(before: DataFrame, new: DataFrame, by: Sequence[str] = (), width: int = 2) -> DataFrame:
    """The sum of two ``slice_score_counts`` tables.

    Neither repeats a key, so rows are moved first and added up after, in small tasks.
    """
    keys = [*by, *slice_keys(width), "__s"]
    return before.unionByName(new).repartition(shuffle_partitions(new.sparkSession), *keys).groupBy(*keys).agg(
        F.sum("__pos").alias("__pos"), F.sum("__neg").alias("__neg"))


def metrics_from_counts(counts: DataFrame, by: Sequence[str] = (), width: int = 2) -> DataFrame:
    """n, mean_label, mean_score and ROC area per slice from ``slice_score_counts`` rows.

    One ordered pass over the distinct scores of each slice yields all four.
    """
    keys = slice_keys(width)
    return roc_from_counts(counts, [*by, *keys]) \
        .select(*by, *keys, "n", "mean_label", "mean_score", "auc")


def sliced_metrics(df: DataFrame, slices: Sequence[Slice], label: str, score: str,
                   by: Sequence[str] = (), width: int = 2) -> DataFrame:
    """n, mean_label, mean_score and ROC area for every slice in one job."""
    return metrics_from_counts(slice_score_counts(df, slices, label, score, by, width), by, width)


def custom_slice_metrics(df: DataFrame, slices: Sequence[Slice], metrics: Mapping[str, Column],
                         by: Sequence[str] = (), width: int = 2) -> DataFrame:
    """User aggregates per slice in long form: (by..., slice, values..., metric, value)."""
    keys = ["slice", *[f"value_{i + 1}" for i in range(width)]]
    wide = explode_slices(df, slices, width).groupBy(*by, *keys).agg(
        *[m.cast("double").alias(n) for n, m in metrics.items()])
    pairs = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value"))
                      for n in metrics])
    return wide.select(*by, *keys, F.inline(pairs))


def null_safe_full_join(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys`` where a null key matches a null key."""
    cond = [a[k].eqNullSafe(b[k]) for k in keys]
    j = a.alias("a").join(b.alias("b"), on=cond, how="full_outer")
    return j.select(*[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys],
                    *[F.col(f"a.{c}") for c in a.columns if c not in keys],
                    *[F.col(f"b.{c}") for c in b.columns if c not in keys])


def compare_runs(a: DataFrame, b: DataFrame, keys: Sequence[str],
                 metrics: Sequence[str]) -> DataFrame:
    """Line up two runs' metrics on the same slice keys (null-safe), with suffixes _a, _b."""
    ra = a.select(*keys, *[F.col(m).alias(f"{m}_a") for m in metrics])
    rb = b.select(*keys, *[F.col(m).alias(f"{m}_b") for m in metrics])
    return null_safe_full_join(ra, rb, keys)


# ---------------------------------------------------------------------------------
# Multiclass


def argmax_col(logits) -> Column:
    """0-based position of the largest value, the first one on ties."""
    a = _c(logits)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def cross_entropy_col(logits, label) -> Column:
    """ln(sum exp(logit)) - logit[label], computed stably in double."""
    a = F.transform(_c(logits), lambda x: x.cast("double"))
    m = F.array_max(a)
    lse = m + F.log(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
    return lse - F.get(a, _c(label))


def multiclass_metrics(df: DataFrame, label: str, logits: str, by: Sequence[str] = ()) -> DataFrame:
    """rows, arg-max accuracy and mean cross-entropy per group."""
    pred = argmax_col(logits)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((pred == F.col(label)).cast("double")).alias("accuracy"),
        F.avg(cross_entropy_col(logits, label)).alias("cross_entropy"))


def confusion(df: DataFrame, target: str, predicted: str, by: Sequence[str] = (),
              labels: str = "target", predicted_domain: Sequence[int] | None = None) -> DataFrame:
    """Dense (target, predicted, count) with zeros.

    Target labels are the distinct targets of each group.  Predicted labels are the same
    set (``labels='target'``; a prediction outside it is not listed), the union of
    targets and predictions (``'union'``), or a fixed ``predicted_domain``.
    """
    counts = df.groupBy(*by, F.col(target).alias("target"), F.col(predicted).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("count"))
    tgt = df.groupBy(*by).agg(F.array_sort(F.collect_set(target)).alias("__t"),
                              F.array_sort(F.collect_set(predicted)).alias("__p"))
    if predicted_domain is not None:
        pcol = F.array(*[F.lit(int(x)) for x in predicted_domain])
    elif labels == "union":
        pcol = F.array_union("__t", "__p")
    else:
        pcol = F.col("__t")
    grid = tgt.select(*by, F.explode(pcol if labels == "union" else F.col("__t")).alias("target"),
                      pcol.alias("__pc")) \
        .select(*by, "target", F.explode("__pc").alias("predicted"))
    return grid.join(counts, on=[*by, "target", "predicted"], how="left") \
        .select(*by, "target", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


# ---------------------------------------------------------------------------------
# Gates

ERROR_MARKERS = ("error", "mae", "loss")


def is_error_metric(name: str) -> bool:
    """Error metrics (lower is better) contain 'error', 'mae' or 'loss' in their name."""
    return any(m in name for m in ERROR_MARKERS)


def gate(metrics: Column, limits: Mapping[str, float]) -> Column:
    """Sorted names of the limits a run fails; ``metrics`` is a map of name to value.

    Error metrics fail above their limit, scores below it; equality passes.  A missing
    or NaN metric fails; an empty limit set fails nothing.
    """
    fails = []
    for name in sorted(limits):
        lim = float(limits[name])
        v = F.try_element_at(metrics, F.lit(name))
        bad = v.isNull() | F.isnan(v) | ((v > lim) if is_error_metric(name) else (v < lim))
        fails.append(F.when(bad, F.lit(name)))
    if not fails:
        return F.array().cast("array<string>")
    return F.filter(F.array(*fails), lambda x: x.isNotNull())


def last_values(history: Column) -> Column:
    """Map of metric name to the last element of its per-epoch array."""
    return F.transform_values(history, lambda k, arr: F.try_element_at(arr, F.lit(-1)))
