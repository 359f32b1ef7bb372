"""CSV reading and writing by position against a declared schema.

Text fields are never trimmed on the way in or out (Spark's CSV writer trims by
default; every writer here turns that off), so categories that start with a space
survive a round trip.  Lines that do not decode go to a quarantine table with a
reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_RANGE = {"int": (-(2 ** 31), 2 ** 31 - 1), "bigint": (-(2 ** 63), 2 ** 63 - 1)}


def read_csv(spark: SparkSession, paths, schema: T.StructType, header: bool = True,
             sep: str = ",", defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Read CSV files by position against ``schema``, skipping one header line per file.

    Empty fields read as null; ``defaults`` then fills them per column.
    """
    df = (spark.read.schema(schema).option("header", header).option("sep", sep)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("enforceSchema", True).option("mode", "PERMISSIVE")
          .csv(paths if isinstance(paths, str) else list(paths)))
    if defaults:
        df = df.select(*[F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c)
                         if c in defaults else F.col(c) for c in df.columns])
    return df


def write_csv(df: DataFrame, path: str, columns: Sequence[str], header: bool = True,
              sep: str = ",", list_sep: str = ";", shards: int | None = None) -> None:
    """Write ``columns`` in order; nulls and empty strings become empty fields.

    Array columns are joined with ``list_sep``.  Values are quoted only when they hold
    the separator, a quote or a line break.  ``shards`` fixes the file count.
    """
    types = dict(df.dtypes)
    cols = [F.array_join(F.col(c).cast("array<string>"), list_sep).alias(c)
            if types[c].startswith("array") else F.col(c) for c in columns]
    out = df.select(*cols)
    if shards:
        out = out.repartition(shards)
    (out.write.mode("overwrite").option("header", header).option("sep", sep)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").option("nullValue", "").csv(path))


# ---------------------------------------------------------------------------------
# Decoding raw lines


def _int_field(text: Column, kind: str) -> tuple[Column, Column]:
    """(value, ok) for an integer field: spaces around it ignored, empty is 0."""
    t = F.trim(text)
    lo, hi = _INT_RANGE[kind]
    well_formed = t.rlike(r"^-?[0-9]+$")
    as_dec = t.try_cast("decimal(38,0)")
    in_range = as_dec.between(F.lit(lo).cast("decimal(38,0)"), F.lit(hi).cast("decimal(38,0)"))
    empty = F.length(t) == 0
    ok = empty | (well_formed & F.coalesce(in_range, F.lit(False)))
    value = F.when(empty, F.lit(0).cast(kind)).otherwise(t.try_cast(kind))
    return value, ok


def _double_field(text: Column) -> tuple[Column, Column]:
    t = F.trim(text)
    empty = F.length(t) == 0
    v = t.try_cast("double")
    return F.when(empty, F.lit(0.0)).otherwise(v), empty | v.isNotNull()


def _bool_field(text: Column) -> tuple[Column, Column]:
    """Only the exact spellings 'True' and 'False' are booleans."""
    t = F.trim(text)
    ok = t.isin("True", "False") | (F.length(t) == 0)
    return F.when(t == "True", F.lit(True)).when(t == "False", F.lit(False)), ok


def decode_lines(df: DataFrame, line_col: str, fields: Sequence[tuple[str, str]],
                 sep: str = ",", keep: Sequence[str] = (),
                 required: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split raw lines on ``sep`` (no quoting) into typed fields, or quarantine them.

    ``fields`` lists (name, type) with type 'string', 'int', 'bigint', 'double' or
    'boolean'.  Strings are kept exactly; numbers ignore surrounding spaces and an
    empty number is 0.  Returns ``(good, bad)``; ``bad`` keeps ``keep`` columns, the
    line and a reason: 'field_count' first, then 'missing_value' for a blank ``required``
    field, 'bad_number' or 'bad_boolean', whichever field comes first.
    """
    parts = F.split(F.col(line_col), _regex_quote(sep), -1)
    staged = df.select(*keep, line_col, parts.alias("__f"))
    values, checks = [], []
    for i, (name, kind) in enumerate(fields):
        text = F.get(F.col("__f"), i)
        if name in required:
            checks.append(("missing_value", F.length(F.trim(text)) > 0))
        if kind == "string":
            values.append(text.alias(name))
            continue
        if kind in _INT_RANGE:
            v, ok = _int_field(text, kind)
            checks.append(("bad_number", ok))
        elif kind == "double":
            v, ok = _double_field(text)
            checks.append(("bad_number", ok))
        elif kind == "boolean":
            v, ok = _bool_field(text)
            checks.append(("bad_boolean", ok))
        else:
            raise ValueError(f"unsupported field type {kind}")
        values.append(v.alias(name))
    reason = F.when(F.size("__f") != len(fields), F.lit("field_count"))
    for label, ok in checks:
        reason = reason.when(~ok, F.lit(label))
    decoded = staged.select(*keep, line_col, *values, reason.alias("__reason"))
    good = decoded.where(F.col("__reason").isNull()).select(*keep, *[n for n, _ in fields])
    bad = decoded.where(F.col("__reason").isNotNull()) \
        .select(*keep, line_col, F.col("__reason").alias("reason"))
    return good, bad


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)


def parse_list(c, sep: str, dtype: str, shape: Sequence[int] | None = None) -> Column:
    """A struct (values, reason) from a field of ``sep``-joined numbers.

    An empty field is an empty list.  With a ``shape``, the count must equal the
    product of its dimensions, else values is null and reason is 'shape'; a token that
    is not a number gives 'bad_number'.
    """
    x = F.col(c) if isinstance(c, str) else c
    toks = F.when(F.length(F.coalesce(x, F.lit(""))) == 0, F.array().cast("array<string>")) \
        .otherwise(F.split(x, _regex_quote(sep), -1))
    vals = F.transform(toks, lambda t: F.trim(t).try_cast(dtype))
    bad_num = F.exists(vals, lambda v: v.isNull())
    reason = F.when(bad_num, F.lit("bad_number"))
    if shape is not None:
        n = 1
        for d in shape:
            n *= d
        reason = F.when(F.size(toks) != n, F.lit("shape")).otherwise(reason)
    return F.struct(F.when(reason.isNull(), vals).alias("values"), reason.alias("reason"))


def parse_sparse(index_col, value_col, size: int, sep: str = ";") -> Column:
    """A struct (vector, reason): pairs an index list with a value list.

    Lengths must agree ('length') and indices lie in ``[0, size)`` ('index'); tokens
    must be numbers ('bad_number').  Both lists empty give an empty vector.
    """
    idx = parse_list(index_col, sep, "int")
    val = parse_list(value_col, sep, "double")
    iv, vv = idx.getField("values"), val.getField("values")
    reason = F.when(idx.getField("reason").isNotNull() | val.getField("reason").isNotNull(),
                    F.lit("bad_number")) \
        .when(F.size(iv) != F.size(vv), F.lit("length")) \
        .when(F.exists(iv, lambda i: (i < 0) | (i >= size)), F.lit("index"))
    vec = F.struct(F.lit(size).alias("size"), iv.alias("indices"), vv.alias("values"))
    return F.struct(F.when(reason.isNull(), vec).alias("vector"), reason.alias("reason"))


def line_anomalies(lines: DataFrame, line: str, fields: Sequence[tuple[str, str]], by: str,
                   min_share: float = 1.0) -> DataFrame:
    """How raw lines break the contract of their columns, per file (``by``), column and kind of anomaly.

    'presence': too small a share of the lines has a value in a column; an empty or absent field has
    none, and spaces around a field don't count.  'type': a value of an 'int' column is no whole number
    of 32 bits.  'new_column': a field beyond the declared ones, named after its position.  ``lines``
    counts the lines concerned and ``share`` is their part of the file.
    """
    parts = F.transform(F.split(F.col(line), ",", -1), lambda x: F.trim(x))
    value = [F.get("__parts", i) for i in range(len(fields))]

    def found(feature: Column, anomaly: str) -> Column:
        return F.struct(feature.alias("feature"), F.lit(anomaly).alias("anomaly"))

    known = [F.when(F.coalesce(v, F.lit("")) == "", found(F.lit(name), "presence")) for (name, _), v in zip(fields, value)]
    known += [F.when((v != "") & ~(v.rlike("^-?[0-9]+$") & v.try_cast("int").isNotNull()), found(F.lit(name), "type"))
              for (name, kind), v in zip(fields, value) if kind == "int"]
    extra = F.when(F.size("__parts") > len(fields), F.transform(
        F.sequence(F.lit(len(fields) + 1), F.size("__parts")), lambda i: found(F.concat(F.lit("column_"), i.cast("string")), "new_column")))
    every = found(F.lit(None).cast("string"), "line")
    all_found = F.concat(F.array(every), F.filter(F.array(*known), lambda x: x.isNotNull()),
                         F.coalesce(extra, F.slice(F.array(every), 1, 0)))
    counts = lines.select(by, parts.alias("__parts")).select(by, F.inline(all_found)).groupBy(by, "feature", "anomaly") \
        .agg(F.count("*").alias("lines"))
    total = counts.where("anomaly = 'line'").select(by, F.col("lines").alias("__total"))
    filled = (F.col("__total") - F.col("lines")) / F.col("__total")
    return (counts.where("anomaly <> 'line'").join(F.broadcast(total), by)
            .where((F.col("anomaly") != "presence") | (filled < min_share))
            .select(by, "feature", "anomaly", "lines", (F.col("lines") / F.col("__total")).alias("share")))
