"""Census-income jobs: decoding raw lines, categorical encodings, crosses, batches,
round trips, training and scoring.

Raw lines are split on every ',' with the leading space of each field kept, exactly
as the source files are written; nothing is trimmed except around numbers.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurework.functions.hashing import cross, h, hash_bucket
from featurework.operators import evaluate as ev
from featurework.operators import features as fx
from featurework.operators import wide_deep as wd
from featurework.operators.ordering import ordered_index
from featurework.session import fresh_dir, read_table, written
from featurework.sources.csv import decode_lines, line_anomalies, read_csv, write_csv

# Fields of a census line in order, with their types.
FIELDS = [
    ("age", "int"), ("workclass", "string"), ("fnlwgt", "int"), ("education", "string"),
    ("education_num", "int"), ("marital_status", "string"), ("occupation", "string"),
    ("relationship", "string"), ("race", "string"), ("gender", "string"),
    ("capital_gain", "int"), ("capital_loss", "int"), ("hours_per_week", "int"),
    ("native_country", "string"), ("income_bracket", "string"),
]
FIELD_NAMES = [n for n, _ in FIELDS]
NUMERIC = ["age", "education_num", "capital_gain", "capital_loss", "hours_per_week"]

# Age bucket boundaries (left-closed).
AGE_BOUNDARIES = [18, 25, 30, 35, 40, 45, 50, 55, 60, 65]
# Fixed category lists, with the leading space the files carry.
GENDERS = [" Female", " Male"]
RACES = [" Group-A", " Group-B", " Group-C", " Group-D", " Other"]
RELATIONSHIPS = [" Wife", " Own-child", " Husband", " Not-in-family", " Other-relative",
                 " Unmarried"]
WORKCLASSES = [" Private", " Self-emp-own", " Self-emp-corp", " Gov-federal", " Gov-state",
               " Gov-local", " ?", " Unpaid", " Never-worked"]
INCOME_LABELS = [" <=50K", " >50K"]
HASH_BUCKETS = 100
CROSS_SIZES = {"cross_edu_occ": 10_000, "cross_age_race_occ": 1_000_000,
               "cross_country_occ": 10_000}
TRAIN_SUFFIX, EVAL_SUFFIX = "income.data", "income.test"

# Stand-in logistic model with fixed weights over three numeric columns.
FIXED_WEIGHTS = {"intercept": -8.5, "education_num": 0.33, "hours_per_week": 0.03,
                 "capital_gain": 0.0004}


def decoded(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined lines) of the census_lines table."""
    lines = read_table(spark, root, "census_lines")
    return decode_lines(lines, "line", FIELDS, keep=["file", "line_no"])


def parsed(spark: SparkSession, root: str) -> DataFrame:
    return decoded(spark, root)[0]


def census_parse_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every line with 15 fields and valid numbers."""
    return parsed(spark, root)


def census_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines that do not decode, with the reason; written beside the parsed rows."""
    good, bad = decoded(spark, root)
    out = fresh_dir(spark, "census-decode")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    good.write.mode("overwrite").parquet(f"{out}/parsed")
    return spark.read.parquet(f"{out}/quarantine")


def census_quarantine_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each file could not be decoded, by reason."""
    _, bad = decoded(spark, root)
    return bad.groupBy("file", "reason").agg(F.count("*").alias("lines"))


def census_file_validate(spark: SparkSession, root: str, min_share: float = 1.0) -> DataFrame:
    """Missing values, wrong types and unexpected columns of each delivered file, over all its lines."""
    return line_anomalies(read_table(spark, root, "census_lines"), "line", FIELDS, "file", min_share)


# ---------------------------------------------------------------------------------
# Encodings


def age_bucket():
    return fx.bucketize(F.col("age"), AGE_BOUNDARIES).cast("int")


def label_text():
    """income_bracket with one trailing '.' removed (eval files end labels with '.')."""
    return F.regexp_replace(F.col("income_bracket"), r"\.$", "")


def binary_label():
    """1 when the bracket, ignoring a trailing '.' and surrounding spaces, is '>50K'."""
    return (F.trim(F.regexp_replace(F.trim(F.col("income_bracket")), r"\.$", "")) == ">50K").cast("int")


def census_age_buckets(spark: SparkSession, root: str) -> DataFrame:
    return parsed(spark, root).select("file", "line_no", "age", age_bucket().alias("bucket"))


def vocab_ids(df: DataFrame) -> DataFrame:
    return df.select(
        "file", "line_no",
        fx.index_of("gender", GENDERS).alias("gender_id"),
        fx.index_of("race", RACES).alias("race_id"),
        fx.index_of("relationship", RELATIONSHIPS).alias("relationship_id"),
        fx.index_of("workclass", WORKCLASSES).alias("workclass_id"),
        fx.index_of(label_text(), INCOME_LABELS).alias("label_id"))


def census_vocab_index(spark: SparkSession, root: str) -> DataFrame:
    return vocab_ids(parsed(spark, root))


def census_hash_buckets(spark: SparkSession, root: str) -> DataFrame:
    return parsed(spark, root).select(
        "file", "line_no", hash_bucket("occupation", HASH_BUCKETS).alias("occupation_bucket"),
        hash_bucket("native_country", HASH_BUCKETS).alias("country_bucket"))


def crosses(df: DataFrame) -> list:
    ab = age_bucket().cast("string")
    return [
        cross([F.col("education"), F.col("occupation")], CROSS_SIZES["cross_edu_occ"])
        .alias("cross_edu_occ"),
        cross([ab, F.col("race"), F.col("occupation")], CROSS_SIZES["cross_age_race_occ"])
        .alias("cross_age_race_occ"),
        cross([F.col("native_country"), F.col("occupation")], CROSS_SIZES["cross_country_occ"])
        .alias("cross_country_occ")]


def census_feature_cross(spark: SparkSession, root: str) -> DataFrame:
    df = parsed(spark, root)
    return df.select("file", "line_no", *crosses(df))


def census_one_hot(spark: SparkSession, root: str) -> DataFrame:
    ids = vocab_ids(parsed(spark, root))
    return ids.select("file", "line_no",
                      fx.one_hot("gender_id", len(GENDERS)).alias("gender_vec"),
                      fx.one_hot("race_id", len(RACES)).alias("race_vec"),
                      fx.one_hot("relationship_id", len(RELATIONSHIPS)).alias("relationship_vec"),
                      fx.one_hot("workclass_id", len(WORKCLASSES)).alias("workclass_vec"))


def census_embedding_lookup(spark: SparkSession, root: str, width: int = 8) -> DataFrame:
    """Dense 8-wide vectors for occupation buckets from a supplied (hashed) table."""
    df = parsed(spark, root).select(
        "file", "line_no", hash_bucket("occupation", HASH_BUCKETS).alias("occupation_bucket"))
    table = fx.hashed_embedding_table(spark, HASH_BUCKETS, width)
    return fx.embed(df, "occupation_bucket", table, "embedding", width)


def encoded(df: DataFrame) -> DataFrame:
    """All model inputs: numbers, ids (shifted so 'absent' is 0), buckets and crosses."""
    ids = [fx.index_of(c, values) + 1 for c, values in
           (("gender", GENDERS), ("race", RACES), ("relationship", RELATIONSHIPS),
            ("workclass", WORKCLASSES))]
    return df.select(
        "file", "line_no", binary_label().alias("label"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        ids[0].alias("gender_id"), ids[1].alias("race_id"), ids[2].alias("relationship_id"),
        ids[3].alias("workclass_id"),
        hash_bucket("occupation", HASH_BUCKETS).alias("occupation_bucket"),
        hash_bucket("native_country", HASH_BUCKETS).alias("country_bucket"),
        hash_bucket("education", HASH_BUCKETS).alias("education_bucket"),
        hash_bucket("marital_status", HASH_BUCKETS).alias("marital_bucket"),
        age_bucket().alias("age_bucket"), *crosses(df))


ID_INPUTS = ["gender_id", "race_id", "relationship_id", "workclass_id", "occupation_bucket",
             "country_bucket", "education_bucket", "marital_bucket", "age_bucket"]
CATEGORICAL_INPUTS = [*ID_INPUTS, *CROSS_SIZES]


# Width of each categorical input in the wide vector (ids are shifted by one).
WIDE_SIZES = {"gender_id": len(GENDERS) + 1, "race_id": len(RACES) + 1,
              "relationship_id": len(RELATIONSHIPS) + 1, "workclass_id": len(WORKCLASSES) + 1,
              "occupation_bucket": HASH_BUCKETS, "country_bucket": HASH_BUCKETS,
              "education_bucket": HASH_BUCKETS, "marital_bucket": HASH_BUCKETS,
              "age_bucket": len(AGE_BOUNDARIES) + 1, **CROSS_SIZES}


def census_assemble_features(spark: SparkSession, root: str, width: int = 8) -> DataFrame:
    """Wide and deep input vectors of the income classifier.

    wide: a sparse indicator vector (size, indices, values) over the one-hot ids,
    buckets and crosses laid end to end; deep: the numbers followed by the embedded
    occupation bucket.
    """
    enc = encoded(parsed(spark, root))
    offset, idx = 0, []
    for c in CATEGORICAL_INPUTS:
        idx.append((F.lit(offset) + F.col(c)).cast("int"))
        offset += WIDE_SIZES[c]
    wide = F.struct(F.lit(offset).alias("size"), F.array(*idx).alias("indices"),
                    F.array_repeat(F.lit(1.0), len(idx)).alias("values"))
    table = fx.hashed_embedding_table(spark, HASH_BUCKETS, width)
    deep = fx.embed(enc, "occupation_bucket", table, "__emb", width)
    return deep.select("file", "line_no", wide.alias("wide"),
                       F.concat(F.array(*[F.col(c) for c in NUMERIC]), F.col("__emb")).alias("deep"))


def census_select_features(spark: SparkSession, root: str, include=None, exclude=()) -> DataFrame:
    """The label and chosen feature columns; fnlwgt is always dropped."""
    df = parsed(spark, root).withColumn("label", binary_label())
    cols = [c for c in FIELD_NAMES if c not in ("fnlwgt", "income_bracket")]
    feats = [c for c in cols if (include is None or c in include) and c not in exclude]
    return df.select("file", "line_no", *feats, "label")


# ---------------------------------------------------------------------------------
# Batches and round trips


def census_epoch_batches(spark: SparkSession, root: str, size: int = 200, epochs: int = 1,
                         seed: int = 0, take: int | None = None) -> DataFrame:
    """Rows of the train file per epoch in seeded order, numbered into batches."""
    train = parsed(spark, root).where(F.col("file").endswith(TRAIN_SUFFIX)).select("line_no")
    rows = train.select("line_no", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    key = F.concat(F.lit(f"{seed}:"), F.col("epoch").cast("string"), F.lit(":"),
                   F.col("line_no").cast("string"))
    rows = rows.withColumn("__h", h(key))
    n = train.count()
    wanted = None if take is None else F.lit(take * size) - F.col("epoch") * n
    numbered = ordered_index(rows, "__h", ["line_no"], partition_by=["epoch"], out="__i", below=wanted)
    out = numbered.select(F.col("epoch").cast("int"), "line_no",
                          (F.col("epoch") * F.lit(n) + F.col("__i")).cast("bigint").alias("position"))
    out = out.withColumn("batch", F.floor(F.col("position") / size).cast("bigint"))
    if take is not None:
        out = out.where(F.col("batch") < take)
    return out.select("epoch", "batch", "position", "line_no")


ROUND_TRIP_SCHEMA = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(n, T.IntegerType() if k == "int" else T.StringType()) for n, k in FIELDS])


def census_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write parsed rows as header-less CSV and read them back by position."""
    rows = parsed(spark, root)
    path = fresh_dir(spark, "census-csv")
    write_csv(rows, path, ROUND_TRIP_SCHEMA.fieldNames(), header=False)
    defaults = {n: (0 if k == "int" else "") for n, k in FIELDS}
    back = read_csv(spark, path, ROUND_TRIP_SCHEMA, header=False, defaults=defaults)
    return back.select("file", "line_no", "age", "workclass", "education", "occupation",
                       "hours_per_week", "income_bracket")


# ---------------------------------------------------------------------------------
# Scoring and training


def save_fixed_model(spark: SparkSession, path: str) -> None:
    """The fixed weights, and the transform from parsed rows to the vector they apply to."""
    inputs = [c for c in FIXED_WEIGHTS if c != "intercept"]
    PipelineModel([VectorAssembler(inputCols=inputs, outputCol="features")]).write().save(f"{path}/transform")
    spark.createDataFrame([(json.dumps(FIXED_WEIGHTS),)], "weights string").coalesce(1) \
        .write.text(f"{path}/weights")


def load_fixed_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    return PipelineModel.load(f"{path}/transform"), json.loads(spark.read.text(f"{path}/weights").first()[0])


def census_batch_score(spark: SparkSession, root: str) -> DataFrame:
    """Class id, logit and probabilities from a saved transform and logistic model."""
    path = fresh_dir(spark, "census-fixed-model")
    save_fixed_model(spark, path)
    transform, weights = load_fixed_model(spark, path)
    df = transform.transform(parsed(spark, root)).withColumn("features", vector_to_array("features"))
    logit = F.lit(weights["intercept"])
    for i, c in enumerate(transform.stages[-1].getInputCols()):
        logit = logit + F.lit(weights[c]) * F.col("features")[i]
    p = 1 / (1 + F.exp(-logit))
    return df.select("file", "line_no", F.when(p > 0.5, 1).otherwise(0).alias("class_id"),
                     logit.alias("logit"), F.array(1 - p, p).alias("probabilities"))


def income_layout() -> wd.Layout:
    """Linear weights for single values and crosses; interactions of single values and numbers."""
    single = [c for c in ID_INPUTS if c != "age_bucket"]
    return wd.Layout(ids=WIDE_SIZES, wide=[*(c for c in ID_INPUTS if c != "race_id"), *CROSS_SIZES], deep=single,
                     numbers=NUMERIC, rate=0.05, penalty=1e-4)


def scored_eval_lines(spark: SparkSession, root: str, epochs: int = 8) -> tuple[DataFrame, str]:
    """Valid eval lines with the logits of both parts of a classifier trained on the train lines.

    The model is saved with its features; lines that can't be decoded are set aside next to it.
    """
    out = fresh_dir(spark, "census-train")
    good, bad = decoded(spark, root)
    bad.write.parquet(f"{out}/quarantine")
    rows = written(encoded(good).withColumn("key", F.concat_ws(":", "file", "line_no")), "census-rows")
    train = rows.where(F.col("file").endswith(TRAIN_SUFFIX))
    wd.train(train, "key", "label", wd.untrained(train, income_layout(), "label"), epochs).save(spark, f"{out}/model")
    logits = wd.load(spark, f"{out}/model").parts()
    scored = rows.where(F.col("file").endswith(EVAL_SUFFIX)).select("file", "line_no", "label", logits.alias("logits"))
    logit = F.col("logits.wide") + F.col("logits.deep")
    return scored.select("file", "line_no", "label", F.col("logits.wide").alias("wide_logit"),
                         F.col("logits.deep").alias("deep_logit"), (1 / (1 + F.exp(-logit))).alias("probability")), out


def census_wide_deep_parts(spark: SparkSession, root: str) -> DataFrame:
    """What the linear part and the interaction part add to each income prediction."""
    return scored_eval_lines(spark, root)[0]


def census_wide_deep_train_score(spark: SparkSession, root: str) -> DataFrame:
    """Train on the train file, score every valid eval line."""
    scored, out = scored_eval_lines(spark, root)
    result = scored.select("file", "line_no", "label", "probability",
                           (F.col("probability") >= 0.5).cast("int").alias("predicted_class"))
    result.write.mode("overwrite").parquet(f"{out}/scores")
    result = spark.read.parquet(f"{out}/scores")
    accuracy = result.agg(F.avg((F.col("predicted_class") == F.col("label")).cast("double"))).first()[0]
    quality = ev.binary_metrics(result, "label", "probability").select(
        "rows", "auc", F.lit(accuracy).cast("double").alias("accuracy"))
    quality.write.mode("overwrite").parquet(f"{out}/quality")
    return result


def census_train_binary(spark: SparkSession, root: str) -> DataFrame:
    """Eval quality of the income classifier: rows, accuracy, auc, log_loss."""
    scored, out = scored_eval_lines(spark, root)
    # Score the eval rows once; every metric reads the written scores.
    scored.select(F.col("label").cast("int").alias("label"), "probability") \
        .write.mode("overwrite").parquet(f"{out}/scores")
    s = spark.read.parquet(f"{out}/scores") \
        .withColumn("hit", ((F.col("probability") >= 0.5).cast("int") == F.col("label")).cast("double"))
    row = ev.binary_metrics(s, "label", "probability").first()
    accuracy = s.agg(F.avg("hit")).first()[0]
    data = [("rows", float(row["rows"])), ("accuracy", accuracy), ("auc", row["auc"]),
            ("log_loss", row["log_loss"])]
    return spark.createDataFrame(data, "metric string, value double")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables registered as views under their names.

_NUMBER_FIELDS = [1, 3, 5, 11, 12, 13]  # 1-based positions of the numeric fields


def _num_sql(i: int) -> str:
    return f"CAST(CASE WHEN trim(p[{i}]) = '' THEN 0 ELSE CAST(trim(p[{i}]) AS INTEGER) END AS INTEGER)"


_NUMBERS_OK_SQL = " AND ".join(
    f"(trim(p[{i}]) = '' OR (regexp_full_match(trim(p[{i}]), '-?[0-9]+') "
    f"AND TRY_CAST(trim(p[{i}]) AS HUGEINT) BETWEEN -2147483648 AND 2147483647))"
    for i in _NUMBER_FIELDS)

_PARSED_SQL = f"""
WITH f AS (SELECT file, line_no, line, string_split(line, ',') AS p FROM census_lines),
ok AS (SELECT * FROM f WHERE len(p) = 15 AND {_NUMBERS_OK_SQL}),
c AS (
  SELECT file, line_no, {_num_sql(1)} AS age, p[2] AS workclass, {_num_sql(3)} AS fnlwgt,
    p[4] AS education, {_num_sql(5)} AS education_num, p[6] AS marital_status,
    p[7] AS occupation, p[8] AS relationship, p[9] AS race, p[10] AS gender,
    {_num_sql(11)} AS capital_gain, {_num_sql(12)} AS capital_loss,
    {_num_sql(13)} AS hours_per_week, p[14] AS native_country, p[15] AS income_bracket
  FROM ok)
"""

CENSUS_AGE_BUCKETS_SQL = _PARSED_SQL + """
SELECT file, line_no, age,
  CAST(len(list_filter([18, 25, 30, 35, 40, 45, 50, 55, 60, 65], b -> b <= age)) AS INTEGER) AS bucket
FROM c
""".replace("b -> b <= age", "lambda b: b <= age")

CENSUS_HASH_BUCKETS_SQL = _PARSED_SQL + """
SELECT file, line_no,
  CAST(('0x' || substr(md5(occupation), 1, 15))::BIGINT % 100 AS INTEGER) AS occupation_bucket,
  CAST(('0x' || substr(md5(native_country), 1, 15))::BIGINT % 100 AS INTEGER) AS country_bucket
FROM c
"""

CENSUS_FEATURE_CROSS_SQL = _PARSED_SQL + """,
a AS (SELECT *, CAST(len(list_filter([18, 25, 30, 35, 40, 45, 50, 55, 60, 65], lambda b: b <= age)) AS VARCHAR) AS ab FROM c)
SELECT file, line_no,
  CAST(('0x' || substr(md5(length(education) || ':' || education || length(occupation) || ':' || occupation), 1, 15))::BIGINT % 10000 AS INTEGER) AS cross_edu_occ,
  CAST(('0x' || substr(md5(length(ab) || ':' || ab || length(race) || ':' || race || length(occupation) || ':' || occupation), 1, 15))::BIGINT % 1000000 AS INTEGER) AS cross_age_race_occ,
  CAST(('0x' || substr(md5(length(native_country) || ':' || native_country || length(occupation) || ':' || occupation), 1, 15))::BIGINT % 10000 AS INTEGER) AS cross_country_occ
FROM a
"""

CENSUS_VOCAB_INDEX_SQL = _PARSED_SQL + """
SELECT file, line_no,
  CAST(coalesce(list_position([' Female', ' Male'], gender), 0) - 1 AS INTEGER) AS gender_id,
  CAST(coalesce(list_position([' Group-A', ' Group-B', ' Group-C', ' Group-D', ' Other'], race), 0) - 1 AS INTEGER) AS race_id,
  CAST(coalesce(list_position([' Wife', ' Own-child', ' Husband', ' Not-in-family', ' Other-relative', ' Unmarried'], relationship), 0) - 1 AS INTEGER) AS relationship_id,
  CAST(coalesce(list_position([' Private', ' Self-emp-own', ' Self-emp-corp', ' Gov-federal', ' Gov-state', ' Gov-local', ' ?', ' Unpaid', ' Never-worked'], workclass), 0) - 1 AS INTEGER) AS workclass_id,
  CAST(coalesce(list_position([' <=50K', ' >50K'], regexp_replace(income_bracket, '\\.$', '')), 0) - 1 AS INTEGER) AS label_id
FROM c
"""

CENSUS_PARSE_DEFAULTS_SQL = _PARSED_SQL + "SELECT * FROM c"

CENSUS_QUARANTINE_SQL = f"""
WITH f AS (SELECT file, line_no, line, string_split(line, ',') AS p FROM census_lines)
SELECT file, line_no, line,
  CASE WHEN len(p) <> 15 THEN 'field_count' ELSE 'bad_number' END AS reason
FROM f WHERE len(p) <> 15 OR NOT ({_NUMBERS_OK_SQL})
"""

CENSUS_QUARANTINE_COUNTS_SQL = f"SELECT file, reason, count(*) AS lines FROM ({CENSUS_QUARANTINE_SQL}) GROUP BY ALL"

CENSUS_ONE_HOT_SQL = f"""
WITH ids AS ({CENSUS_VOCAB_INDEX_SQL})
SELECT file, line_no,
  list_transform(range(0, 2), lambda i: CASE WHEN i = gender_id THEN 1.0 ELSE 0.0 END) AS gender_vec,
  list_transform(range(0, 5), lambda i: CASE WHEN i = race_id THEN 1.0 ELSE 0.0 END) AS race_vec,
  list_transform(range(0, 6), lambda i: CASE WHEN i = relationship_id THEN 1.0 ELSE 0.0 END) AS relationship_vec,
  list_transform(range(0, 9), lambda i: CASE WHEN i = workclass_id THEN 1.0 ELSE 0.0 END) AS workclass_vec
FROM ids
"""

CENSUS_SELECT_FEATURES_SQL = _PARSED_SQL + """
SELECT file, line_no, age, workclass, education, education_num, marital_status, occupation,
  relationship, race, gender, capital_gain, capital_loss, hours_per_week, native_country,
  CAST(trim(regexp_replace(trim(income_bracket), '\\.$', '')) = '>50K' AS INTEGER) AS label
FROM c
"""

CENSUS_BATCH_SCORE_SQL = _PARSED_SQL + """,
s AS (SELECT file, line_no, -8.5::DOUBLE + 0.33::DOUBLE * education_num
             + 0.03::DOUBLE * hours_per_week + 0.0004::DOUBLE * capital_gain AS logit FROM c)
SELECT file, line_no, CAST(CASE WHEN 1 / (1 + exp(-logit)) > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS class_id,
  logit, [1 - 1 / (1 + exp(-logit)), 1 / (1 + exp(-logit))] AS probabilities
FROM s
"""

CENSUS_EPOCH_BATCHES_SQL = _PARSED_SQL + """,
t AS (SELECT line_no FROM c WHERE suffix(file, 'income.data')),
n AS (SELECT count(*) AS n FROM t),
o AS (SELECT line_no, row_number() OVER (
        ORDER BY ('0x' || substr(md5('0:0:' || CAST(line_no AS VARCHAR)), 1, 15))::BIGINT, line_no) - 1 AS i
      FROM t)
SELECT 0 AS epoch, CAST((0 * n + i) // 200 AS BIGINT) AS batch, CAST(0 * n + i AS BIGINT) AS position, line_no
FROM o, n
"""

CENSUS_CSV_ROUND_TRIP_SQL = _PARSED_SQL + """
SELECT file, line_no, age, workclass, education, occupation, hours_per_week, income_bracket FROM c
"""

_OCC_BUCKET_SQL = "CAST(('0x' || substr(md5(occupation), 1, 15))::BIGINT % 100 AS INTEGER)"


def _embedding_sql(id_sql: str, width: int = 8, seed: int = 0) -> str:
    return (f"list_transform(range(0, {width}), lambda j: "
            f"(('0x' || substr(md5('{seed}:' || CAST({id_sql} AS VARCHAR) || ':' || CAST(j AS VARCHAR)), 1, 15))"
            f"::BIGINT % 2000001) / 1000000.0 - 1.0)")


CENSUS_EMBEDDING_LOOKUP_SQL = _PARSED_SQL + f"""
SELECT file, line_no, {_OCC_BUCKET_SQL} AS occupation_bucket,
  {_embedding_sql(_OCC_BUCKET_SQL)} AS embedding
FROM c
"""


def _assemble_sql() -> str:
    def h100(col):
        return f"CAST(('0x' || substr(md5({col}), 1, 15))::BIGINT % 100 AS INTEGER)"

    def pos(col, values):
        lst = "[" + ", ".join(f"'{v}'" for v in values) + "]"
        return f"coalesce(list_position({lst}, {col}), 0)"

    def crossed(parts, n):
        text = " || ".join(f"length({p}) || ':' || {p}" for p in parts)
        return f"(('0x' || substr(md5({text}), 1, 15))::BIGINT % {n})"

    ab = f"CAST(len(list_filter({AGE_BOUNDARIES}, lambda b: b <= age)) AS VARCHAR)"
    ids = {
        "gender_id": pos("gender", GENDERS), "race_id": pos("race", RACES),
        "relationship_id": pos("relationship", RELATIONSHIPS),
        "workclass_id": pos("workclass", WORKCLASSES),
        "occupation_bucket": h100("occupation"), "country_bucket": h100("native_country"),
        "education_bucket": h100("education"), "marital_bucket": h100("marital_status"),
        "age_bucket": f"len(list_filter({AGE_BOUNDARIES}, lambda b: b <= age))",
        "cross_edu_occ": crossed(["education", "occupation"], CROSS_SIZES["cross_edu_occ"]),
        "cross_age_race_occ": crossed([ab, "race", "occupation"], CROSS_SIZES["cross_age_race_occ"]),
        "cross_country_occ": crossed(["native_country", "occupation"], CROSS_SIZES["cross_country_occ"]),
    }
    offset, idx = 0, []
    for c in CATEGORICAL_INPUTS:
        idx.append(f"CAST({offset} + {ids[c]} AS INTEGER)")
        offset += WIDE_SIZES[c]
    numbers = ", ".join(f"CAST({c} AS DOUBLE)" for c in NUMERIC)
    return _PARSED_SQL + f"""
SELECT file, line_no,
  {{'size': {offset}, 'indices': [{", ".join(idx)}], 'values': [{", ".join(["1.0::DOUBLE"] * len(idx))}]}} AS wide,
  list_concat([{numbers}], {_embedding_sql(_OCC_BUCKET_SQL)}) AS deep
FROM c
"""


CENSUS_ASSEMBLE_FEATURES_SQL = _assemble_sql()

_NUMERIC_NAMES = ", ".join(f"'{n}'" for n, kind in FIELDS if kind == "int")
CENSUS_FILE_VALIDATE_SQL = f"""
WITH l AS (SELECT file, line_no, string_split(line, ',') AS p FROM census_lines),
n AS (SELECT file, count(*) AS total FROM l GROUP BY file),
f AS (SELECT file, line_no, unnest({FIELD_NAMES}) AS feature, unnest(range(1, 16)) AS i, p FROM l),
v AS (SELECT file, feature, coalesce(trim(p[i], ' '), '') AS v FROM f),
a AS (
  SELECT file, feature, 'presence' AS anomaly FROM v WHERE v = ''
  UNION ALL SELECT file, feature, 'type' FROM v WHERE v <> '' AND feature IN ({_NUMERIC_NAMES})
    AND NOT (regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL)
  UNION ALL SELECT file, 'column_' || unnest(range(16, len(p) + 1)), 'new_column' FROM l)
SELECT file, feature, anomaly, count(*) AS lines, count(*) / any_value(total) AS share FROM a JOIN n USING (file) GROUP BY ALL
"""
