"""Issue-text jobs: input/target pairs, shard splits, API URLs and subword encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurework.functions.hashing import h
from featurework.functions.scalars import rewrite_url, strip_nul
from featurework.operators import text as tx
from featurework.operators.ordering import first_rows
from featurework.session import fresh_dir, read_table

TRAIN_SHARDS, EVAL_SHARDS = 90, 10
VOCAB_SIZE, MAX_PIECE = 8192, 4
DEFAULT_HOST = "code.example.org"
DEFAULT_PREFIX = "https://api.example.org/repos/"


def issues(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "issues")


def pairs(df: DataFrame) -> DataFrame:
    """inputs = body, targets = title, NUL removed, null read as ''."""
    return df.select("issue_url", strip_nul("body").alias("inputs"),
                     strip_nul("title").alias("targets"))


def issue_text_pairs(spark: SparkSession, root: str, max_rows: int | None = None) -> DataFrame:
    """Body as input and title as target; with a cap, the rows of smallest h(issue_url)."""
    p = pairs(issues(spark, root))
    if max_rows is None:
        return p
    keyed = p.withColumn("__h", h("issue_url"))
    return first_rows(keyed, [F.col("__h"), F.col("inputs")], max_rows, "__h", ["inputs"]) \
        .drop("__h")


def sharded(df: DataFrame) -> DataFrame:
    b = F.pmod(h("issue_url"), F.lit(TRAIN_SHARDS + EVAL_SHARDS))
    return df.select(
        "issue_url",
        F.when(b < TRAIN_SHARDS, F.lit("train")).otherwise(F.lit("eval")).alias("split"),
        F.when(b < TRAIN_SHARDS, b).otherwise(b - TRAIN_SHARDS).cast("int").alias("shard"),
        "inputs", "targets")


def issue_summary_prepare(spark: SparkSession, root: str) -> DataFrame:
    """Pairs spread over 90 train and 10 eval shards, with vocabulary and id sequences."""
    out = fresh_dir(spark, "issue-summary")
    s = sharded(pairs(issues(spark, root)))
    # Each shard is written by as many tasks as the cluster's shuffles allow for.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("issue_url"), F.lit(-(-tasks // (TRAIN_SHARDS + EVAL_SHARDS))))
    s.repartition("split", "shard", part).write.mode("overwrite").partitionBy("split", "shard") \
        .parquet(f"{out}/pairs")
    written = spark.read.parquet(f"{out}/pairs")
    vocab = build_vocab(written)
    vocab.write.mode("overwrite").parquet(f"{out}/vocab")
    vocab = spark.read.parquet(f"{out}/vocab")
    encode_fields(written, vocab).write.mode("overwrite").parquet(f"{out}/ids")
    return written.select("issue_url", "split", "shard", "inputs", "targets")


def fields(p: DataFrame) -> DataFrame:
    """(issue_url, field, text) with field 'inputs' or 'targets'."""
    return p.select("issue_url", F.inline(F.array(
        F.struct(F.lit("inputs").alias("field"), F.col("inputs").alias("text")),
        F.struct(F.lit("targets").alias("field"), F.col("targets").alias("text")))))


def build_vocab(p: DataFrame, size: int = VOCAB_SIZE, max_len: int = MAX_PIECE) -> DataFrame:
    return tx.subword_vocab(tx.word_counts(fields(p), "text"), size, max_len)


def issue_subword_vocab(spark: SparkSession, root: str) -> DataFrame:
    """About 8192 pieces of at most 4 characters, weighted by word counts; saved."""
    vocab = build_vocab(pairs(issues(spark, root)))
    path = fresh_dir(spark, "issue-vocab")
    vocab.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def encode_fields(p: DataFrame, vocab: DataFrame) -> DataFrame:
    """ids per row and field."""
    return tx.encode_texts(fields(p), ["issue_url", "field"], "text", vocab, MAX_PIECE)


def issue_subword_encode(spark: SparkSession, root: str) -> DataFrame:
    """Inputs and targets as id sequences, longest vocabulary piece first."""
    p = pairs(issues(spark, root))
    path = fresh_dir(spark, "issue-vocab")
    build_vocab(p).write.mode("overwrite").parquet(path)
    return encode_fields(p, spark.read.parquet(path))


def issue_api_urls(spark: SparkSession, root: str, host: str = DEFAULT_HOST,
                   prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """API request URLs: everything up to ``host + '/'`` replaced by ``prefix``."""
    return issues(spark, root).select("issue_url",
                                      rewrite_url("issue_url", host, prefix).alias("api_url"))


ISSUE_TEXT_PAIRS_SQL = """
SELECT issue_url, replace(coalesce(body, ''), chr(0), '') AS inputs,
       replace(coalesce(title, ''), chr(0), '') AS targets FROM issues
"""

ISSUE_SUMMARY_PREPARE_SQL = """
WITH b AS (SELECT *, ('0x' || substr(md5(issue_url), 1, 15))::BIGINT % 100 AS bucket FROM issues)
SELECT issue_url, CASE WHEN bucket < 90 THEN 'train' ELSE 'eval' END AS split,
       CAST(CASE WHEN bucket < 90 THEN bucket ELSE bucket - 90 END AS INTEGER) AS shard,
       replace(coalesce(body, ''), chr(0), '') AS inputs,
       replace(coalesce(title, ''), chr(0), '') AS targets FROM b
"""

ISSUE_API_URLS_SQL = """
SELECT issue_url, regexp_replace(issue_url, '^.*code\\.example\\.org/', 'https://api.example.org/repos/') AS api_url
FROM issues
"""
