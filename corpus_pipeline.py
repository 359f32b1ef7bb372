"""From raw documents to packed training sequences.

Quality rules and a classifier drop poor documents, near-duplicates are reduced to one, secrets
are masked, and what remains is packed.  Each stage takes (spark, docs, sf_dir) and works on all
rows that the stage before it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurework.llm import near_duplicates, packing, quality_model, quality_rules, secrets
from featurework.session import read_table, written


def drop_rejected(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules and come from a host that mostly does."""
    return quality_rules.keep_good(docs)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labels in ``sf_dir``, takes for good."""
    scored = quality_model.score_documents(spark, docs, sf_dir)
    return scored.where(F.col("quality_score") >= quality_model.GOOD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    masked = docs.withColumn("text", secrets.masked(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", drop_rejected),
    ("quality classifier", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
