"""Text pairs and subword vocabularies.

The vocabulary is counted per distinct word (a word repeated a million times is one
row carrying its count), pieces are exploded from distinct words only, and the top
pieces are a bounded top-k.  Encoding runs greedy longest-match over whole texts in an
Arrow-batched UDF, with the bounded vocabulary broadcast to executors, so no word is
shuffled however common it is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Maximal runs of non-white-space characters (Unicode white space).
WORD_PATTERN = r"(?U)\s+"


def words(c) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(x, WORD_PATTERN, -1), lambda w: F.length(w) > 0)


def word_counts(texts: DataFrame, text_col: str) -> DataFrame:
    """(word, count) over all texts, repeats included."""
    return texts.select(F.explode(words(text_col)).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def subword_vocab(counts: DataFrame, size: int = 8192, max_len: int = 4) -> DataFrame:
    """(piece, id, weight): every character, then the heaviest 2..max_len substrings.

    A piece's weight is the sum over words of the word count times the piece's
    occurrences in the word.  Characters get ids first in code-point order; substrings
    follow by weight descending, ties in code-point order, until ``size`` pieces.
    """
    L = F.length("word")
    spans = counts.select(
        "word", "count",
        F.explode(F.sequence(F.lit(0), L - 1)).alias("pos"))
    spans = spans.select("word", "count", "pos",
                         F.explode(F.sequence(F.lit(1), F.least(F.lit(max_len), L - F.col("pos"))))
                         .alias("len"))
    pieces = spans.select(F.substring("word", F.col("pos") + 1, F.col("len")).alias("piece"),
                          (F.col("len") == 1).alias("is_char"), "count") \
        .groupBy("piece", "is_char").agg(F.sum("count").alias("weight"))
    pieces = pieces.cache()
    chars = pieces.where("is_char")
    n_chars = chars.count()
    # Characters are bounded by the Unicode repertoire, so one ordered pass is small.
    char_ids = chars.select("piece", (F.row_number().over(Window.orderBy("piece")) - 1)
                            .cast("int").alias("id"), "weight")
    n_sub = max(0, size - n_chars)
    subs = pieces.where(~F.col("is_char")).orderBy(F.col("weight").desc(), F.col("piece")) \
        .limit(n_sub)
    sub_ids = subs.select("piece", (F.lit(n_chars) + F.row_number().over(
        Window.orderBy(F.col("weight").desc(), F.col("piece"))) - 1).cast("int").alias("id"), "weight")
    return char_ids.unionByName(sub_ids).select("piece", "id", F.col("weight").cast("bigint"))


def greedy_encoder(vocab: dict[str, int], max_len: int):
    """Greedy longest-match encoding of one word with a piece-to-id dict."""

    def encode(word: str) -> list[int]:
        out, i, n = [], 0, len(word)
        while i < n:
            for k in range(min(max_len, n - i), 0, -1):
                pid = vocab.get(word[i:i + k])
                if pid is not None:
                    out.append(pid)
                    i += k
                    break
            else:
                i += 1
        return out

    return encode


def encode_texts(texts: DataFrame, keys: Sequence[str], text_col: str, vocab: DataFrame,
                 max_len: int = 4) -> DataFrame:
    """(keys..., ids): each text's words encoded and concatenated in text order; none for a null text."""
    table = {r["piece"]: int(r["id"]) for r in vocab.select("piece", "id").collect()}
    shared = texts.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode_word = lru_cache(maxsize=1 << 16)(greedy_encoder(shared.value, max_len))
        for batch in batches:
            yield batch.map(lambda ws: [i for w in ws for i in encode_word(w)])

    found = F.coalesce(words(text_col), F.array().cast("array<string>"))
    return texts.select(*keys, encode(found).alias("ids"))
