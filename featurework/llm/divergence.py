"""How the vocabulary of each source differs from that of its language and of the other sources.

Documents are indexed in one pass.  A task counts the terms of its texts in memory, by language,
source and term; whenever the block is full it is sorted by term and handed on as a run.  Runs are
dealt to shards by the hash of language and term, and each shard merges its runs into frequencies.
The distance of two sources is first computed as if neither used any term, which takes one product;
the frequencies then correct it term by term, for the sources that do use a term.

All arithmetic is on integers, so results do not depend on the order of the sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurework.llm.textarrays import distinct_spans, flat, row_slices, word_spans
from featurework.session import read_table, written

#: Terms in fewer documents of a language are left out.
LEAST_DOCUMENTS = 30
#: Added to every count, so that an unused term has a share above zero.
PRIOR = 5
SCALE = 1_000_000_000
#: Most characteristic terms reported for each source.
TOP_TERMS = 50
#: Entries in a block before it is handed on.
BLOCK_ENTRIES = 1 << 19
#: Sources compared at a time; larger sets are compared block by block.
SOURCES = 256

_KEYS = ["lang", "term", "source"]
_RUN = "lang string, term string, source string, n long, docs long"
_PAIRS = "lang string, first string, second string, value long"

#: Letters in lower case and all bytes above ASCII stay; anything else separates terms.
_TERM_BYTES = np.full(256, 0x20, np.uint8)
_TERM_BYTES[0x80:] = np.arange(0x80, 0x100)
_TERM_BYTES[0x61:0x7B] = _TERM_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)


def count_terms(texts: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Table:
    """Occurrences and documents of each term by language and source, for one batch."""
    text, offsets = flat(texts)
    text = _TERM_BYTES[text]
    starts, ends, rows = word_spans(text, offsets)
    terms, number = distinct_spans(text, starts, ends)
    groups: dict[tuple[str, str], int] = {}
    group = np.array([groups.setdefault(g, len(groups)) for g in zip(lang.to_pylist(), source.to_pylist())], np.int64)
    in_text, n = np.unique(rows * max(len(terms), 1) + number, return_counts=True)
    row, term = np.divmod(in_text, max(len(terms), 1))
    entry, where = np.unique(group[row] * max(len(terms), 1) + term, return_inverse=True)
    group, term = np.divmod(entry, max(len(terms), 1))
    langs, sources = (pa.array([g[k] for g in groups], pa.string()).take(pa.array(group)) for k in (0, 1))
    totals = (np.bincount(where, weights, len(entry)).astype(np.int64) for weights in (n, None))
    return pa.table([langs, terms.take(pa.array(term)), sources, *map(pa.array, totals)], names=[*_KEYS, "n", "docs"])


def _merged(tables: list[pa.Table]) -> pa.Table:
    total = pa.concat_tables(tables).group_by(_KEYS).aggregate([("n", "sum"), ("docs", "sum")])
    return total.select([*_KEYS, "n_sum", "docs_sum"]).rename_columns([*_KEYS, "n", "docs"])


def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term-sorted runs of the counts in a partition, each from as many texts as fit into a block."""
    block: list[pa.Table] = []
    for batch in batches:
        for begin, end in row_slices(batch["text"]):
            block.append(count_terms(*(batch[c].slice(begin, end - begin) for c in ("text", "lang", "source"))))
            if sum(map(len, block)) > BLOCK_ENTRIES:
                block = [_merged(block)]
                if len(block[0]) > BLOCK_ENTRIES // 2:
                    yield from block.pop().sort_by([(k, "ascending") for k in _KEYS]).to_batches(1 << 16)
    if block:
        yield from _merged(block).sort_by([(k, "ascending") for k in _KEYS]).to_batches(1 << 16)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The share of a term in billionths, rounded down, plus one."""
    wide = "decimal(20,0)"
    return F.call_function("div", (n + PRIOR).cast(wide) * F.lit(SCALE).cast("decimal(10,0)"),
                           (total + terms * PRIOR).cast(wide)) + 1


def pair_distances(table: pa.Table) -> pa.Table:
    """Sums over one shard's terms of the differences between each two sources.

    Rows without a term list the sources, with their share of an unused term and, in one shard only,
    the number of terms in the language, which gives the distance without any corrections.
    """
    rows = table.to_pandas()
    listed = rows[rows["term"].isna()].sort_values(["block", "source"], ignore_index=True)
    used = rows[rows["term"].notna()]
    unused = listed["share"].to_numpy(np.int64)
    apart = np.abs(unused[:, None] - unused[None, :])
    column = listed.index.to_series(index=listed["source"]).reindex(used["source"]).to_numpy(np.int64)
    term, _ = used["term"].factorize()
    order = np.argsort(term, kind="stable")
    term, column, share = term[order], column[order], used["share"].to_numpy(np.int64)[order]
    sums = np.zeros_like(apart)
    for begin in range(0, int(term[-1]) + 1 if len(term) else 0, 1024):
        a, b = np.searchsorted(term, [begin, begin + 1024])
        shares = np.repeat(unused[None, :], 1024, axis=0)
        present = np.zeros(shares.shape, bool)
        shares[term[a:b] - begin, column[a:b]] = share[a:b]
        present[term[a:b] - begin, column[a:b]] = True
        for i in np.unique(column[a:b]):
            mine = present[:, i]
            change = np.abs(shares[mine, i][:, None] - shares[mine]) - apart[i]
            change[:, :i][present[mine, :i]] = 0  # counted with the other source
            sums[i] += change.sum(axis=0)
    value = sums + sums.T + apart * int(listed["terms"].max())
    block = listed["block"].to_numpy()
    first, second = np.nonzero(np.triu(np.ones_like(apart, bool), 1))
    if block[0] != block[-1]:
        across = block[first] != block[second]
        first, second = first[across], second[across]
    names = pa.array(listed["source"], pa.string())
    return pa.table([pa.array([rows["lang"].iloc[0]] * len(first), pa.string()), names.take(pa.array(first)),
                     names.take(pa.array(second)), pa.array(value[first, second])], names=["lang", "first", "second", "value"])


def _source_distances(groups: DataFrame, used: DataFrame, shards: int) -> DataFrame:
    """Distance between each two sources of a language, in both directions."""
    numbered = groups.withColumn("block", F.floor((F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1) / SOURCES))
    blocks = numbered.groupBy("lang").agg(F.max("block").alias("last"))
    numbered = numbered.join(blocks, "lang")
    others = F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other")
    ends = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    listed = (numbered.select("*", others).select("*", *ends, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
              .select("lang", "low", "high", "shard", "block", "source", F.lit(None).cast("string").alias("term"),
                      F.coalesce("unused", F.lit(0)).alias("share"), F.when(F.col("shard") == 0, F.col("terms")).otherwise(0).alias("terms")))
    terms = (used.join(numbered.select("lang", "source", "block", "last"), ["lang", "source"]).select("*", others)
             .select("lang", *ends, F.pmod(F.hash("term"), F.lit(shards)).alias("shard"), "block", "source", "term", "share",
                     F.lit(0).cast("long").alias("terms")))
    sums = (listed.unionByName(terms).groupBy("lang", "low", "high", "shard").applyInArrow(pair_distances, _PAIRS)
            .groupBy("lang", "first", "second").agg(F.sum("value").alias("value")))
    return sums.select("lang", F.col("first").alias("source"), F.col("second").alias("item"), "value").unionByName(
        sums.select("lang", F.col("second").alias("source"), F.col("first").alias("item"), "value"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Takes ``text``, ``lang`` and ``source``; other columns are ignored, and nulls count as empty
    strings.  A term is a run of ASCII letters and characters above ASCII, with A to Z in lower case.
    A language keeps the terms in at least ``LEAST_DOCUMENTS`` of its documents; a source's share of a
    term is its smoothed relative frequency in billionths.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, by value
    descending, then item).  Part ``pair`` has a row for each other source of the language; the value
    is the sum of the differences of shares over all terms, 0 where the language keeps none.  Part
    ``term`` has the ``TOP_TERMS`` terms whose share in the source lies most above that in the
    language.  Repeated rows count as often as they occur; an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    of_term = Window.partitionBy("lang", "term")
    used = written(docs.mapInArrow(index_blocks, _RUN).repartition("lang", "term").groupBy(*_KEYS)
                   .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                   .select(*_KEYS, "n", F.sum("n").over(of_term).alias("in_lang"), F.sum("docs").over(of_term).alias("holders"))
                   .where(F.col("holders") >= LEAST_DOCUMENTS), "frequencies")
    per_source = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    per_lang = (used.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang")
                .agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total")))
    none = F.lit(0).cast("long")
    groups = (docs.select("lang", "source").distinct().join(per_source, ["lang", "source"], "left").join(per_lang, "lang", "left")
              .select("lang", "source", *(F.coalesce(c, none).alias(c) for c in ("total", "terms", "lang_total")))
              .withColumn("unused", F.when(F.col("terms") > 0, _share(none, F.col("total"), F.col("terms")))))
    shares = used.join(groups, ["lang", "source"]).select(
        *_KEYS, _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("lang_share"))
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _source_distances(groups, shares, shards).withColumn("rank", F.row_number().over(order))
    terms = (shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"),
                                                       (F.col("share") - F.col("lang_share")).alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(
        terms.withColumn("part", F.lit("term")).select(columns))


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(read_table(spark, root, "documents"))
