"""Near-duplicate documents by consistent weighted sampling.

A text is the set of its five-word shingles.  A shingle weighs more if the text repeats it and
less if a good part of all documents holds it.  Improved consistent weighted sampling draws
from each text, for every one of ``BANDS * ROWS`` hash functions, one shingle in such a way
that two texts draw the same with a probability equal to their weighted Jaccard similarity.
Texts that agree in a whole band are candidates; their exact weighted similarity then decides.

Links are joined to classes as connected components.  Within a band's group of candidates, each
text is first compared with two of the group, which joins most groups to one class.  Where several
classes are left, as among texts on one template, only those texts are compared further that share
a rare shingle with another class.  Two texts can only be similar enough if they share one of the
rarest that make up a fifth of their weight, so what many texts have in common brings none of them
together, and no link is lost.  Copies of one text are reduced to one before that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurework.llm.components import components
from featurework.llm.textarrays import SpanHashes, flat, mix, row_slices, shingles, word_spans
from featurework.session import read_table, written

SHINGLE_WORDS = 5
SIMILAR = 0.8
BANDS, ROWS = 16, 4
#: Texts of a large group are compared in blocks of about this many.
BLOCK = 64
#: Bytes of text that are hashed together; their hashes take some 50 times as much memory.
SLICE = 1 << 19

#: Keys are marked in a table of so many bits.  It has a row per 64 of them and stays small enough to
#: be sent to every task, while ten million keys let through a seventh of all others.
MARKS = 1 << 26

#: Document frequencies are counted for so many hash values, whatever the size of the corpus.
FREQUENCIES = 1 << 18
#: Shingles in less than this share of all documents have full weight.  The weight never falls
#: below ``LEAST``, so that copies of a text that fills much of the corpus are not judged by their
#: differences alone.
COMMON, LEAST = 0.01, 0.8
#: Weights are rounded to steps of this ratio.
STEP = 1.05
_LEVELS = 1 + int(np.ceil(np.log((1 + np.log(1e9)) / LEAST) / np.log(STEP)))


def document_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and number of occurrences of each text's distinct shingles, by row and hash."""
    text, offsets = flat(texts)
    starts, ends, rows = word_spans(text, offsets)
    hashes, rows = shingles(SpanHashes(text).of(starts, ends), rows, SHINGLE_WORDS)
    order = np.argsort((hashes >> np.uint64(20)) | (rows.astype(np.uint64) << np.uint64(44)))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    return hashes[first], rows[first], np.diff(np.append(first, len(hashes)))


def shingle_weights(documents: DataFrame, text: str) -> np.ndarray:
    """Inverse document frequency for each of ``FREQUENCIES`` hash values, from all documents.

    It is 1 where a value is in a part ``COMMON`` of the documents, and more where it is rarer.

    Rare shingles that share a value add up to the same small part of the documents at any size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, documents_seen = np.zeros(FREQUENCIES, np.int64), 0
        for batch in batches:
            column = batch.column(0)
            documents_seen += len(column)
            for begin, end in row_slices(column, SLICE):
                hashes, rows, _ = document_shingles(column.slice(begin, end - begin))
                total += np.bincount((hashes & np.uint64(FREQUENCIES - 1)).astype(np.int64), minlength=FREQUENCIES)
        values = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(values, -1)),
                                          pa.array(np.append(total[values], documents_seen))], names=["value", "n"])

    counts = documents.select(text).mapInArrow(count, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    found = np.zeros(FREQUENCIES + 1, np.int64)
    found[table.column("value").to_numpy()] = table.column("n").to_numpy()
    share = np.maximum(found[:-1], 1) / max(found[-1], 1)
    return (np.log(1 / share) / np.log(1 / COMMON)).astype(np.float32)


def weight_levels(hashes: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weight of each shingle as a number of ``STEP``s above ``LEAST``."""
    rarity = weights[(hashes & np.uint64(FREQUENCIES - 1)).astype(np.int64)]
    weight = (1 + np.log(counts)) * np.clip(rarity, LEAST, 1.0)
    return np.rint(np.log(weight / LEAST) / np.log(STEP)).astype(np.int64)


class WeightedSampler:
    """Consistent weighted samples; the random numbers of a shingle follow from its hash.

    They come from tables of 65,536 entries, which each hash function reads at other places.
    """

    def __init__(self, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        size = 1 << 16
        r, c = random.gamma(2, 1, size), random.gamma(2, 1, size)
        beta = random.uniform(0, 1, size)
        self.values = np.empty((_LEVELS, size), np.uint64)
        for level, weight in enumerate(np.log(LEAST * STEP ** np.arange(_LEVELS))):
            value = np.log(c) - r * (np.floor(weight / r + beta) - beta) - r
            bits = value.astype(np.float32).view(np.uint32)
            # Reorders the bits so that they compare as the numbers do.
            bits = np.where(bits >> np.uint32(31), ~bits, bits | np.uint32(1 << 31))
            self.values[level] = bits.astype(np.uint64) << np.uint64(32)
        self.factors = random.integers(1 << 62, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def bands(self, hashes: np.ndarray, levels: np.ndarray, first: np.ndarray) -> np.ndarray:
        """A row per text with one hash for each band; ``first`` is where each text's shingles begin."""
        low = hashes & np.uint64(0xFFFFFFFF)
        values, base = self.values.ravel(), levels << 16
        result = np.zeros((len(first), BANDS), np.uint64)
        for k, factor in enumerate(self.factors):
            place = base + ((hashes * factor) >> np.uint64(48)).astype(np.int64)
            drawn = np.minimum.reduceat(values[place] | low, first)
            result[:, k // ROWS] = mix(result[:, k // ROWS] + mix(drawn + np.uint64(k)))
        return result


def signatures(documents: DataFrame, key: str, text: str, weights: np.ndarray) -> DataFrame:
    """(key, copy, bands): a hash equal for equal texts, and the band hashes; texts without words have none."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        for batch in batches:
            for begin, end in row_slices(batch.column(1), SLICE):
                hashes, rows, counts = document_shingles(batch.column(1).slice(begin, end - begin))
                filled, first = np.unique(rows, return_index=True)
                bands = np.zeros((0, BANDS), np.uint64)
                if len(filled):
                    bands = sampler.bands(hashes, weight_levels(hashes, counts, shared.value), first)
                sizes = np.zeros(end - begin, np.int64)
                sizes[filled] = BANDS
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(begin, end - begin), batch.column(2).slice(begin, end - begin),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                             pa.array(bands.ravel().view(np.int64)))], names=["node", "copy", "bands"])

    return documents.select(F.col(key).alias("node"), text, F.sha2(F.col(text), 256).alias("copy")).mapInArrow(
        sign, "node long, copy string, bands array<long>")


def marked(documents: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose key is in the one column of ``wanted``, and a few others.

    A join with the result finds all that one with ``documents`` does, but moves few texts in vain.
    """
    def place(column: str) -> tuple[Column, Column]:
        at = F.pmod(F.xxhash64(column), F.lit(MARKS))
        return F.shiftright(at, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))

    word, bit = place(wanted.columns[0])
    marks = wanted.groupBy(word.alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    word, bit = place(key)
    return (documents.withColumn("__word", word).join(F.broadcast(marks), "__word")
            .where(F.col("__bits").bitwiseAND(bit) != 0).select(*documents.columns))


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """(a, b): texts that agree in a band, each with the smallest and the largest of the band's group."""
    bands = texts.select("node", F.posexplode("bands").alias("band", "hash"))
    ends = bands.groupBy("band", "hash").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    grouped = bands.join(ends, ["band", "hash"])
    return (grouped.select("node", F.explode(F.array("low", "high")).alias("other")).where("node != other")
            .select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct())


def similar_pairs(pairs: DataFrame, documents: DataFrame, key: str, text: str, weights: np.ndarray,
                  least: float = SIMILAR) -> DataFrame:
    """The pairs whose exact weighted Jaccard similarity is at least ``least``, with it."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in row_slices(batch.column(2), SLICE):
                part = batch.slice(begin, end - begin)
                sides = []
                for column in (2, 3):
                    hashes, rows, counts = document_shingles(part.column(column))
                    sides.append((mix(hashes + rows.astype(np.uint64)),
                                  STEP ** weight_levels(hashes, counts, shared.value), rows))
                (x, x_weight, x_row), (y, y_weight, y_row) = sides
                _, at, other = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                size = part.num_rows
                both = np.bincount(x_row[at], np.minimum(x_weight[at], y_weight[other]), size)
                total = np.bincount(x_row, x_weight, size) + np.bincount(y_row, y_weight, size) - both
                likeness = both / np.maximum(total, 1e-9)
                # Sums of equal parts may fall short by a rounding error.
                kept = pa.array(likeness >= least - 1e-9)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(likeness)],
                                                 names=["a", "b", "similarity"]).filter(kept)

    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    joined = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("a_text")), "a")
              .join(texts.select(F.col("id").alias("b"), F.col("text").alias("b_text")), "b"))
    return joined.select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long, similarity double")


def mixed_texts(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """(node, class, band_group) of texts in a band's group that holds more than one class.

    In a group of up to three texts, the comparison with both ends has covered every pair.
    """
    members = texts.join(classes, "node", "left").select(
        "node", F.coalesce("root", "node").alias("class"), F.posexplode("bands").alias("band", "hash"))
    mixed = members.groupBy("band", "hash").agg(
        F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n")).where("low < high and n > 3")
    return members.join(mixed, ["band", "hash"]).select(
        "node", "class", F.xxhash64("band", "hash").alias("band_group"))


def rare_shingles(documents: DataFrame, key: str, text: str, weights: np.ndarray) -> DataFrame:
    """(node, class, shingle) with the rarest shingles of each text, up to the share that it may differ in.

    Of the shingles that two texts share, the rarest is among these for both if their similarity is
    ``SIMILAR`` or more: all they share follows it in the order of rarity and has that share of the weight.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in row_slices(batch.column(2), SLICE):
                hashes, rows, counts = document_shingles(batch.column(2).slice(begin, end - begin))
                weight = STEP ** weight_levels(hashes, counts, shared.value)
                order = np.lexsort((hashes, -shared.value[(hashes & np.uint64(FREQUENCIES - 1)).astype(np.int64)], rows))
                hashes, rows, weight = hashes[order], rows[order], weight[order]
                total = np.bincount(rows, weight, end - begin)
                before = np.cumsum(weight) - weight
                before -= before[np.searchsorted(rows, rows)]
                rare = total[rows] - before >= (SIMILAR - 1e-6) * total[rows]
                of = pa.array(rows[rare] + begin)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(1).take(of), pa.array(hashes[rare].view(np.int64))],
                                                 names=["node", "class", "shingle"])

    return documents.select(key, "class", text).mapInArrow(choose, "node long, class long, shingle long")


def texts_to_compare(rare: DataFrame, mixed: DataFrame) -> DataFrame:
    """(group, node, class) of the texts in a band's group that share a rare shingle with another class there."""
    def in_several_classes(rows: DataFrame, *keys: str) -> DataFrame:
        several = rows.groupBy(*keys).agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
        return rows.join(several.select(*keys), list(keys))

    groups = mixed.select("node", F.col("band_group").alias("group"))
    shared = in_several_classes(in_several_classes(rare, "shingle").join(groups, "node"), "shingle", "group")
    return shared.select("group", "node", "class").distinct()


def in_blocks(members: DataFrame) -> DataFrame:
    """(group, node, class, block) for groups of texts in more than one class.

    A class with many texts has blocks of its own, whose texts need no comparison with each other;
    the small classes of a group share blocks.
    """
    sizes = members.groupBy("group", "class").agg(F.count("*").alias("n"))
    small = F.sum(F.when(F.col("n") < BLOCK, F.col("n")).otherwise(0)).alias("small")
    mixed = sizes.groupBy("group").agg(small, F.count("*").alias("classes")).where("classes > 1").drop("classes")
    large = F.col("n") >= BLOCK
    salt = F.when(large, F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK))).otherwise(
        F.pmod(F.xxhash64("class"), F.ceil(F.col("small") / BLOCK)))
    block = F.struct(large.alias("large"), F.when(large, F.col("class")).otherwise(0).alias("of"), salt.alias("salt"))
    return members.join(mixed, "group").join(sizes, ["group", "class"]).select("group", "node", "class", block.alias("block"))


def links_between_classes(members: DataFrame, documents: DataFrame, key: str, text: str, weights: np.ndarray) -> DataFrame:
    """(a, b): classes with texts in one group that have a similarity of ``SIMILAR`` or more.

    Every pair of blocks of a group is a piece of work of its own, and only links leave it.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        texts, size = table.column("text").combine_chunks(), table.num_rows
        parts = []
        for begin, end in row_slices(texts, SLICE):
            hashes, rows, counts = document_shingles(texts.slice(begin, end - begin))
            parts.append((hashes, rows + begin, STEP ** weight_levels(hashes, counts, shared.value)))
        hashes, rows, weight = (np.concatenate(x) for x in zip(*parts))
        distinct, number = np.unique(hashes, return_inverse=True)
        first = np.searchsorted(rows, np.arange(size + 1))
        total = np.bincount(rows, weight, size)
        of, side = table.column("class").to_numpy(), table.column("side").to_numpy()
        crossed, own, links = side.min() != side.max(), np.zeros(len(distinct)), set()
        for i in range(size):
            wanted = of > of[i]
            if crossed:
                wanted &= side != side[i]
            if wanted.any():
                mine = slice(first[i], first[i + 1])
                own[number[mine]] = weight[mine]
                both = np.bincount(rows, np.minimum(own[number], weight), size)
                own[number[mine]] = 0
                alike = wanted & (both / np.maximum(total + total[i] - both, 1e-9) >= SIMILAR - 1e-9)
                links.update((other, int(of[i])) for other in of[alike].tolist())
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    blocks = members.select("group", "block").distinct()
    pairs = (blocks.withColumnRenamed("block", "x").join(blocks.withColumnRenamed("block", "y"), "group")
             .where("x <= y and not (x.large and y.large and x.of = y.of)"))
    sides = pairs.select("group", "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    texts = documents.select(F.col(key).alias("node"), F.col(text).alias("text"))
    # The same texts often meet in several bands; one comparison of equal sets is enough.
    sets = (sides.join(members, ["group", "block"]).groupBy("group", "x", "y")
            .agg(F.array_sort(F.collect_list(F.struct("node", "class", (F.col("block") == F.col("y")).cast("int").alias("side")))).alias("set"))
            .dropDuplicates(["set"]))
    rows = sets.select("group", "x", "y", F.inline("set")).join(texts, "node").select("group", "x", "y", "side", "class", "text")
    return rows.groupBy("group", "x", "y").applyInArrow(compare, "a long, b long")


def near_duplicate_classes(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, class_id) for every row: the smallest key among the documents it is linked to.

    Equal texts are always in one class, and so are all null or empty ones; other texts are linked
    from a weighted similarity of ``SIMILAR`` on.  Texts of fewer than five words count as one
    shingle.  Keys must be integers; rows with a null key form classes of their own, without an id.
    """
    documents = documents.select(F.col(key).cast("long").alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    weights = shingle_weights(documents, "text")
    signed = written(signatures(documents, "doc", "text", weights), "signatures")
    texts = signed.where("node is not null").groupBy("copy").agg(F.min_by("bands", "node").alias("bands"), F.min("node").alias("node"))
    texts = written(texts, "texts")
    pairs = written(candidate_pairs(texts), "candidate-pairs")
    paired = marked(documents, "doc", pairs.select(F.explode(F.array("a", "b"))))
    links = similar_pairs(pairs, paired, "doc", "text", weights)
    classes = components(links.select("a", "b"))
    mixed = written(mixed_texts(texts, classes), "mixed-texts")
    if not mixed.isEmpty():
        some = marked(documents, "doc", mixed.select("node")).join(mixed.select(F.col("node").alias("doc"), "class").distinct(), "doc")
        rare = written(rare_shingles(some, "doc", "text", weights), "rare-shingles")
        members = written(in_blocks(texts_to_compare(rare, mixed)), "texts-to-compare")
        compared = marked(documents, "doc", members.select("node"))
        more = written(links_between_classes(members, compared, "doc", "text", weights), "class-links")
        if not more.isEmpty():
            classes = components(classes.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    found = texts.select("copy", "node").join(classes, "node", "left").select(
        "copy", F.coalesce("root", "node").alias("class_id"))
    return signed.select(F.col("node").alias(key), "copy").join(found, "copy", "left").select(
        key, F.when(F.col(key).isNotNull(), F.col("class_id")).alias("class_id"))


def without_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, that with the smallest key; rows with a null key all stay.

    Rows that share a key are told apart by their texts: equal ones count as one document, and
    different ones with the smallest key of their class all stay.
    """
    classes = near_duplicate_classes(documents, key, text)
    first = classes.where(F.col(key) == F.col("class_id")).select(key).distinct()
    return documents.join(first, key, "left_semi").dropDuplicates([key, text]).unionByName(documents.where(F.col(key).isNull()))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every row of ``documents``."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
