"""Fill-in-the-middle examples: a text is cut in three and its middle moved to the end.

Cuts fall between units, each a word with the white space before it; white space at the end of a text
is a unit of its own.  Units are found without a loop over them: the UTF-8 bytes of many texts are
read as 64-bit words, the last byte of each unit is marked in all eight bytes of a word at once, and
the marks of each word are counted.  The end of the n-th unit is then found by binary search over the
running counts and, within the word, by comparing eight running counts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from featurework.llm.textarrays import flat, row_slices
from featurework.session import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, so many are cut; of 100 cut ones, so many begin with the suffix.
CUT, SUFFIX_FIRST = 50, 80

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_LOW = ~_HIGH
_BYTE, _TOP = np.uint64(8), np.uint64(56)
_CUTS = StructType().add("n", LongType()).add("middle", IntegerType()).add("suffix", IntegerType())


def _white(words: np.ndarray) -> np.ndarray:
    """The high bit of each byte that is a space or one of the controls 9 to 13."""
    low = words & _LOW
    from_tab, after_return = low + _ONES * np.uint64(0x80 - 9), low + _ONES * np.uint64(0x80 - 14)
    space = ~((low ^ _ONES * np.uint64(0x20)) + _LOW)
    return (from_tab & ~after_return | space) & ~words & _HIGH


class UnitEnds:
    """The ends of all units in a column of texts, for counting and for finding the n-th one."""

    def __init__(self, text: np.ndarray, offsets: np.ndarray) -> None:
        words = np.zeros(len(text) // 8 + 2, np.uint64)
        words.view(np.uint8)[: len(text)] = text
        white = _white(words)
        following = white >> _BYTE
        following[:-1] |= white[1:] << _TOP
        self._marks = ~white & _HIGH & following
        last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
        self._marks.view(np.uint8)[last] = 0x80
        self._marks.view(np.uint8)[len(text):] = 0
        self._before = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self._marks), out=self._before[1:])
        self._first = self.rank(offsets[:-1])
        self.counts = self.rank(offsets[1:]) - self._first
        self._starts = offsets[:-1]

    def rank(self, places: np.ndarray) -> np.ndarray:
        """How many units end before each byte."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        below = (np.uint64(1) << byte * _BYTE) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._marks[word] & below)

    def end(self, n: np.ndarray) -> np.ndarray:
        """Bytes of each text up to the end of its n-th unit; 0 for n = 0."""
        nth = self._first + np.maximum(n, 1) - 1
        word = np.searchsorted(self._before, nth, side="right") - 1
        word = np.minimum(word, len(self._marks) - 1)
        left = (nth - self._before[word]).astype(np.uint64)
        counts = (self._marks[word] >> np.uint64(7)) * _ONES
        smaller = ((left * _ONES | _HIGH) - counts) & _HIGH
        return np.where(n > 0, 8 * word + np.bitwise_count(smaller) + 1 - self._starts, 0)


def cut_places(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the bytes before its middle and before its suffix.

    ``first`` and ``second`` are random numbers from 0 on; modulo the number of possible cuts they
    choose two cuts of each text.
    """
    results = [np.zeros((3, 0), np.int64)]
    for begin, end in row_slices(texts):
        units = UnitEnds(*flat(texts.slice(begin, end - begin)))
        a, b = (x[begin:end] % (units.counts + 1) for x in (first, second))
        results.append(np.stack([units.counts, units.end(np.minimum(a, b)), units.end(np.maximum(a, b))]))
    units, middle, suffix = np.concatenate(results, axis=1)
    return units, middle, suffix


@F.arrow_udf(_CUTS)
def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    numbers = (x.to_numpy(zero_copy_only=False) for x in (first, second))
    units, middle, suffix = cut_places(texts, *numbers)
    return pa.StructArray.from_arrays([pa.array(units), pa.array(middle, pa.int32()), pa.array(suffix, pa.int32())],
                                      names=["n", "middle", "suffix"])


def examples(docs: DataFrame, seed: int = 42) -> DataFrame:
    """One training example per row, from ``doc_id`` and ``text``; other columns are ignored.

    Returns ``doc_id``, ``n`` (units of the text), ``form`` and ``output``, with ``prefix_chars`` and
    ``middle_chars`` where the text was cut.  Half of the texts stay ``plain``.  The others become
    ``psm`` (prefix, suffix, middle) or, four times as often, ``spm`` (suffix, prefix, middle), with a
    marker before each part.  Choices follow from the seed and the id alone, so rows with one id are
    cut alike; a null id counts as an empty one.  A null or empty text, and one that contains a marker,
    stays plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    rows = rows.select("doc_id", "text", _cuts("text", number[0], number[1]).alias("cut"), number[2].alias("third"),
                       number[3].alias("fourth"))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(marker))
    plain = (F.col("text") == "") | (F.col("third") % 100 >= CUT) | marked
    form = F.when(plain, "plain").when(F.col("fourth") % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    data = F.col("text").cast("binary")

    def part(start: Column, length: Column) -> Column:
        return F.substring(data, start + 1, length).cast("string")

    start, end = F.col("cut.middle"), F.col("cut.suffix")
    cut = F.col("form") != "plain"
    parts = rows.select("doc_id", "text", F.col("cut.n").alias("n"), form.alias("form"), part(F.lit(0), start).alias("prefix"),
                        part(start, end - start).alias("middle"), part(end, F.octet_length("text") - end).alias("suffix"))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
              .otherwise(F.col("text")))
    return parts.select("doc_id", "n", "form", F.when(cut, F.length("prefix")).cast("long").alias("prefix_chars"),
                        F.when(cut, F.length("middle")).cast("long").alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text from which an example was made."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_examples(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's training example and of the text restored from it."""
    made = examples(read_table(spark, root, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
