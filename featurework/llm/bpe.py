"""Byte-pair encoding of whole texts over a trie of their distinct words.

The vocabulary files are those of the public ``tokenizers`` library, of the kind with word
ends: texts are normalised and lowered, cut into words, and each word is encoded alone.

The encoding of a word ends with one token that is known from the encoding of a shorter
prefix: of all vocabulary tokens that end the word, exactly one may follow the last token
of what stands before it.  So each prefix needs only its last token, and words that begin
alike share it.  The distinct words of a batch form a trie, whose nodes take their last
tokens from the nodes above them; all nodes of one depth are worked out together as arrays.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurework.llm.textarrays import SpanHashes, distinct_spans, flat, mix, row_slices, stretches, word_spans
from featurework.session import read_table

WORD_END = "</w>"
NONE = np.int64(-1)


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class HashTable:
    """A fixed map from 64-bit hashes to small numbers, read for whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, bits: int = 20) -> None:
        self.keys = np.append(keys, np.uint64(0))
        self.values = np.append(values, NONE)
        self.shifts, self.slots = [], []
        left = np.arange(len(keys))
        while len(left):
            shift = np.uint64(64 - bits - 7 * len(self.shifts))
            slots = np.full(1 << bits, len(keys), np.int32)
            places = (keys[left] >> shift) & np.uint64((1 << bits) - 1)
            slots[places] = left
            self.shifts.append(shift)
            self.slots.append(slots)
            left = left[slots[places] != left]

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        """The value of each hash, or -1."""
        mask = np.uint64(self.slots[0].size - 1)
        at = self.slots[0][(hashes >> self.shifts[0]) & mask]
        # A slot may have gone to another key; such keys stand in the next slots.
        wrong = np.flatnonzero((at < len(self.keys) - 1) & (self.keys[at] != hashes))
        found = self.values[at]
        found[wrong] = NONE
        for shift, slots in zip(self.shifts[1:], self.slots[1:]):
            at = slots[(hashes[wrong] >> shift) & mask]
            same = self.keys[at] == hashes[wrong]
            found[wrong[same]] = self.values[at[same]]
        return found


def _pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix((left.astype(np.uint64) + np.uint64(1)) << np.uint64(32) | right.astype(np.uint64))


class WordEncoder:
    """Encodes texts with one vocabulary file; ``word_encoder`` keeps one per process."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        names = [""] * size
        for name, i in (ids | self.special).items():
            names[i] = name
        self.names = pa.array(names)

        pairs = [x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"]]
        left, right = (np.array([ids[pair[k]] for pair in pairs]) for k in (0, 1))
        whole = np.array([ids[a + b] for a, b in pairs])
        self.merged = HashTable(_pair_hash(left, right), whole)
        self.left, self.right = np.full(size, NONE), np.full(size, NONE)
        self.left[whole], self.right[whole] = left, right

        self.inner, self.final = (self._by_text(ids, end) for end in ("", WORD_END))
        sizes = Counter(len(x.removesuffix(WORD_END)) for x in ids)
        #: Token lengths in bytes, the most frequent first, as only one token can fit.
        self.sizes = [size for size, _ in sizes.most_common()]
        self.pieces = regex.compile(next(
            x["pattern"]["Regex"] for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split"))
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        every = np.arange(0x110000, dtype="<u4")
        every[0xD800:0xE000] = 0x20
        every = every.tobytes().decode("utf-32-le")
        #: 0 white space, 1 letters, 2 numbers, 3 others
        self.classes = np.full(0x110000, 3, np.uint8)
        for value, pattern in ((0, r"\s+"), (1, r"\p{L}+"), (2, r"\p{N}+")):
            for found in regex.finditer(pattern, every):
                self.classes[found.start():found.end()] = value

    @staticmethod
    def _by_text(ids: dict[str, int], end: str) -> HashTable:
        """Ids by the hash of their bytes, of tokens that end a word or of those that do not."""
        byte = {letter: b for b, letter in enumerate(_byte_letters())}
        chosen = {bytes(byte[c] for c in name.removesuffix(WORD_END)): i for name, i in ids.items()
                  if name.endswith(WORD_END) == bool(end)}
        sizes = np.array([len(x) for x in chosen])
        ends = np.cumsum(sizes)
        hashes = SpanHashes(np.frombuffer(b"".join(chosen), np.uint8)).of(ends - sizes, ends)
        return HashTable(hashes, np.array(list(chosen.values())))

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether pairs of tokens stay as they are when their texts are encoded together.

        Ids rise in the order of the merges.  Both tokens are taken apart at their common
        border, the later merge first; at no stage may the two parts at the border merge
        before the merge just undone.  Of equal merges the left one comes first.
        """
        result = np.ones(len(left), bool)
        at, undone = np.arange(len(left)), np.full(len(left), len(self.left))
        while len(at):
            whole = self.merged[_pair_hash(left, right)]
            early = (whole >= 0) & (whole < undone)
            result[at[early]] = False
            first = left > right
            open_ = ~early & (np.where(first, self.right[left], self.left[right]) >= 0)
            at, left, right, first = at[open_], left[open_], right[open_], first[open_]
            undone = np.where(first, left, right + 1)
            left, right = np.where(first, self.right[left], left), np.where(first, right, self.left[right])
        return result

    def _last_tokens(self, hashes, starts, ends, table, last) -> tuple[np.ndarray, np.ndarray]:
        """Last token of each prefix ``text[start:end]`` and where it begins.

        ``last`` holds, for each place, the last token of the prefix that ends there.
        """
        tokens, begins = np.full(len(starts), NONE), ends.copy()
        open_ = np.arange(len(starts))
        for size in self.sizes:
            fits = open_[ends[open_] - starts[open_] >= size]
            begin = ends[fits] - size
            found = table[hashes.of(begin, ends[fits])]
            known = found >= 0
            fits, begin, found = fits[known], begin[known], found[known]
            inner = begin > starts[fits]
            valid = ~inner
            valid[inner] = self.may_follow(last[begin[inner] - 1], found[inner])
            tokens[fits[valid]], begins[fits[valid]] = found[valid], begin[valid]
            open_ = open_[tokens[open_] < 0]
            if not len(open_):
                break
        return tokens, begins

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct, sorted, non-empty words, one after the other, and where each begins."""
        text, offsets = flat(words)
        hashes = SpanHashes(text)
        starts, sizes = offsets[:-1], np.diff(offsets)
        last, begin = np.full(len(text), NONE), np.zeros(len(text), np.int64)
        shared = np.zeros(len(words), np.int64)
        for depth in range(1, int(sizes.max(initial=0))):
            # Words longer than this depth have a node here; one that still agrees with the
            # word before it shares that word's node.
            active = np.flatnonzero(sizes > depth)
            place = starts[active] + depth - 1
            same = active > 0
            same &= shared[active] == depth - 1
            before = starts[active - 1] + depth - 1
            same[same] = (sizes[active[same] - 1] > depth) & (text[before[same]] == text[place[same]])
            shared[active[same]] = depth
            new = np.flatnonzero(~same)
            tokens, begins = self._last_tokens(hashes, starts[active[new]], place[new] + 1, self.inner, last)
            node = np.cumsum(~same) - 1
            last[place] = tokens[node]
            begin[place] = starts[active] + (begins - starts[active[new]])[node]
        tokens, begins = self._last_tokens(hashes, starts, offsets[1:], self.final, last)

        steps, at = [], np.arange(len(words))
        counts = np.zeros(len(words), np.int64)
        while len(at):
            steps.append((at, tokens))
            counts[at] += 1
            more = begins > starts[at]
            at, place = at[more], begins[more] - 1
            tokens, begins = last[place], begin[place]
        bounds = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])
        ids = np.empty(bounds[-1], np.int32)
        for step, (at, tokens) in enumerate(steps):
            ids[bounds[at + 1] - 1 - step] = tokens
        return ids, bounds

    def _encode_strings(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of stretches without ASCII white space, normalised and cut into words."""
        source = np.append(text, np.uint8(10))
        index, bounds = stretches(starts, ends - starts + 1)
        source = source[index]
        source[bounds[1:] - 1] = 10
        joined = unicodedata.normalize("NFC", source.tobytes().decode()).replace("\u03a3", "\u03c3").lower()
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        kinds = self.classes[points]
        begins = (kinds > 0) & ((kinds == 2) | (kinds != np.concatenate([[0], kinds[:-1]])))
        breaks = np.flatnonzero(points == 10)
        for number in np.unique(np.searchsorted(breaks, np.flatnonzero(points == 0x27))):
            a, b = (breaks[number - 1] + 1 if number else 0), breaks[number]
            begins[a:b] = False
            begins[[a + found.start() for found in self.pieces.finditer(joined[a:b])]] = True
        first = np.flatnonzero(begins)
        final = np.flatnonzero((kinds > 0) & (np.append(begins[1:], True) | (np.append(kinds[1:], 0) == 0))) + 1
        width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        place = np.concatenate([np.zeros(1, np.int64), np.cumsum(width)])
        encoded = np.frombuffer(joined.encode(), np.uint8)
        words, number = distinct_spans(encoded, place[first], place[final])
        order = pc.array_sort_indices(words).to_numpy()
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        ids, at = self.encode_words(words.take(pa.array(order)))
        number = rank[number]
        index, word_bounds = stretches(at[number], at[number + 1] - at[number])
        owners = np.searchsorted(first, np.concatenate([[0], breaks]))
        return ids[index], word_bounds[owners]

    def _encode_plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text, offsets = flat(texts)
        starts, ends, rows = word_spans(text, offsets)
        _, first, number = np.unique(SpanHashes(text).of(starts, ends), return_index=True, return_inverse=True)
        ids, at = self._encode_strings(text, starts[first], ends[first])
        index, bounds = stretches(at[number], at[number + 1] - at[number])
        return ids[index], bounds[np.searchsorted(rows, np.arange(len(texts) + 1))]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text, as a list array of 32-bit integers; a null text has none.

        Special tokens written in a text count as such, as they do in the library.
        """
        parts = [pa.array([], pa.list_(pa.int32()))]
        marked = np.zeros(len(texts), bool)
        for name in self.special:
            marked |= pc.match_substring(texts, name).fill_null(False).to_numpy(zero_copy_only=False)
        for begin, end in row_slices(texts):
            rows = texts.slice(begin, end - begin)
            if marked[begin:end].any():
                pieces = [self.cut.split(text or "") for text in rows.to_pylist()]
                flat_pieces = [piece for row in pieces for piece in row]
                ids, at = self._encode_plain(pa.array(["" if x in self.special else x for x in flat_pieces]))
                ids = [[self.special[x]] if x in self.special else ids[at[i]:at[i + 1]]
                       for i, x in enumerate(flat_pieces)]
                bounds = np.cumsum([0, *map(len, pieces)])
                values = [np.concatenate(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                ids, at = np.concatenate(values), np.cumsum([0, *map(len, values)])
            else:
                ids, at = self._encode_plain(rows)
            parts.append(pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())))
        return pa.concat_arrays(parts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Names of the tokens of each row, joined by spaces, as the library does for such files."""
        return joined(self.names, ids)


def joined(names: pa.Array, ids: pa.Array) -> pa.Array:
    """The names of each row's ids, joined by spaces."""
    bounds = pc.subtract(ids.offsets, ids.offsets[0])
    return pc.binary_join(pa.ListArray.from_arrays(bounds, pc.take(names, ids.flatten())), " ")


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def vocabulary_path(path: str | None = None) -> str:
    """The given vocabulary file, or the word-end vocabulary in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(text: Column, path: str | None = None) -> Column:
    """Token ids of a text column; null and empty texts have none."""
    path = vocabulary_path(path)

    @F.arrow_udf("array<int>")
    def compute(texts: pa.Array) -> pa.Array:
        return word_encoder(path).encode(texts)

    # Otherwise Spark would encode anew for each later use of the ids.
    return compute.asNondeterministic()(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """Text of a column of token ids."""
    path = vocabulary_path(path)

    @F.arrow_udf("string")
    def compute(rows: pa.Array) -> pa.Array:
        return word_encoder(path).decode(rows)

    return compute(ids)


def id_text(ids: Column) -> Column:
    """Token ids in decimal digits, joined by spaces."""

    @F.arrow_udf("string")
    def compute(rows: pa.Array) -> pa.Array:
        most = pc.max(rows.flatten()).as_py() or 0
        return joined(pa.array(map(str, range(most + 1))), rows)

    return compute(ids)


def round_trip(documents: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """(key, ids, digits, decoded): token ids of each text, as numbers and in digits, and the text made from them.

    All of it comes from one pass over a few texts at a time, which keeps the workers small.
    """
    path = vocabulary_path(path)
    schema = T.StructType([T.StructField(key, documents.schema[key].dataType), T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("digits", T.StringType()), T.StructField("decoded", T.StringType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        numbers = pa.array(map(str, range(len(encoder.names))))
        for batch in batches:
            for begin, end in row_slices(batch.column(1)):
                part = batch.slice(begin, end - begin)
                ids = encoder.encode(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids, joined(numbers, ids), encoder.decode(ids)], names=schema.names)

    return documents.select(key, text).mapInArrow(compute, schema)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens, and digests of the ids and of the decoded text, per document."""
    tokens = round_trip(read_table(spark, root, "documents"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2("digits", 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
