"""Packs tokenised documents into training sequences of even cost and without padding.

What a document costs in training grows with its tokens and, through attention, with their
square.  Each batch of documents gets sequences for exactly its tokens.  The documents, in
descending order of cost, go to the cheapest sequence that still has room for them; those
that fit nowhere whole are cut.  What is left over from full sequences makes shorter ones
whose lengths are powers of two, which need no padding either.

Batches are packed alone, so nothing is shuffled and no task holds more than one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurework.llm.bpe import vocabulary_path, word_encoder
from featurework.llm.textarrays import stretches
from featurework.session import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 2
#: Length at which attention costs as much as all other work: six times the model's width.
EVEN_LENGTH = 6 * 1024


def cost(tokens: np.ndarray) -> np.ndarray:
    """Training cost of documents, in units of one token without attention."""
    return tokens + tokens * tokens / EVEN_LENGTH


def room_for(tokens: int, capacity: int) -> np.ndarray:
    """Lengths of the sequences that hold exactly so many tokens."""
    rest = tokens % capacity
    parts = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
    return np.array([capacity] * (tokens // capacity) + parts, np.int64)


def plan(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Pieces of documents as rows (document, start, length, sequence, offset), in order of sequence."""
    whole = sizes // capacity
    document = np.repeat(np.arange(len(sizes)), whole)
    start = (np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    full = np.column_stack([document, start, np.full(len(start), capacity), np.arange(len(start)),
                            np.zeros(len(start), np.int64)])
    rest = sizes - whole * capacity
    room = room_for(int(rest.sum()), capacity)
    used, load = np.zeros(len(room), np.int64), np.zeros(len(room))
    pieces = []
    for i in np.argsort(-cost(rest.astype(float)), kind="stable").tolist():
        left, at = int(rest[i]), int(whole[i]) * capacity
        while left:
            fits = room >= left
            if not fits.any():
                fits = room > 0
            best = int(np.where(fits, load, np.inf).argmin())
            size = min(left, int(room[best]))
            pieces.append((i, at, size, len(full) + best, int(used[best])))
            room[best] -= size
            used[best] += size
            load[best] += cost(float(size))
            left, at = left - size, at + size
    pieces = np.vstack([full, np.array(pieces, np.int64).reshape(-1, 5)])
    return pieces[np.lexsort((pieces[:, 4], pieces[:, 3]))]


def pack(documents: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None,
         capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their place in a sequence, one row per piece.

    ``start`` counts the document's tokens before the piece, ``doc_tokens`` all of them with
    the final ``END_OF_DOCUMENT``; ``ids`` holds the piece's tokens as little-endian 32-bit
    numbers; ``offset`` is the piece's place in the sequence ``sequence_id``.  A null or empty
    text is a document of the final token alone.  Repeated rows are packed once each.
    """
    path = vocabulary_path(vocabulary)
    schema = T.StructType([T.StructField(key, documents.schema[key].dataType)] + [
        T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")
    ] + [T.StructField("ids", T.BinaryType())])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 33
        for batch in rows:
            if not batch.num_rows:
                continue
            ids = word_encoder(path).encode(batch.column(1))
            bounds = ids.offsets.to_numpy().astype(np.int64)
            tokens = np.insert(ids.flatten().to_numpy(), bounds[1:] - bounds[0], END_OF_DOCUMENT).astype("<u4")
            bounds = bounds - bounds[0] + np.arange(len(bounds))
            document, start, length, sequence, offset = plan(np.diff(bounds), capacity).T
            index, ends = stretches(bounds[document] + start, length)
            packed = pa.Array.from_buffers(pa.binary(), len(document), [
                None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(tokens[index])])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(document)), pa.array(start), pa.array(length),
                pa.array(np.diff(bounds)[document]), pa.array(sequence + sequences), pa.array(offset), packed],
                names=schema.names)
            sequences += int(sequence.max()) + 1

    return documents.select(key, text).mapInArrow(batches, schema)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every row of ``documents``, with a checksum of its tokens."""
    pieces = pack(read_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
