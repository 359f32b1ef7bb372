"""Removal of passages that an earlier document holds already, by a depth-limited radix sort.

Two documents share a passage where strings of ``WINDOW`` bytes, here called windows, are equal.
Sorting all windows of a corpus by their leading bytes, one digit after the other and no deeper than
``WINDOW`` bytes, puts equal ones side by side.  A group that comes from one document alone is left
out of the next digit's pass, so most windows leave the sort early.

The first pass is a shuffle.  Its digit is the anchor of a window: of all strings of ``GRAM`` bytes in
it, the one with the smallest hash.  Equal windows have equal anchors, and about twenty neighbouring
windows share theirs, so one value stands for all of them.  Only stretches of windows whose anchor
occurs in two documents or more are moved, as text, and sorted by their bytes within tasks.

Values travel packed, many to a row.  Within a batch, repeats of one anchor or of one stretch are
judged at once and only the outermost documents go on, so a passage that a large part of the corpus
holds reaches no task more than once or twice per batch.  Packed values and texts are compressed before
they move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurework.llm.textarrays import SpanHashes, flat, row_slices, stretches
from featurework.session import read_table, written

WINDOW = 50
GRAM = 16
#: A stretch with more windows than this is cut, so that long monotonous texts fall into equal pieces.
LONGEST = 64
#: Text bytes for each part of the shuffles.
PART_BYTES = 24 << 20
#: An anchor in one of ``COMMON`` documents, and ``FEWEST`` at least, is frequent: its windows are shuffled one by one.
#: At most ``COMMON`` times the mean number of anchors in a document can be so.
COMMON, FEWEST = 1000, 100

_LAST = np.iinfo(np.int64).max
#: Windows of a part that are sorted at once.
SORTED_WINDOWS = 1 << 20
_TEXTS = "part long, docs binary, missing binary, sizes binary, text binary"
_ANCHORS = "part long, docs binary, anchors binary, holders binary"
_SHARED = "part long, anchors binary"
_STRETCHES = "part long, docs binary, rows binary, starts binary, sizes binary, bins binary, text binary"
_SPANS = "part long, rows binary, starts binary, ends binary"


def _compressed(data: np.ndarray) -> bytes:
    """Bytes behind their number, which reading them takes."""
    return len(data).to_bytes(8, "little") + pa.compress(pa.py_buffer(data), codec="zstd", asbytes=True)


def _bytes(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The bytes of each row of a compressed column."""
    found = []
    for value in column:
        data = value.as_buffer()
        size = int.from_bytes(data[:8], "little")
        found.append(np.frombuffer(pa.decompress(data[8:], size, codec="zstd") if size else b"", np.uint8))
    return found


def _pack(values: np.ndarray) -> bytes:
    """Values as bytes, all first bytes before all second ones, which compresses well."""
    split = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return _compressed(np.ascontiguousarray(split).ravel())


def _unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    parts = [np.ascontiguousarray(x.reshape(size, -1).T).view(dtype).ravel() for x in _bytes(column)]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def _unpack_text(column: pa.ChunkedArray) -> np.ndarray:
    parts = _bytes(column)
    return np.concatenate(parts) if parts else np.zeros(0, np.uint8)


def _by_part(schema: str, part: np.ndarray, *columns: np.ndarray, text: list | None = None) -> pa.RecordBatch:
    """One row per part with its values packed."""
    order = np.argsort(part, kind="stable")
    part, columns = part[order], [c[order] for c in columns]
    first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
    ends = np.r_[first[1:], len(part)].astype(np.int64)
    arrays = [pa.array(part[first], pa.int64())]
    arrays += [pa.array([_pack(c[a:b]) for a, b in zip(first, ends)], pa.binary()) for c in columns]
    if text is not None:
        source, starts, sizes = text
        starts, sizes = starts[order], sizes[order]
        arrays.append(pa.array([_compressed(source[stretches(starts[a:b], sizes[a:b])[0]]) for a, b in zip(first, ends)],
                               pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, names=[field.split()[0] for field in schema.split(", ")])


def _home(ids: np.ndarray, homes: int) -> np.ndarray:
    """The part in which a document is."""
    return (ids ^ (ids >> 7) ^ (ids >> 17)) % homes


def _homed(homes: int):
    """Documents by home, their texts packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in row_slices(batch["text"], 16 << 20):
                text, offsets = flat(batch["text"].slice(begin, end - begin))
                ids = batch["doc_id"].slice(begin, end - begin)
                missing = ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint8)
                doc, size = ids.fill_null(_LAST).to_numpy(zero_copy_only=False), np.diff(offsets)
                yield _by_part(_TEXTS, _home(doc, homes), doc, missing, size, text=[text, offsets[:-1], size])

    return run


def anchored_stretches(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring windows with one anchor: anchor, row, first window and number of windows.

    An anchor is told by 48 bits of its hash, as others that share them are only moved in vain.
    """
    if len(text) < WINDOW:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    least = SpanHashes(text).of(slice(None, -GRAM), slice(GRAM, None))
    width, reach = WINDOW - GRAM + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[: len(least)] == row[WINDOW - 1 :]
    edge = np.ones(len(least), bool)
    edge[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]) | (row[1 : len(least)] != row[: len(least) - 1])
    first = np.flatnonzero(edge)
    size = np.diff(np.r_[first, len(least)])
    first, size = first[inside[first]], size[inside[first]]
    pieces = -(-size // LONGEST)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first, size = np.repeat(first, pieces) + nth * LONGEST, np.minimum(np.repeat(size, pieces) - nth * LONGEST, LONGEST)
    return least[first] >> np.uint64(16), row[first], first, size


def _groups(*keys: np.ndarray, then: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """An order by the keys, and by ``then`` where they are equal; and where each new group of equal keys begins."""
    order = np.lexsort([*([] if then is None else [then]), *reversed(keys)])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.flatnonzero(new)


def _anchors(parts: int, homes: int):
    """Anchors of each document by part; those of a batch's middle holders go to the document's own part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].fill_null(_LAST).to_numpy(zero_copy_only=False)
            for begin, end in row_slices(batch["text"], 4 << 20):
                text, offsets = flat(batch["text"].slice(begin, end - begin))
                anchor, row, _, _ = anchored_stretches(text, offsets)
                if not len(anchor):
                    continue
                doc = ids[begin:end][row]
                order, first = _groups(anchor, doc)
                anchor, doc = anchor[order][first], doc[order][first]
                order, first = _groups(anchor, then=doc)
                anchor, doc, count = anchor[order], doc[order], np.diff(np.r_[first, len(order)])
                outer = np.zeros(len(anchor), bool)
                outer[first] = outer[first + count - 1] = True
                holders = np.zeros(len(anchor), np.uint32)
                holders[first] = count
                part = np.where(outer, (anchor % np.uint64(parts)).astype(np.int64), parts + _home(doc, homes))
                yield _by_part(_ANCHORS, part, doc, anchor, holders)

    return run


def _shared_anchors(parts: int, homes: int, frequent: int):
    """Of the anchors in a part, those of two documents or more, by home; and, under part -1, the frequent ones."""

    def run(table: pa.Table) -> pa.Table:
        doc, anchor = _unpack(table["docs"], np.int64), _unpack(table["anchors"], np.uint64)
        holders = _unpack(table["holders"], np.uint32)
        part = _home(doc, homes)
        if table["part"][0].as_py() < parts:
            order, first = _groups(anchor, then=doc)
            doc, anchor, holders, part = doc[order], anchor[order], holders[order].astype(np.int64), part[order]
            count = np.diff(np.r_[first, len(order)])
            several = doc[first] != doc[first + count - 1]
            common = first[several & (np.add.reduceat(holders, first) >= frequent)]
            keep = np.r_[np.flatnonzero(np.repeat(several, count)), common]
            part = np.r_[part[keep[: len(keep) - len(common)]], np.full(len(common), -1)]
            anchor = anchor[keep]
        order, first = _groups(part, anchor)
        return pa.Table.from_batches([_by_part(_SHARED, part[order][first], anchor[order][first])])

    return run


def _ordered(docs: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts of a part, their ids and which ids are missing, by id and text, so that places are the same at each reading."""
    size = _unpack(docs["sizes"], np.int64)
    texts = _strings(_unpack_text(docs["text"]), np.r_[0, np.cumsum(size)])
    table = pa.table([pa.array(_unpack(docs["docs"], np.int64)), texts, pa.array(_unpack(docs["missing"], np.uint8))],
                     names=["id", "text", "missing"])
    table = table.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
    texts = table["text"].chunk(0) if table["text"].num_chunks else pa.array([], pa.large_binary())
    return texts, table["id"].to_numpy(), table["missing"].to_numpy() > 0


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _shared_stretches(parts: int, homes: int, frequent: np.ndarray):
    """The text of all stretches whose anchor is shared; of equal ones only that of the smallest document."""

    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        texts, ids, _ = _ordered(docs)
        known = np.unique(_unpack(shared["anchors"], np.uint64))
        batches = []
        for begin, end in row_slices(texts, 4 << 20) if len(known) else ():
            text, offsets = flat(texts.slice(begin, end - begin))
            anchor, row, first, size = anchored_stretches(text, offsets)
            place = np.minimum(np.searchsorted(known, anchor), len(known) - 1)
            keep = known[place] == anchor
            anchor, row, first, size = anchor[keep], row[keep], first[keep], size[keep]
            single = np.isin(anchor, frequent)
            times = np.where(single, size, 1)
            index, _ = stretches(np.where(single, first, 0), times)
            first = np.where(np.repeat(single, times), index, np.repeat(first, times))
            anchor, row, size = np.repeat(anchor, times), np.repeat(row, times), np.repeat(np.where(single, 1, size), times)
            if not len(anchor):
                continue
            doc, start = ids[begin:end][row], first - offsets[row]
            whole = SpanHashes(text).of(first, first + size + WINDOW - 1)
            key = np.where(np.repeat(single, times), whole, anchor)
            order, groups = _groups(anchor, whole, then=doc)
            least = np.repeat(doc[order][groups], np.diff(np.r_[groups, len(order)]))
            known_repeat = np.zeros(len(doc), bool)
            known_repeat[order] = doc[order] > least
            home = _home(doc, homes)
            part = np.where(known_repeat, parts + home, (key % np.uint64(parts)).astype(np.int64))
            rows, bins = (row + begin).astype(np.uint32), (key // np.uint64(parts)).astype(np.uint8)
            batches.append(_by_part(_STRETCHES, part, doc, rows, start.astype(np.uint32), size.astype(np.uint8), bins,
                                    text=[text, first, np.where(known_repeat, 0, size + WINDOW - 1)]))
        schema = pa.schema([("part", pa.int64())] + [(c.split()[0], pa.binary()) for c in _STRETCHES.split(", ")[1:]])
        return pa.Table.from_batches(batches, schema)

    return run


def repeated_windows(text: np.ndarray, places: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows, given by their places in a text, equal one of a document with a smaller id.

    Each pass orders the windows left within their groups by the next eight bytes, splits the groups
    there, and drops those of one document.
    """
    eights = np.lib.stride_tricks.as_strided(text, (max(len(text) - 7, 0), 8), (1, 1), writeable=False)
    left, group = np.arange(len(places)), np.zeros(len(places), np.int64)
    repeated = np.zeros(len(places), bool)
    for depth in [*range(0, WINDOW - 8, 8), WINDOW - 8]:
        if not len(left):
            break
        digit = np.ascontiguousarray(eights[places[left] + depth]).view(np.uint64).ravel()
        order, first = _groups(group, digit)
        left, count = left[order], np.diff(np.r_[first, len(order)])
        low, high = np.minimum.reduceat(docs[left], first), np.maximum.reduceat(docs[left], first)
        keep = np.repeat(low < high, count)
        left, group, least = left[keep], np.repeat(np.arange(len(first)), count)[keep], np.repeat(low, count)[keep]
    if len(left):
        repeated[left] = docs[left] > least
    return repeated


def repeated_runs(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows that repeat one of an earlier document: which stretch, its first such window and the end."""
    size = np.diff(offsets) - WINDOW + 1
    number = _strings(data, offsets).dictionary_encode().indices.to_numpy()
    order, first = _groups(number, then=docs)
    least = np.empty(len(docs), np.int64)
    least[order] = np.repeat(docs[order][first], np.diff(np.r_[first, len(order)]))
    # Stretches that equal one of a smaller document repeat as a whole; the rest is sorted by bytes.
    whole = np.flatnonzero(docs > least)
    rest = np.flatnonzero(docs == least)
    places, _ = stretches(offsets[rest], size[rest])
    owner = np.repeat(rest, size[rest])
    found = np.flatnonzero(repeated_windows(data, places, docs[owner]))
    begins = np.ones(len(found), bool)
    begins[1:] = (found[1:] != found[:-1] + 1) | (owner[found[1:]] != owner[found[:-1]])
    a = np.flatnonzero(begins)
    b = np.r_[a[1:], len(found)].astype(np.int64)[: len(a)] - 1
    part_of = owner[found[a]]
    return (np.r_[whole, part_of], np.r_[np.zeros(len(whole), np.int64), places[found[a]] - offsets[part_of]],
            np.r_[size[whole], places[found[b]] - offsets[part_of] + 1])


def _repeated_spans(parts: int, homes: int):
    """Runs of windows in a part that repeat one of an earlier document, by home.

    Equal windows are in one bin, so a part is sorted a few bins at a time.
    """

    def run(table: pa.Table) -> pa.Table:
        doc, row = _unpack(table["docs"], np.int64), _unpack(table["rows"], np.uint32)
        start, size = _unpack(table["starts"], np.uint32), _unpack(table["sizes"], np.uint8).astype(np.int64)
        home = _home(doc, homes)
        if table["part"][0].as_py() >= parts:
            return pa.Table.from_batches([_by_part(_SPANS, home, row, start, (start + size).astype(np.uint32))])
        bins, data = _unpack(table["bins"], np.uint8), _unpack_text(table["text"])
        offsets = np.r_[0, np.cumsum(size + WINDOW - 1)]
        order = np.argsort(bins, kind="stable")
        edges = np.unique(np.searchsorted(bins[order], np.arange(257)))
        windows = np.r_[0, np.cumsum(size[order])][edges]
        found, at = [], 0
        while at < len(edges) - 1:
            end = max(int(np.searchsorted(windows, windows[at] + SORTED_WINDOWS, side="right")) - 1, at + 1)
            some = order[edges[at] : edges[end]]
            index, bounds = stretches(offsets[some], size[some] + WINDOW - 1)
            which, a, b = repeated_runs(data[index], bounds, doc[some])
            found.append((some[which], a, b))
            at = end
        which, a, b = (np.concatenate(x) for x in zip(*found))
        return pa.Table.from_batches([_by_part(_SPANS, home[which], row[which], (start[which] + a).astype(np.uint32),
                                               (start[which] + b).astype(np.uint32))])

    return run


def _remainders(docs: pa.Table, spans: pa.Table) -> pa.Table:
    """Each document's bytes outside the repeated windows, with counts."""
    texts, ids, missing = _ordered(docs)
    row, start, end = (_unpack(spans[name], np.uint32).astype(np.int64) for name in ("rows", "starts", "ends"))
    order = np.argsort(row, kind="stable")
    row, start, end = row[order], start[order], end[order]
    counts, kept = [], []
    for begin, stop in row_slices(texts, 4 << 20):
        text, offsets = flat(texts.slice(begin, stop - begin))
        a, b = np.searchsorted(row, [begin, stop])
        base = offsets[row[a:b] - begin]
        depth = np.bincount(base + start[a:b], minlength=len(text) + 1)
        depth -= np.bincount(base + end[a:b] + WINDOW - 1, minlength=len(text) + 1)
        gone = np.cumsum(depth)[:-1] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        opens[heads] = gone[heads]
        removed, runs = np.r_[0, np.cumsum(gone)][offsets], np.r_[0, np.cumsum(opens)][offsets]
        counts.append(np.stack([np.diff(offsets), np.diff(removed), np.diff(runs)]))
        kept.append(pa.Array.from_buffers(pa.large_binary(), stop - begin, [
            None, pa.py_buffer(offsets - removed), pa.py_buffer(text[~gone])]).cast(pa.binary()))
    sizes = np.concatenate(counts, axis=1) if counts else np.zeros((3, 0), np.int64)
    return pa.table([pa.array(ids, mask=missing), *(pa.array(x, pa.int64()) for x in sizes), pa.chunked_array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text without the passages that a document with a smaller id holds too.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Every byte is removed that lies in a
    string of ``WINDOW`` bytes which also occurs in a document with a smaller id.  Returns, per row,
    ``doc_id``, ``n_bytes`` of the text, ``n_removed`` of them, ``n_spans`` (runs of removed bytes)
    and ``kept``, the other bytes; these are binary, as a passage may end within a character.

    A null text is empty.  Texts below ``WINDOW`` bytes stay whole.  Rows with one id never remove
    each other's text, and a null id counts as the largest.
    """
    size = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-(size[0] or 0) // PART_BYTES))
    homes = parts | 1
    frequent = max(size[1] // COMMON, FEWEST)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    homed = rows.mapInArrow(_homed(homes), _TEXTS).groupBy("part")
    shared = written(rows.mapInArrow(_anchors(parts, homes), _ANCHORS)
                     .groupBy("part").applyInArrow(_shared_anchors(parts, homes, frequent), _SHARED), "anchors")
    common = shared.where("part = -1").select("anchors").collect()
    common = _unpack(pa.chunked_array([pa.array([bytes(x.anchors) for x in common], pa.binary())]), np.uint64)
    spans = (homed.cogroup(shared.where("part >= 0").groupBy("part"))
             .applyInArrow(_shared_stretches(parts, homes, common), _STRETCHES)
             .groupBy("part").applyInArrow(_repeated_spans(parts, homes), _SPANS))
    return homed.cogroup(spans.groupBy("part")).applyInArrow(
        _remainders, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repeated bytes of every document, and the digest of what is left."""
    left = without_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
