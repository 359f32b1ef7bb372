"""Removal of repeated passages against a plain search.  All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from featurework.llm import repeats

WINDOW = 50


def plain(rows):
    """Bytes, removed bytes, runs and digest of the rest per row, by a dictionary of all windows."""
    least, result = {}, []
    data = [(2**63 - 1 if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in data:
        for k in range(len(text) - WINDOW + 1):
            window = text[k:k + WINDOW]
            least[window] = min(i, least.get(window, i))
    for i, text in data:
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - WINDOW + 1):
            if least[text[k:k + WINDOW]] < i:
                gone[k:k + WINDOW] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        result.append((len(text), int(gone.sum()), int((gone[:-1] & ~np.r_[False, gone[:-2]][:len(text)]).sum()),
                       hashlib.sha256(kept).hexdigest()))
    return result


def made_up_rows():
    pick = random.Random(5)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 8))) for _ in range(60)]
    passages = [" ".join(pick.choice(words) for _ in range(pick.randint(6, 60))) for _ in range(12)]
    texts = []
    for _ in range(300):
        parts = [" ".join(pick.choice(words) for _ in range(pick.randint(0, 40))) for _ in range(3)]
        texts.append((pick.choice([" ", "", "\n"])).join([parts[0], pick.choice(passages), parts[1], pick.choice(passages)]))
    texts += [texts[3], texts[3], None, "", "short", "x " * 3000, "x " * 2000, " " * 500, "a" * 49, "a" * 50, "a" * 51, "a" * 51]
    texts += [passages[0][:70] + str(i) for i in range(300)]
    rows = [(i * 3 - 50, t) for i, t in enumerate(texts)]
    rows += [(None, texts[5]), (7, texts[8]), (7, texts[9] + "tail"), (7, texts[9] + "tail")]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("fewest", [100, 3])
def test_exactly_the_repeated_windows_are_removed(spark, monkeypatch, fewest):
    monkeypatch.setattr(repeats, "FEWEST", fewest)
    rows = made_up_rows()
    table = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_bytes int").repartition(5)
    got = repeats.without_repeats(table).collect()
    found = sorted((str(x.doc_id), x.n_bytes, x.n_removed, x.n_spans, hashlib.sha256(x.kept).hexdigest()) for x in got)
    assert found == sorted((str(i), *want) for (i, _), want in zip(rows, plain(rows)))


def test_an_empty_table_gives_an_empty_result(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_are_compressed_before_they_move():
    rows = [(i, t) for i, t in made_up_rows() if t is not None]
    batch = pa.record_batch([pa.array([i for i, _ in rows], pa.int64()), pa.array([t for _, t in rows])], ["doc_id", "text"])
    moved = pa.Table.from_batches(repeats._homed(1)([batch]))
    assert moved.nbytes < sum(len(t.encode()) for _, t in rows) / 2
    texts, ids, missing = repeats._ordered(moved)
    found = [(None if m else i, t.decode()) for i, t, m in zip(ids.tolist(), texts.to_pylist(), missing)]
    assert found == sorted(rows, key=lambda x: (2**63 - 1 if x[0] is None else x[0], x[1].encode()))


def test_a_part_sorted_in_pieces_gives_the_same_runs(monkeypatch):
    batch = pa.record_batch([pa.array(range(300), pa.int64()), pa.array([t or "" for _, t in made_up_rows()[:300]])], ["doc_id", "text"])
    anchors = pa.Table.from_batches(repeats._anchors(1, 1)([batch]))
    shared = pa.concat_tables(repeats._shared_anchors(1, 1, 1000)(anchors.filter(pc.equal(anchors["part"], k))) for k in (0, 1))
    moved = repeats._shared_stretches(1, 1, np.zeros(0, np.uint64))(pa.Table.from_batches(repeats._homed(1)([batch])), shared)
    moved, results = moved.filter(pc.equal(moved["part"], 0)), []
    for windows in (1 << 20, 500):
        monkeypatch.setattr(repeats, "SORTED_WINDOWS", windows)
        spans = repeats._repeated_spans(1, 1)(moved)
        results.append(sorted(zip(*(repeats._unpack(spans[c], np.uint32).tolist() for c in ("rows", "starts", "ends")))))
    assert results[0] == results[1] and len(results[0]) > 100
