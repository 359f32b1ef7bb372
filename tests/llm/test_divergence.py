"""Divergence of sources against plain counting.  All texts are made up for the tests."""

import collections
import random
import re

import pyarrow as pa
import pytest

from featurework.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows):
    rows = [tuple(x or "" for x in row) for row in rows]
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    holders, counts = collections.Counter(), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        terms = [t.translate(upper) for t in TERM.findall(text)]
        holders.update((lang, t) for t in set(terms))
        counts[lang, source].update(terms)
    result = []
    for lang in {r[1] for r in rows}:
        kept = [t for (where, t), n in holders.items() if where == lang and n >= 30]
        sources = sorted(s for where, s in counts if where == lang)
        whole = sum((counts[lang, s] for s in sources), collections.Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, p[s][t] - q[t]) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 50)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                result += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(items[:most])]
    return sorted(result)


def test_full_blocks_are_handed_on_as_sorted_runs(monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_ENTRIES", 50)
    texts = [f"w{chr(97 + i % 26)} w{chr(97 + i % 7)}" for i in range(400)]
    batch = pa.record_batch({"text": texts, "lang": ["en"] * 400, "source": [f"s{i % 5}" for i in range(400)]})
    runs = list(divergence.index_blocks(batch.slice(k, 40) for k in range(0, 400, 40)))
    assert len(runs) > 1 and all(run["term"].to_pylist() == sorted(run["term"].to_pylist()) for run in runs)
    total = collections.Counter()
    for run in runs:
        total.update({(x["term"], x["source"]): x["n"] for x in run.to_pylist()})
    assert total == collections.Counter((t, f"s{i % 5}") for i, text in enumerate(texts) for t in text.split())


@pytest.mark.parametrize("sources", [256, 3])
def test_divergence_equals_plain_counting(spark, monkeypatch, sources):
    monkeypatch.setattr(divergence, "SOURCES", sources)
    pick = random.Random(2)
    words = ["Été", "Ärger", "ÄRGER", "日本", "a", "B", "don't", "x1y", "_", "\x00", "42"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120)]
    rows = []
    for i in range(900):
        source = pick.choice([None, "", "s1", "s2", "s3", "s4", "s5", "S1", "é"])
        some = words[: 20 + 12 * len(source or "")]
        rows.append((" ".join(pick.choice(some) for _ in range(pick.randint(0, 40))), pick.choice(["en", "en", "fr", None]), source))
    rows += [("rare words only", "de", "a"), (None, "de", "b"), ("", "de", "c"), ("lonely", "nl", "only")] + [("same same", "en", "twin")] * 40
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, rank int").repartition(4)
    got = divergence.source_divergence(table)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
