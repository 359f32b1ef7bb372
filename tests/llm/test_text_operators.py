"""Rules, secrets, fingerprints, tokens and packing against plain brute-force versions.

All texts are made up for the tests, the credentials among them too.
"""

import collections
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featurework.llm import bpe, fingerprints, packing, quality_rules, secrets

random.seed(3)
ODD = [None, "", " \n\t ", "a", "a a a a a a", "one two three\n\none two three\nfour", "é\x0bü\x0c#*$ | <b>",
       " ".join(random.choice("ab") for _ in range(300)), "x " * 20_000]


def frame(spark, values, kind="text string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"doc_id long, {kind}")


def test_measures_equal_a_plain_count(spark):
    got = frame(spark, ODD).select("doc_id", quality_rules.measure(F.col("text")).alias("m")).select("doc_id", "m.*").collect()
    for x in got:
        text = ODD[x.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert tuple(x)[1:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                len(lines) - len(set(lines)), len(covered))


def test_a_host_of_failures_is_rejected_and_a_small_one_is_not(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 20 else "bad", "fine") for i in range(400)]
    rows += [(1000 + i, "bad" if i % 10 else good, "poor") for i in range(100)] + [(2000, good, None), (2001, None, "tiny")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_words", F.lit("own"))
    kept = {x.doc_id for x in quality_rules.judge(table).where("kept").collect()}
    assert kept == {i for i in range(400) if i % 20} | {2000}
    filtered = quality_rules.keep_good(table)
    assert {x.doc_id for x in filtered.collect()} == kept and filtered.columns == table.columns
    assert quality_rules.judge(table.limit(0)).count() == 0


def test_known_secrets_equal_plain_regular_expressions(spark):
    letters = ["token", "api_key", "SECRET", "=", ": ", '"', "AKIA", "ABCDEFGH1234", "deadbeef", "0123456789abcdef", " ", "é", "\n", "zz"]
    values = ["".join(random.choice(letters) for _ in range(40)) for _ in range(200)] + [None, ""]
    got = frame(spark, values).select("doc_id", secrets.secret_spans(F.col("text")).alias("s")).collect()
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for x in got:
        text = values[x.doc_id] or ""
        want = [(m.start(), m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 8]
        want += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        order = ["assign", "access", "hex"]
        want.sort(key=lambda s: (s[0], order.index(s[2])))
        assert [tuple(s) for s in x.s if s.kind != "entropy"] == want


def test_random_strings_are_secrets_and_readable_ones_are_not(spark):
    values = {"key k9Fh3LqX0vTz7PwB2nRy5cMj end": "key [SECRET] end", "id 123e4567-e89b-12d3-a456-426614174000": None,
              "see docs/guides/getting-started-2024": None, "20240101-20240202-20240303": None, "a1" * 15: None,
              "password=hunter2hunter2 é": "[SECRET] é"}
    got = frame(spark, list(values)).select("text", secrets.masked(F.col("text")).alias("masked")).collect()
    assert {x.text: x.masked for x in got} == {text: masked or text for text, masked in values.items()}


def test_few_random_strings_of_any_class_are_missed(spark):
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    made = random.Random(4)
    for letters in (lower, lower.upper(), lower + lower.upper(), lower + digits, lower + lower.upper() + digits):
        # Random strings made up for the test.
        keys = ["".join(made.choices(letters, k=20)) for _ in range(1000)]
        found = frame(spark, keys).where(F.size(secrets.secret_spans(F.col("text"))) > 0).count()
        assert found >= 970, letters
    words = ["internationalization", "Geschwindigkeitsbegrenzung", "anticonstitutionnellement", "getElementsByTagName"]
    assert frame(spark, words).where(F.size(secrets.secret_spans(F.col("text"))) > 0).count() == 0


def test_window_entropy_equals_a_count_of_each_window(spark):
    made = random.Random(8)
    strings = ["".join(made.choices("aaabcdXYZ019+/_=-"[:made.randint(1, 17)], k=n)) for n in [20, 21, 39, 40, 41, 300] * 5]
    got = frame(spark, strings).select("text", secrets.window_entropy(F.col("text")).alias("bits")).collect()

    def plain(window):
        return -sum(n / 20 * math.log2(n / 20) for n in collections.Counter(window).values())

    for x in got:
        assert abs(x.bits - max(plain(x.text[i:i + 20]) for i in range(len(x.text) - 19))) < 1e-9


def test_random_letters_after_a_prefix_are_secrets_and_paths_are_not(spark):
    # Keys made up for the test.
    keys = ["key-QwXzPkLmVbNtRsYhGfDc", "live_zqXvKwPjRtBnMcGdHfLs"]
    paths = ["src/main/resources/messages", "Internationalization2024", "/usr/share/documentation/licenses", "-" * 40]
    got = frame(spark, keys + paths).where(F.size(secrets.secret_spans(F.col("text"))) > 0).select("text").collect()
    assert {x.text for x in got} == set(keys)


def test_many_secrets_in_one_text_keep_their_places(spark):
    made = random.Random(9)
    # Random strings made up for the test.
    words = ["".join(made.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=40)) for _ in range(700)]
    text = " é ".join(words)
    (got,) = frame(spark, [text]).select(secrets.secret_spans(F.col("text")).alias("s")).collect()
    assert [text[s.start:s.end] for s in got.s] == words
    empty = frame(spark, [""]).limit(0).select(secrets.secret_spans(F.col("text")).alias("s"))
    assert empty.count() == 0


def test_spans_and_common_extensions_of_prefix_hashes():
    text = np.frombuffer(("abcde" * 40 + "x" + "abcde" * 30).encode(), np.uint8)
    hashes = fingerprints.PrefixHashes(text)
    starts, ends = np.array([0, 5, 201, 0]), np.array([5, 10, 206, 6])
    assert len(set(hashes.spans(starts, ends).tolist())) == 2
    first, second = np.array([0, 0, 3, 199]), np.array([201, 5, 4, 350])
    def plain(i, j):
        n = 0
        while max(i, j) + n < len(text) and text[i + n] == text[j + n]:
            n += 1
        return n
    assert hashes.common_extension(first, second).tolist() == [plain(i, j) for i, j in zip(first, second)]


def test_likeness_of_fingerprints(spark):
    random.seed(3)
    base = "".join(random.choice("abcdefgh ") for _ in range(3000))
    pairs = [(base, base), (base, base[:2250] + "z" * 750), (base, "z" + base), (base, "q" * 3000), ("", None), ("ab", "ac")]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    got = rows.select("i", fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))).alias("n"))
    n = [x.n for x in sorted(got.collect())]
    assert n[0] == 1 and 0.65 < n[1] <= 0.75 and n[2] > 0.85 and n[3] == 0 and n[4] == 1 and n[5] == 0.5


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


TEXTS = ["<|endoftext|>a<|startoftext|> b<|ENDOFTEXT|>", "ΑΣ ΣΑΣ İstanbul ǅ", "it's don't O'Re'll 12a3'", "\x1ca\x1f b\x85c　d",
         "é ﬁ Å ̈́ 日本語 😀😀", "a" * 500, "ZZqqxxjj" * 40, "\x00﻿​", "", "  ", "'", "\n'\n"]
TEXTS += ["".join(random.choice("abcdeimnorstuéß0.'-<|> ") for _ in range(300)) for _ in range(300)]


def test_tokens_equal_those_of_the_library(spark, library):
    table = frame(spark, [*TEXTS, None]).select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    for x in table.select("doc_id", "ids", bpe.decode(F.col("ids")).alias("back"), bpe.id_text(F.col("ids")).alias("digits")).collect():
        want = library.encode([*TEXTS, ""][x.doc_id], add_special_tokens=False).ids
        assert x.ids == want and x.back == library.decode(want, skip_special_tokens=False)
        assert x.digits == " ".join(map(str, want))
    whole = bpe.round_trip(frame(spark, [*TEXTS, None]).withColumn("ids", F.lit("own")))
    assert sorted(map(tuple, whole.collect())) == sorted(
        map(tuple, table.select("doc_id", "ids", bpe.id_text(F.col("ids")), bpe.decode(F.col("ids"))).collect()))


def test_every_token_is_packed_once(spark, library):
    texts = [*TEXTS, None, "word " * 9000, "word " * 9000]
    table = frame(spark, texts).withColumn("offset", F.lit("own"))
    pieces = packing.pack(table, capacity=512).collect()
    documents, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for x in pieces:
        assert len(x.ids) == 4 * x.length
        documents[x.doc_id].append(x)
        sequences[x.sequence_id].append(x)
    for i, text in enumerate(texts):
        parts = sorted(documents[i], key=lambda x: x.start)
        ids = np.frombuffer(b"".join(x.ids for x in parts), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert all(x.doc_tokens == len(ids) for x in parts)
        assert [x.start for x in parts] == np.cumsum([0, *[x.length for x in parts]])[:-1].tolist()
    for parts in sequences.values():
        parts.sort(key=lambda x: x.offset)
        sizes = [x.length for x in parts]
        assert [x.offset for x in parts] == np.cumsum([0, *sizes])[:-1].tolist()
        assert sum(sizes) <= 512 and sum(sizes).bit_count() == 1
    assert packing.pack(table.limit(0)).count() == 0


def test_costly_documents_are_spread():
    sizes = np.array([400] * 4 + [20] * 110)
    pieces = packing.plan(sizes, 512)
    long = pieces[pieces[:, 2] == 400]
    assert len(set(long[:, 3])) == 4


def test_no_texts():
    assert len(fingerprints.fingerprint_texts(pa.array([], pa.string()))) == 0


def test_likeness_covers_the_whole_text():
    pick = random.Random(8)
    words = ["".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 9))) for _ in range(3000)]
    text = [pick.choice(words) for _ in range(1000)]
    ends = ["first", *text[1:-1], "last"]
    scattered = [("changed" if i % 100 == 50 else w) for i, w in enumerate(text)]
    other = [pick.choice(words) for _ in range(1000)]
    column = pa.array(["unlike it", *map(" ".join, (text, ends, scattered, text[500:] + text[:500], other)), "", None])
    prints = fingerprints.fingerprint_texts(column)
    likeness = [fingerprints.fingerprint_likeness(prints[1], x) for x in prints]
    assert min(likeness[2:5]) > 0.8 and max(likeness[0], *likeness[5:]) < 0.1 and likeness[1] == 1
    assert prints[1:3] == fingerprints.fingerprint_texts(column.slice(1, 2)) and prints[6] == prints[7]
