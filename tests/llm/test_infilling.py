"""Fill-in-the-middle examples against a plain regular expression.  All texts are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from featurework.llm import infilling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(key, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    a, b, c, d = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    units = UNIT.findall(text)
    assert "".join(units) == text
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 50:
        return n, "plain", None, None, text
    i, j = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    if d % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_a_plain_version_and_can_be_undone(spark):
    pick = random.Random(11)
    pieces = [" ", "\t", "\r\n", "\x0b", "\x0c", "\x08", "\x0e", "\x1f", "\x00", "!", "a", "word", "é", " ", "日本", "😀", "\x7f", "<", "P>", "<S"]
    texts = ["".join(pick.choice(pieces) for _ in range(pick.randint(0, 60))) for _ in range(1500)]
    texts += [None, "", " ", "\n\n", "a", "a ", " a", "x " * 30_000, "y" * 50_000, "one <M> two", "the same", "the same"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id here"), (3, "an id again"), (3, "an id again")]
    table = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, form string").repartition(3)
    got = infilling.examples(table).withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    found = sorted(((str(x.doc_id), x.n, x.form, x.prefix_chars, x.middle_chars, x.output, x.back) for x in got), key=repr)
    assert found == sorted(((str(i), *plain(i, t), t or "") for i, t in rows), key=repr)
    assert {x.form for x in got} == {"plain", "psm", "spm"}


def test_an_empty_table_gives_no_examples(spark):
    assert infilling.examples(spark.createDataFrame([], "doc_id long, text string")).count() == 0
