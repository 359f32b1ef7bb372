"""Secrets in texts: known forms, and strings that look random.

Known forms are found by regular expressions.  Other candidates are strings of at least
``WINDOW`` letters, digits and symbols; a window slides over each with a running count of
every character, so a step costs the same however wide the window is.  A
candidate is reported if its best window reaches the limit of its character class and no
allow-listed form explains it.  Everything is a column function.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurework.llm.columns import bind
from featurework.session import read_table

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Patterns of the known forms, in the order in which spans with equal starts are listed.
#: A run of hex digits or capitals is taken whole, so a least length can stand in the pattern.
KINDS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
MIN_ASSIGNED = 8

WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Least entropy in bits per character of the best window, by the characters of the string.  Of random
#: strings of ``WINDOW`` characters of each class, about 1 % stay below it; of longer ones, fewer.
ENTROPY = {r"[0-9a-f]+": 2.9, r"[0-9A-F]+": 2.9, r"[a-z]+|[A-Z]+": 3.2, r"[^A-Z]+|[^a-z]+": 3.4,
           r"[A-Za-z]+": 3.58, r".+": 3.64}
#: Pairs of letters that are rare in English, French, German and Spanish words.  They make up more than half of
#: the pairs in random letters.  Words, names and paths (``WORDS``) with less than the share ``READABLE`` of
#: rare pairs to letters are harmless.
RARE_PAIRS = (
    "a[fjkvxz]|b[bcdfghijkmnpqrstuvwxyz]|c[bcdfgjlmnpqrsuvwxyz]|d[cdfgjkmpquvxyz]|e[fjxy]|f[bcdfgjkmnpquvwxyz]|"
    "g[cdfgjkmpquvwxyz]|h[dfjmqxy]|i[fjkuwxyz]|j[bcdefghijklmnopqrstuvwxyz]|k[abcdfghijklmnopqrstuvwxyz]|"
    "l[bcdfghjkmnpqrstuvwxz]|m[bcdfghjklmnpqrstuvwxyz]|n[fjxy]|o[hjkpqvxyz]|p[bcdghijklmnpqstuvwxyz]|"
    "q[abcdefghijklmnopqrstvwxyz]|r[fjqxy]|s[fkvxyz]|t[dfgjkmqxy]|u[dfjkquwyz]|v[abcdfghjklmnpqrstuvwxyz]|"
    "w[bcdefgjklmnopqrstuvwxyz]|x[bcdfghijklmnpqrstuvwxyz]|y[bcdfgjklmpquvwxyz]|z[bcdfghijklmnopqrstvwxyz]")
WORDS = r"[A-Za-z/_=-]+[0-9]{0,8}"
READABLE = 0.25
#: Harmless forms that look random: identifiers, numbers, dates and placeholders.
ALLOWED = [
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"[0-9+/_=-]+",
    r"(?i).*(example|placeholder|dummy|xxxx).*",
]

SPAN = "array<struct<start:int,end:int,kind:string>>"
#: Matches that are placed together.
BLOCK = 256


def _places(text: Column, pattern: str, found: Column, kind: str) -> Column:
    """Spans of the matches ``found``: what ``split`` leaves between them tells where they are.

    Matches are placed in blocks, as a growing list is copied at each step.
    """
    sizes = F.zip_with(found, F.slice(F.split(text, pattern, -1), 1, F.size(found)),
                       lambda match, gap: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size")))

    def place(done: Column, x: Column) -> Column:
        first = done["at"] + x["gap"]
        last = first + x["size"]
        span = F.struct(first.alias("start"), last.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(last.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def place_block(done: Column, block: Column) -> Column:
        start = F.struct(done["at"].alias("at"), F.array().cast(SPAN).alias("spans"))
        return bind(F.aggregate(block, start, place), lambda placed: F.struct(
            placed["at"].alias("at"), F.concat(done["blocks"], F.array(placed["spans"])).alias("blocks")))

    blocks = bind(sizes, lambda all_sizes: F.transform(
        F.sequence(F.lit(1), F.size(all_sizes), F.lit(BLOCK)), lambda i: F.slice(all_sizes, i, F.lit(BLOCK))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("blocks"))
    return F.aggregate(blocks, start, place_block, lambda done: F.flatten(done["blocks"]))


def _matches(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """All leftmost, non-overlapping matches as spans; ``keep`` may then drop some by their string."""

    def located(found: Column) -> Column:
        spans = _places(text, pattern, found, kind)
        if keep:
            spans = F.transform(F.filter(F.arrays_zip(spans.alias("span"), found.alias("match")),
                                         lambda x: keep(x["match"])), lambda x: x["span"])
        return F.when(F.size(found) == 0, F.array().cast(SPAN)).otherwise(spans)

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def window_entropy(string: Column) -> Column:
    """Highest Shannon entropy of any ``WINDOW`` successive characters, in bits per character.

    The string holds ASCII characters only and at least ``WINDOW`` of them.  Counts stand in a
    text of 128 characters: the one at a character's code is the count's own character.  With n
    of the window's characters alike, their part of the sum is n log2 n.
    """
    part = [n * math.log2(n) if n else 0.0 for n in range(WINDOW + 1)]
    gains = F.lit([after - before for before, after in zip(part, part[1:])])

    def changed(state: Column, code: Column, by: int) -> Column:
        """The counts and their sum with one character more (``by`` 1) or less (-1)."""
        return bind(F.ascii(F.substring(state["counts"], code, F.lit(1))), lambda n: F.struct(
            F.overlay(state["counts"], F.char(n + by), code, F.lit(1)).alias("counts"),
            (state["sum"] + by * F.get(gains, n if by > 0 else n - 1)).alias("sum"), state["least"].alias("least")))

    def noted(state: Column) -> Column:
        return F.struct(state["counts"].alias("counts"), state["sum"].alias("sum"),
                        F.least(state["least"], state["sum"]).alias("least"))

    def slide(state: Column, codes: Column) -> Column:
        rest = bind(changed(state, codes["leaves"], -1), lambda left: changed(left, codes["enters"], 1))
        return bind(rest, noted)

    def best(codes: Column) -> Column:
        start = F.struct(F.repeat(F.lit("\0"), F.lit(128)).alias("counts"), F.lit(0.0).alias("sum"),
                         F.lit(float("inf")).alias("least"))
        first = F.aggregate(F.slice(codes, 1, WINDOW), start, lambda state, code: changed(state, code, 1))
        steps = F.arrays_zip(F.slice(codes, 1, F.size(codes) - WINDOW).alias("leaves"),
                             F.slice(codes, WINDOW + 1, F.size(codes)).alias("enters"))
        return F.aggregate(steps, bind(first, noted), slide, lambda state: math.log2(WINDOW) - state["least"] / WINDOW)

    return bind(F.transform(F.split(string, "(?!^)(?!$)"), F.ascii), best)


def _random(string: Column) -> Column:
    """Whether a candidate reaches the entropy limit of its class and is not allow-listed."""
    limit = F.coalesce(*[F.when(string.rlike(f"^({pattern})$"), F.lit(bits)) for pattern, bits in ENTROPY.items()])
    allowed = string.rlike("^(" + "|".join(ALLOWED) + ")$")
    rare = F.regexp_count(F.lower(string), F.lit(f"(?={RARE_PAIRS})"))
    letters = F.length(F.regexp_replace(string, "[^A-Za-z]", ""))
    words = string.rlike(f"^{WORDS}$") & (rare < READABLE * letters)
    return ~allowed & ~words & (window_entropy(string) >= limit)


def secret_spans(text: Column) -> Column:
    """All secrets of a text, by start and then by kind; offsets count characters from 0.

    Known forms of different kinds may overlap.  A random-looking string (kind ``entropy``)
    is listed only where no known form lies.  Null and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    known = F.concat(
        _matches(text, KINDS["assign"], "assign",
                 lambda match: F.length(F.regexp_extract(match, KINDS["assign"], 2)) >= MIN_ASSIGNED),
        _matches(text, KINDS["access"], "access"), _matches(text, KINDS["hex"], "hex"))

    def joined(base: Column) -> Column:
        free = F.filter(_matches(text, CANDIDATE, "entropy", _random), lambda x: ~F.exists(
            base, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
        return F.concat(base, free)

    order = F.array(*[F.lit(kind) for kind in [*KINDS, "entropy"]])
    keyed = F.transform(bind(known, joined), lambda x: F.struct(
        x["start"], F.array_position(order, x["kind"]).alias("rank"), x["end"], x["kind"]))
    return F.transform(F.sort_array(keyed), lambda x: F.struct(x["start"], x["end"], x["kind"]))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each stretch of secrets replaced by the mask; a null text stays null."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, x: Column) -> Column:
        part = F.concat(F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.lit(mask))
        parts = F.when(x["start"] >= done["at"], F.concat(done["parts"], F.array(part))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), parts.alias("parts"))

    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))


def masked(text: Column) -> Column:
    """The text with all its secrets replaced."""
    return bind(secret_spans(text), lambda spans: redact(text, spans))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts of known secrets, a digest of their places, and all secrets found, per document."""
    found = read_table(spark, root, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda x: x["kind"] != "entropy")
    return found.select("doc_id", *[count(kind) for kind in KINDS],
                        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("found")).alias("spans"))
