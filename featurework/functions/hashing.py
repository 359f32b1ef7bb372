"""Portable hashing.

``h(s)`` is the first 60 bits of the MD5 digest of the UTF-8 text ``s``, read as a
non-negative integer (the first 15 hex digits).  Every engine with MD5 computes the
same value, which keeps splits, samples and hashed features repeatable across runs,
partitionings and engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# h is uniform on [0, 2**60); its top bits make balanced range buckets.
HASH_BITS = 60


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def h(c) -> Column:
    """First 15 hex digits of MD5 of the text of ``c`` as a bigint; null stays null."""
    return F.conv(F.substring(F.md5(_col(c).cast("string")), 1, 15), 16, 10).cast("bigint")


def h_seeded(seed, c) -> Column:
    """``h(seed || ':' || c)``: a keyed hash for seeded, repeatable orders."""
    return h(F.concat(F.lit(f"{seed}:"), _col(c).cast("string")))


def hash_bucket(c, n: int) -> Column:
    """``h(c) mod n``, an integer in ``[0, n)``."""
    return F.pmod(h(c), F.lit(n)).cast("int")


def cross_text(*parts) -> Column:
    """Length-prefixed concatenation, so that ('ab', 'c') and ('a', 'bc') differ."""
    pieces = []
    for p in parts:
        c = _col(p).cast("string")
        pieces += [F.length(c).cast("string"), F.lit(":"), c]
    return F.concat(*pieces)


def cross(parts, n: int) -> Column:
    """Hash a tuple of feature values into ``n`` buckets."""
    return F.pmod(h(cross_text(*parts)), F.lit(n)).cast("int")


def range_bucket(hash_col: Column, bits: int) -> Column:
    """The top ``bits`` bits of a 60-bit hash: ``2**bits`` equal ranges in hash order."""
    return F.shiftright(hash_col, HASH_BITS - bits)
