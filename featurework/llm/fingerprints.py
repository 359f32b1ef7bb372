"""Document fingerprints from prefix polynomial hashes.

A prefix array holds the polynomial hash of every prefix of a text, modulo a prime.  The
hash of any span then takes one subtraction and one product, so equal spans are recognised
at once, and the longest common extension of two places is found by binary search.

A fingerprint keeps the hash of the whole text and, for about eight lengths per doubling,
the hashes of the beginning and of the end of the text.  It also keeps the smallest hashes of
the spans into which the text falls at places chosen by its content, so that an edit changes
only the spans it touches.  Two fingerprints so tell how much of two texts is alike at both
ends and throughout, without the texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from featurework.llm.textarrays import flat, row_slices

PRIME = np.uint64((1 << 31) - 1)
BASES = (911382323, 972663749)
_STEPS = 8
#: A span ends where the hash of the last ``LOOK`` bytes is a multiple of ``SPAN``, which is its mean length.
SPAN, LOOK = 32, 8
#: Span hashes kept of each text.
KEPT_SPANS = 64


#: Powers of the bases and of their inverses, kept up to this length.
_KEPT: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    powers = _KEPT.get(base, np.ones(1, np.uint64))
    while len(powers) < n:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), int(PRIME))) % PRIME])
    if n <= 1 << 21:
        _KEPT[base] = powers
    return powers[:n]


class PrefixHashes:
    """Prefix arrays of a byte array under two bases; spans compare as 62-bit hashes.

    The arrays hold sums of residues; they stay below 2**64 for texts under 2**33 bytes,
    so the remainder is taken only where a span is asked for.
    """

    def __init__(self, text: np.ndarray) -> None:
        self.size = len(text)
        self.sums, self.inverses = [], []
        values = text.astype(np.uint64) + np.uint64(1)
        for base in BASES:
            sums = np.zeros(len(text) + 1, np.uint64)
            terms = values * _powers(base, len(text))
            # For this prime, high and low bits add up to the same remainder.
            np.cumsum((terms & PRIME) + (terms >> np.uint64(31)), out=sums[1:])
            self.sums.append(sums)
            self.inverses.append(_powers(pow(base, -1, int(PRIME)), len(text) + 1))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each span; equal spans have equal hashes wherever they stand."""
        high, low = ((s[ends] - s[starts]) % PRIME * v[starts] % PRIME for s, v in zip(self.sums, self.inverses))
        return high << np.uint64(31) | low

    def common_extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """How many bytes from each pair of places on are equal, by binary search."""
        low = np.zeros(len(first), np.int64)
        high = self.size - np.maximum(first, second)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.spans(first, first + middle) == self.spans(second, second + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def lengths(n: int) -> np.ndarray:
    """The ascending lengths up to n at which a fingerprint holds both ends of a text."""
    octaves = np.arange(max(int(n).bit_length() - 3, 0))
    grid = np.concatenate([np.arange(1, _STEPS), (np.arange(_STEPS, 2 * _STEPS) << octaves[:, None]).ravel()])
    return grid[grid <= n]


def span_sketches(hashes: PrefixHashes, offsets: np.ndarray) -> list[str]:
    """The smallest distinct hashes, ascending and in hex, of the spans of each text."""
    places = np.arange(max(hashes.size - LOOK + 1, 0))
    cuts = places[hashes.spans(places, places + LOOK) % np.uint64(SPAN) == 0] + LOOK
    # The seven bytes after a text's beginning may look back into the text before it, so no cut is there.
    row = np.searchsorted(offsets, cuts - 1, side="right") - 1
    cuts = cuts[cuts - offsets[row] >= LOOK]
    bounds = np.unique(np.concatenate([offsets, cuts]))
    starts, ends = bounds[:-1], bounds[1:]
    row = np.searchsorted(offsets, starts, side="right") - 1
    values = hashes.spans(starts, ends) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    order = np.lexsort((values, row))
    row, values = row[order], values[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (values[1:] != values[:-1])
    row, values = row[new], values[new]
    first = np.searchsorted(row, np.arange(len(offsets)))
    text = values.astype(">u4").tobytes().hex()
    return [text[8 * a:8 * min(b, a + KEPT_SPANS)] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def fingerprint_texts(column: pa.Array) -> list[str]:
    """The fingerprint of each text: its size, its hash, and those of its ends and spans, in hex."""
    result = []
    for begin, end in row_slices(column, 1 << 20):
        text, offsets = flat(column.slice(begin, end - begin))
        hashes = PrefixHashes(text)
        whole = hashes.spans(offsets[:-1], offsets[1:])
        sizes = np.diff(offsets)
        grid = lengths(sizes.max())
        counts = np.searchsorted(grid, sizes, side="right")
        bounds = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])
        length = grid[np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)]
        starts, ends = np.repeat(offsets[:-1], counts), np.repeat(offsets[1:], counts)
        heads, tails = ((hashes.spans(a, b) & np.uint64(0xFFFF)).astype(">u2").tobytes().hex()
                        for a, b in ((starts, starts + length), (ends - length, ends)))
        result += [f"{size:x}.{value:016x}.{heads[4 * a:4 * b]}.{tails[4 * a:4 * b]}.{spans}"
                   for size, value, a, b, spans in zip(sizes.tolist(), whole.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(),
                                                       span_sketches(hashes, offsets))]
    return result


def _shared(grid: np.ndarray, first: str, second: str) -> int:
    """The longest grid length at which both hold the same hash; all shorter ones agree too."""
    low, high = 0, min(len(first), len(second)) // 4
    while low < high:
        middle = (low + high + 1) // 2
        if first[4 * middle - 4:4 * middle] == second[4 * middle - 4:4 * middle]:
            low = middle
        else:
            high = middle - 1
    return int(grid[low - 1]) if low else 0


_GRID = lengths(1 << 40)


def _shared_spans(first: str, second: str) -> float:
    """Share of the spans of two texts that both have, from their smallest hashes.

    Where these are a sample, it is the estimate less twice its standard error, so that chance does not
    make texts look more alike than they are.
    """
    a, b = ({x[i:i + 8] for i in range(0, len(x), 8)} for x in (first, second))
    smallest = sorted(a | b)[:KEPT_SPANS]
    common = sum(x in a and x in b for x in smallest) / max(len(smallest), 1)
    if len(smallest) == KEPT_SPANS:
        common = max(common - 2 * (common * (1 - common) / KEPT_SPANS) ** 0.5, 0.0)
    return 2 * common / (1 + common)


def fingerprint_likeness(first: str, second: str) -> float:
    """Share of two texts that is alike, 0 to 1: at their ends, or throughout if that is more."""
    if first == second:
        return 1.0
    a, b = first.split("."), second.split(".")
    longer = max(int(a[0], 16), int(b[0], 16))
    ends = (_shared(_GRID, a[2], b[2]) + _shared(_GRID, a[3], b[3])) / longer
    return min(max(ends, _shared_spans(a[4], b[4])), 1.0)


def fingerprint(text: Column) -> Column:
    """Fingerprint of each text; a null text counts as empty."""

    @F.arrow_udf("string")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprint_texts(texts), pa.string())

    return compute(text)


def likeness(first: Column, second: Column) -> Column:
    """Likeness of two fingerprints: 1 for equal texts, 0 for texts that share neither end."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_likeness(x, y) for x, y in zip(a, b)], dtype="float64")

    return compare(first, second)
