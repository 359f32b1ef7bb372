"""Whole Arrow string columns as flat NumPy arrays: words, word hashes and shingles.

An Arrow string column keeps all its texts in one UTF-8 buffer.  The functions here find
and hash every word of such a buffer at once, so Python never loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def row_slices(column: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column whose texts hold about ``max_bytes`` together.

    A longer text is a range of its own, so memory follows the longest text.
    """
    _, offsets = flat(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield start, end
        start = end


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets where each begins; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return text[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end byte and row of every word; words end at ASCII white space."""
    inside = ~_SPACE[text]
    before = np.empty(len(text), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    after = np.empty(len(text), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(text)]
    before[edges] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if len(_POWERS["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class SpanHashes:
    """Sums over a byte array that give the 64-bit hash of any span of it at once."""

    def __init__(self, text: np.ndarray) -> None:
        up, self._down = _powers(len(text) + 1)
        self._sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[: len(text)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each span, the same wherever the span stands."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def shingles(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of n words; a shorter text gives one run of all its words."""
    size = len(words)
    if not size:
        return words, rows
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    counts = np.diff(np.r_[first, size])
    left = np.repeat(first + counts, counts) - np.arange(size)
    keep = (left >= n) | (np.arange(size) == np.repeat(first, counts))
    total = np.zeros(size, np.uint64)
    for k in range(n):
        part = np.zeros(size, np.uint64)
        part[: size - k] = words[k:]
        part[left <= k] = 0
        total = total * np.uint64(_BASE) + part
    return mix(total[keep]), rows[keep]


def stretches(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all items of several stretches, one after the other, and where each begins."""
    bounds = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1]), bounds


def distinct_spans(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct strings among byte spans of a text, and the number of each span's string."""
    _, first, number = np.unique(SpanHashes(text).of(starts, ends), return_index=True, return_inverse=True)
    index, bounds = stretches(starts[first], ends[first] - starts[first])
    strings = pa.StringArray.from_buffers(
        len(first), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text[index]))
    return strings, number
