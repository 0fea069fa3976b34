"""Words of whole Arrow text columns as 64-bit hashes, without Python strings.

A column's texts lie one after another in a single buffer. Word boundaries and
hashes are computed on that buffer with numpy, a few operations per byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII white space, control characters and punctuation.
SPACES_AND_MARKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15
_HASHED_AT_ONCE = 1 << 17
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


@dataclass
class Words:
    """``hashes[offsets[i]:offsets[i + 1]]`` are the words of text ``i``; word
    ``j`` is ``data[starts[j]:ends[j]]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text begins; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(max(n, _HASHED_AT_ONCE + 1), base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers


def find_words(column: pa.Array, separators: np.ndarray = SPACES_AND_MARKS) -> Words:
    """All words of a text column; letters A-Z hash as lower case.

    A null or empty text has no words. Memory is a few bytes per byte of text.
    """
    data, at = text_bytes(column)
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    first, last = at[:-1][at[:-1] < at[1:]], at[1:][at[:-1] < at[1:]] - 1
    begins[first], stops[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _HASHED_AT_ONCE, "right")))
        low, high = starts[i], ends[j - 1]
        up, down = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_LOWER[data[low:high]] * up[: high - low], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return Words(mixed(hashes), np.searchsorted(starts, at), data, starts, ends)


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and where each text begins.

    A text of fewer words has one shingle of all of them, an empty one none.
    """
    n = np.diff(words.offsets)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    at = np.concatenate(([0], np.cumsum(count)))
    text = np.repeat(np.arange(len(n)), count)
    place = np.arange(at[-1]) - at[text] + words.offsets[text]
    out = np.zeros(at[-1], np.uint64)
    for k in range(width):
        here = place + k
        word = words.hashes[np.minimum(here, len(words.hashes) - 1)] if len(out) else out
        out = mixed(out + np.uint64(_BASE)) + np.where(here < words.offsets[text + 1], word, np.uint64(0))
    return mixed(out), at


def slices(column: pa.Array, most_bytes: int = 1 << 20, most_rows: int = 1024) -> list[tuple[int, int]]:
    """Row ranges of at most ``most_bytes`` of text and ``most_rows``, one row at least.

    Many steps need memory per text besides that per byte, so very short texts
    count by their number.
    """
    _, at = text_bytes(column)
    out, i = [], 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(at, at[i] + most_bytes, "right")) - 1)
        j = min(j, i + most_rows)
        out.append((i, j))
        i = j
    return out
