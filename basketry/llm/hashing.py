"""Words of whole Arrow batches as 64-bit hashes, without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 1 << 20
_powers: dict[str, np.ndarray] = {}


def ascii_lower() -> np.ndarray:
    """A byte table that maps A-Z to a-z and leaves every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        size = max(n, 2 * BLOCK_BYTES)
        for key, base in (("up", BASE), ("down", inverse)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[key] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the ``n + 1`` offsets of its rows; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), offsets


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of the maximal runs of word bytes; a run ends with its row."""
    lo, hi = int(offsets[0]), int(offsets[-1])
    inside = is_word[data[lo:hi]]
    edges = offsets[(offsets > lo) & (offsets < hi)] - lo
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    before[edges] = False
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    after[edges - 1] = False
    return np.flatnonzero(inside & ~before) + lo, np.flatnonzero(inside & ~after) + lo + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the folded bytes of each span, computed in blocks of about a megabyte."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, base + BLOCK_BYTES)))
        part = fold[data[base : ends[j - 1]]].astype(np.uint64) + np.uint64(1)
        up, down = _power_tables(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=total[1:])
        first, last = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (total[last] - total[first]) * down[first]
        i = j
    return mix(out)


def row_slices(offsets: np.ndarray, most_bytes: int = 4 * BLOCK_BYTES, most_rows: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most ``most_rows`` and about ``most_bytes``; a longer row stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most_bytes, side="right")) - 1)
        j = min(j, n, i + most_rows)
        yield i, j
        i = j


def hashed_words(
    data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, fold: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows in order, and the ``n + 1`` word offsets of the rows."""
    starts, ends = word_spans(data, offsets, is_word)
    return span_hashes(data, starts, ends, fold), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window of ``size`` successive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * BASE + words[k : k + n]
    return mix(total)
