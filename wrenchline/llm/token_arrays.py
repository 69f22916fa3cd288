"""Array helpers for whole batches of texts inside Arrow tasks: bytes, words and span hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def utf8_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; a null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes, so that work arrays stay small; a longer text stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (in place)."""
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (BASE, pow(BASE, -1, 2 ** 64)):
        a = np.full(n, base, np.uint64)
        a[0] = 1
        both.append(np.cumprod(a, dtype=np.uint64))
    return both[0], both[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    return _powers(1 << max(21, int(n).bit_length()))


class SpanHashes:
    """64-bit hashes of any span of a token array in constant time, from one prefix sum."""

    def __init__(self, tokens: np.ndarray):
        n = len(tokens)
        self.up, self.down = powers(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(tokens * self.up[:n], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def sliding(self, k: int) -> np.ndarray:
        """Hash of the ``k`` tokens that start at each position."""
        n = len(self.sums) - 1
        return mix((self.sums[k:] - self.sums[:n - k + 1]) * self.down[:n - k + 1])


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                space: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, first word of each text and their total); words never cross texts."""
    n = len(data)
    inner = np.ones(n + 2, bool)
    inner[1:-1] = space[data]
    solid = ~inner
    starts = solid[1:] & inner[:-1]
    ends = inner[1:] & solid[:-1]
    cut = offsets[(offsets > 0) & (offsets < n)]
    cut = cut[solid[cut] & solid[cut + 1]]
    starts[cut] = True
    ends[cut] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values that start at each position."""
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[:len(x) - (width - size)], x[width - size:]) if width > size else x
