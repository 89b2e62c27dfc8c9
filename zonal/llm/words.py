"""Words and hashes of whole Arrow batches of texts, computed as arrays.

The jobs over document texts need word boundaries and word hashes of every text.
Reading them off the UTF-8 bytes of many texts at once keeps the work per byte at a
few array operations, with no Python object per word.  Texts are handled in slices
of a few million bytes, so memory does not depend on the batch; only one single text
longer than a slice is handled whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Everything that is neither an ASCII letter or digit nor part of a non-ASCII character.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

SAME = np.arange(256, dtype=np.uint64) + np.uint64(1)
LOWER = SAME.copy()
LOWER[0x41:0x5B] += np.uint64(32)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base and its inverse to the powers 0 to n - 1, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        made = []
        for b in (_BASE, _BASE_INVERSE):
            p = np.full(size, b, np.uint64)
            p[0] = 1
            made.append(np.cumprod(p, dtype=np.uint64))
        if size > 8 * SLICE_BYTES:  # one huge text: do not keep its tables
            return made[0], made[1]
        _powers[:] = made
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def unmix(h: np.ndarray) -> np.ndarray:
    """The hashes that :func:`mix` made ``h`` of."""
    h = h ^ (h >> np.uint64(31)) ^ (h >> np.uint64(62))
    h *= np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    h ^= (h >> np.uint64(27)) ^ (h >> np.uint64(54))
    h *= np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    h ^= (h >> np.uint64(30)) ^ (h >> np.uint64(60))
    return h


@dataclass
class Slice:
    """Some consecutive texts of a batch: ``first`` is the first one's row, ``data``
    their bytes end to end, ``offsets`` where each begins (and the last ends)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()


def slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of a string column (null as empty) in slices of about ``size`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null("")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    ends = ends[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + size, "right")) - 1)
        yield Slice(lo, data[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo])
        lo = hi
    pa.default_memory_pool().release_unused()  # workers outlive their tasks


@dataclass
class Words:
    """The words of a slice in order: byte positions, and how many each text has."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def firsts(self) -> np.ndarray:
        """Where each text's words begin in the arrays, and the total."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def words(part: Slice, breaks: np.ndarray = SPACE) -> Words:
    """Maximal runs of bytes that are not in ``breaks``; none crosses two texts."""
    gap = breaks[part.data]
    inside = ~gap
    edge = np.zeros(len(gap) + 1, bool)
    edge[part.offsets] = True
    first = inside.copy()
    first[1:] &= gap[:-1] | edge[1:-1]
    last = inside
    last[:-1] &= gap[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(starts, ends, np.diff(np.searchsorted(starts, part.offsets)))


class Hasher:
    """Hashes of any byte ranges of a slice in constant time each."""

    def __init__(self, part: Slice, letters: np.ndarray = LOWER):
        up, self.down = _power_tables(len(part.data) + 1)
        self.sums = np.zeros(len(part.data) + 1, np.uint64)
        np.cumsum(letters[part.data] * up[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position; the last n - 1 positions are absent."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = (out + hashes[k:k + size]) * np.uint64(_BASE)
    return mix(out)


def within(counts: np.ndarray, n: int) -> np.ndarray:
    """Of the positions of ``grams``, those whose n words lie in one text."""
    ends = np.repeat(np.cumsum(counts), counts)
    size = max(0, len(ends) - n + 1)
    return np.arange(size) + n <= ends[:size]
