"""Token ids of many short ranges of text, each distinct range encoded once.

Tokenizers that never merge across certain borders give a text the ids of its parts end to
end.  Natural text repeats its words, so most parts are found in a table of those encoded
before, by array look-ups without a Python object for each.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np

from zonal.llm.words import SAME, Hasher, Slice

#: Longer ranges are encoded where they stand.  Hashes of short ones are as good as random,
#: so two of them share one with a chance of 2**-64.
SHORT = 64
#: The table starts anew when it holds so many ranges or ids; a worker needs under 100 MB for it.
KEPT, KEPT_IDS = 1_000_000, 10_000_000


def load_tokenizer(path: str):
    """The tokenizer in a file of the ``tokenizers`` library, for one thread."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts`` and have ``counts`` entries, end to end."""
    before = np.cumsum(counts) - counts
    return values[np.repeat(starts - before, counts) + np.arange(int(counts.sum()))]


class RangeEncoder:
    """``encode`` gives the ids of some texts.  The object keeps its table for the life of the
    worker process."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.known, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _add(self, hashes: np.ndarray, texts: list[str]) -> None:
        """New ranges, in the order of their hashes, join the table."""
        found = self.encode(texts)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for f in found for i in f), np.uint32, int(counts.sum()))
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, at, counts)
        self.ids = np.concatenate([self.ids, ids])

    def __call__(self, part: Slice, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the ranges end to end, and how many each has."""
        if len(self.known) > KEPT or len(self.ids) > KEPT_IDS:
            self.clear()
        hashes = Hasher(part, SAME)(starts, ends)
        long = np.flatnonzero(ends - starts > SHORT)
        hashes[long] = np.arange(len(long), dtype=np.uint64)  # each its own entry, for this call only
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.known, distinct), max(0, len(self.known) - 1))
        new = np.ones(len(distinct), bool) if not len(self.known) else self.known[place] != distinct
        new[:len(long)] = True
        raw = part.data.tobytes()
        texts = [raw[a:b].decode(errors="replace") for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
        self._add(distinct[new], texts)
        place = np.searchsorted(self.known, distinct)[which]
        counts = self.counts[place]
        ids = gather(self.ids, self.starts[place], counts)
        if len(long):
            self.known, self.starts, self.counts = (x[len(long):] for x in (self.known, self.starts, self.counts))
        return ids, counts
