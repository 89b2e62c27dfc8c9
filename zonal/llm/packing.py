"""Packing tokenized documents into sequences of fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.llm.tokens import RangeEncoder, load_tokenizer
from zonal.llm.words import PUNCTUATION, Slice, slices, words
from zonal.session import materialize
from zonal.sources.tables import read_table

END = 0
STOPS = np.isin(np.arange(256), (ord("."), ord(",")))
LOWER_CASE = {c: c + 32 for c in range(0x41, 0x5B)}
#: Byte-level vocabularies write bytes that are no printable Latin-1 letter as code points from 256 on.
BYTE_LETTERS = {b: 256 + n for n, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of texts, by a byte-level tokenizer that lower-cases and never merges
    across white space, nor between a letter or digit and a following stop or comma."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.encode_ranges = RangeEncoder(self._encode)

    def __call__(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice end to end, and how many each has."""
        found = words(part)
        last = found.ends - 1
        stopped = np.flatnonzero((found.starts < last) & STOPS[part.data[last]] & ~PUNCTUATION[part.data[last - 1]]
                                 & (part.data[last - 1] < 0x80))
        ends = found.ends.copy()
        ends[stopped] -= 1
        starts = np.insert(found.starts, stopped + 1, last[stopped])
        ids, counts = self.encode_ranges(part, starts, np.insert(ends, stopped + 1, found.ends[stopped]))
        before = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(before[np.searchsorted(starts, part.offsets)])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        """Plain Latin words go straight to the merges, as the tokenizer's normalizing and
        splitting only put their ASCII letters in lower case."""
        out, rest, merge = [], [], self.tokenizer.model.tokenize
        for n, text in enumerate(texts):
            word = text if "<|" in text else text.translate(LOWER_CASE)  # "<|" may begin a special token, which is told by its case
            if word.isalpha() and word.islower() and (word.isascii() or max(word) < "\u0250"):
                out.append([t.id for t in merge(word.encode().decode("latin-1").translate(BYTE_LETTERS))])
            else:
                out.append([])
                rest.append(n)
        for n, found in zip(rest, self.tokenizer.encode_batch_fast([texts[n] for n in rest], add_special_tokens=False)):
            out[n] = found.ids
        return out


def encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, key: str = "doc_id", text: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``size`` tokens: ``key``, ``piece``, ``start``,
    ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    A document is its text's ids and one closing id 0, so an empty or null text is one
    piece of length 1.  ``tokenizer`` is the path of a file that every executor has."""
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType)] + T.StructType.fromDDL(
        "piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch.column(1)):
                found, counts = encode(part)
                ids = np.insert(found, np.cumsum(counts), END).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // size)
                row = np.repeat(np.arange(len(part)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(counts[row] - piece * size, size)
                ends = np.concatenate([[0], np.cumsum(length)])
                data = memoryview(ids).cast("B")
                crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                columns = [batch.column(0).take(pa.array(part.first + row)), pa.array(piece.astype(np.int32)), pa.array(piece * size),
                           pa.array(length), pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.view("<i4"))))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(F.col(key).alias("key"), text).mapInArrow(run, schema).withColumnRenamed("key", key)


class Bins:
    """Open sequences, found by their free room."""

    def __init__(self, size: int):
        self.size = size
        self.items: list[list[int]] = []
        self.free: list[int] = []
        self.by_free: list[set[int]] = [set() for _ in range(size + 1)]
        self.rooms = 0  # bit f is set while some bin has f free

    def _move(self, b: int, free: int) -> None:
        old = self.free[b]
        self.by_free[old].discard(b)
        if not self.by_free[old]:
            self.rooms &= ~(1 << old)
        self.free[b] = free
        self.by_free[free].add(b)
        self.rooms |= 1 << free

    def open(self) -> int:
        self.items.append([])
        self.free.append(self.size)
        self.by_free[self.size].add(len(self.free) - 1)
        self.rooms |= 1 << self.size
        return len(self.free) - 1

    def tightest(self, length: int, but: int = -1) -> int:
        """A bin with the least room that still takes ``length``; -1 if none has."""
        rooms = self.rooms >> length << length
        while rooms:
            low = rooms & -rooms
            for b in self.by_free[low.bit_length() - 1]:
                if b != but:
                    return b
            rooms ^= low
        return -1

    def put(self, b: int, item: int, length: int) -> None:
        self.items[b].append(item)
        self._move(b, self.free[b] - length)

    def take(self, b: int, item: int, length: int) -> None:
        self.items[b].remove(item)
        self._move(b, self.free[b] + length)


class Offers:
    """What bins can give away in an exchange, one item or two, found by the room that this makes."""

    def __init__(self, bins: Bins, lengths: list[int]):
        self.bins, self.lengths = bins, lengths
        self.made: dict[int, list[tuple[int, int, tuple]]] = {}  # of each bin: room made, room before, offer
        self.found: dict[tuple[int, int], set[tuple]] = {}
        self.before = [0] * (2 * bins.size + 1)  # for each room made, a bit for each room before
        self.rooms = 0
        self.renew(*range(len(bins.items)))

    def renew(self, *changed: int) -> None:
        """Replace the offers of bins whose items changed.  A full bin makes none."""
        for b in changed:
            for room, free, offer in self.made.pop(b, ()):
                same = self.found[room, free]
                same.discard(offer)
                if not same:
                    self.before[room] &= ~(1 << free)
                    if not self.before[room]:
                        self.rooms &= ~(1 << room)
            free, items = self.bins.free[b], self.bins.items[b]
            if free and items:
                one = [(free + self.lengths[i], free, (b, i)) for i in items]
                two = [(n + m - free, free, (b, x[1], y[1])) for (n, _, x), (m, _, y) in combinations(one, 2)]
                self.made[b] = one + two
            for room, free, offer in self.made.get(b, ()):
                self.found.setdefault((room, free), set()).add(offer)
                self.before[room] |= 1 << free
                self.rooms |= 1 << room

    def best(self, source: int, want: int) -> tuple[int, ...] | None:
        """A bin fuller than ``source`` and what it gives for an item of length ``want``, so that the
        least room is left and the bin fills up."""
        rooms = self.rooms >> want << want
        while rooms:
            low = rooms & -rooms
            rooms ^= low
            room = low.bit_length() - 1
            left = room - want  # must be less than before
            free = self.before[room] & ((1 << self.bins.free[source]) - 1) & ~((2 << left) - 1)
            if free:
                return next(iter(self.found[room, free.bit_length() - 1]))
        return None


def pack(lengths: list[int], size: int) -> list[list[int]]:
    """Items (by position) packed into few bins of ``size``: best fit, longest first, then
    a local search that empties bins.

    The search takes the emptiest bin and moves each of its items to another bin with room,
    or else exchanges it for one or two smaller items of a fuller bin.  Every step raises the
    sum of squared fills, so the search ends, and a bin without items is gone.  It stops when the
    number of bins meets the bound that the total length sets, or when a pass over all bins
    with room finds no step."""
    bins = Bins(size)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        b = bins.tightest(lengths[i])
        bins.put(bins.open() if b < 0 else b, i, lengths[i])
    least = -(-sum(lengths) // size)
    full = len(bins.items)
    if full <= least:
        return bins.items
    offers = Offers(bins, lengths)
    done: set[int] = set()  # bins without a step in this pass
    moved = False  # whether the pass has found any
    while full > least:
        source = next((b for f in range(size - 1, 0, -1) if bins.rooms >> f & 1
                       for b in bins.by_free[f] if b not in done), -1)
        if source < 0:
            if not moved:
                break
            done, moved = set(), False
            continue
        changed = {source}
        for item in sorted(bins.items[source], key=lambda i: -lengths[i]):
            want = lengths[item]
            b = bins.tightest(want, source)
            if b >= 0 and bins.free[b] < bins.free[source] + want and bins.items[b]:
                back = []
            elif found := offers.best(source, want):
                b, *back = found
            else:
                continue
            for i in back:
                bins.take(b, i, lengths[i])
            bins.take(source, item, want)
            bins.put(b, item, want)
            for i in back:
                bins.put(source, i, lengths[i])
            changed.add(b)
            if back:
                break
            offers.renew(b)
        if len(changed) == 1:
            done.add(source)
            continue
        moved = True
        offers.renew(*changed)
        if not bins.items[source]:
            bins.by_free[size].discard(source)
            if not bins.by_free[size]:
                bins.rooms &= ~(1 << size)
            full -= 1
    return [b for b in bins.items if b]


def pack_pieces(pieces: DataFrame, size: int = 2048, key: str = "doc_id", group: int = 10_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence holds more than ``size``.

    Full pieces are sequences of their own.  The others are dealt at random into groups
    of about ``group`` pieces, each packed in one task, so no task grows with the input;
    a group wastes at most about one sequence more than packing all at once would."""
    pieces = materialize(pieces)
    rest = pieces.filter(F.col("length") < size)
    groups = -(-rest.count() // group) or 1

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "piece", "length"], ignore_index=True)
        lengths = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for n, items in enumerate(pack(lengths, size)):
            at = 0
            for i in items:
                sequence[i], offset[i] = n, at
                at += lengths[i]
        return rows.assign(sequence_id=sequence * groups + rows["g"], offset=offset)

    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    dealt = rest.select(*names).withColumn("g", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(groups))) \
        .withColumnRenamed(key, "key")
    schema = T.StructType(dealt.schema.fields + T.StructType.fromDDL("sequence_id long, offset long").fields)
    packed = dealt.groupBy("g").applyInPandas(run, schema).drop("g").withColumnRenamed("key", key)
    full = pieces.filter(F.col("length") >= size).select(
        *names, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)


def sequences(packed: DataFrame, docs: DataFrame, tokenizer: str, size: int = 2048, key: str = "doc_id") -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids`` (array<int>).  ``key``
    must be unique."""
    ids = token_pieces(docs, tokenizer, size, key, with_ids=True).select(key, "piece", "ids")
    rows = packed.select(key, "piece", "sequence_id", "offset").join(ids, [key, "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return rows.groupBy("sequence_id").agg(F.flatten(parts.getField("ids")).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 2048) -> DataFrame:
    """All ``docs`` tokenized and packed; ``tokenizer`` defaults to the word-level BPE file in
    the folder that TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_pieces(token_pieces(docs, path, size), size)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
