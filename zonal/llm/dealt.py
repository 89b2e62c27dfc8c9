"""Columns of numbers dealt to tasks by hash, packed so that a shuffle stays small.

A table of hundreds of millions of hashes is mostly overhead as rows.  Here a row holds the
part of many of them that goes to one task, as compressed columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "part int, kind int, width int, size int, data binary"


def deal(kind: int, parts: int, key: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """Rows of 64-bit columns, dealt to ``parts`` by the upper bits of ``key`` (a hash).  ``kind``
    tells tables apart.  Keys are stored as steps from one to the next and the bytes of a column
    by significance, so repeated keys and the empty bytes of small numbers take hardly any space."""
    order = np.argsort(key.view(np.uint64))
    columns = np.stack([c.view(np.uint64)[order] for c in (key, *values)])
    part = ((columns[0] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(cuts))
    steps = np.diff(columns[0], prepend=np.uint64(0))
    steps[cuts[used]] = columns[0][cuts[used]]
    columns[0] = steps
    data = [pa.compress(np.ascontiguousarray(columns[:, cuts[k]:cuts[k + 1]]).view(np.uint8)
                        .reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True) for k in used]
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array([kind] * len(used), pa.int32()), pa.array([len(columns)] * len(used), pa.int32()),
         pa.array(np.diff(cuts)[used], pa.int32()), pa.array(data, pa.binary())], names=["part", "kind", "width", "size", "data"])


def take(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """The columns of each kind, put together again."""
    found: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for _, kind, width, size, data in zip(*(c.to_pylist() for c in batch.columns)):
            planes = np.frombuffer(pa.decompress(data, 8 * width * size, "zstd", asbytes=True), np.uint8)
            columns = planes.reshape(width, 8, size).transpose(0, 2, 1).copy().view(np.uint64)
            columns = columns.reshape(width, size)
            np.cumsum(columns[0], out=columns[0])
            found.setdefault(kind, []).append(columns)
    return {kind: np.concatenate(columns, axis=1) for kind, columns in found.items()}


def per_part(dealt: DataFrame, parts: int, work: Callable[[dict[int, np.ndarray]], Iterator[pa.RecordBatch]],
             schema: str = SCHEMA) -> DataFrame:
    """What ``work`` makes of the tables of each part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = take(batches)
        if found:
            yield from work(found)

    return dealt.repartitionById(parts, "part").mapInArrow(run, schema)


@dataclass
class Filter:
    """2**``bits`` bits, compressed, since every process that uses the filter gets a copy."""

    bits: int
    data: bytes

    def marks(self) -> np.ndarray:
        return np.frombuffer(pa.decompress(self.data, (1 << self.bits) // 8, "zstd", asbytes=True), np.uint8)


def filter_of(dealt: DataFrame, parts: int, bits: int) -> Filter:
    """A filter over the keys: the bit that a key's upper ``bits`` bits tell is set.  What
    reaches the driver has a fixed size, however many keys there are."""
    def mark(found: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate([columns[0] for columns in found.values()]) >> np.uint64(64 - bits)
        first = int(keys[0]) * parts >> bits
        marks = np.zeros((1 << bits) // parts, bool)
        marks[keys - np.uint64(first * len(marks))] = True
        yield pa.RecordBatch.from_arrays([pa.array([first], pa.int32()), pa.array([np.packbits(marks).tobytes()])],
                                         names=["part", "marks"])

    out = np.zeros((parts, (1 << bits) // parts // 8), np.uint8)
    for row in per_part(dealt, parts, mark, "part int, marks binary").collect():
        out[row.part] = np.frombuffer(row.marks, np.uint8)
    return Filter(bits, pa.compress(out, "zstd", asbytes=True))


def may_hold(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys pass the filter with these marks: all that it was made of, and few others."""
    place = keys >> np.uint64(64 - (len(marks) * 8).bit_length() + 1)
    return (marks[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8)) & np.uint8(128) != 0
