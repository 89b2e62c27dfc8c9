"""Running array code over the texts of a table, and bounded summaries of big tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.llm.words import Slice, slices


def per_text_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``offsets`` (0 where nothing lies between)."""
    sums = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def with_text_columns(df: DataFrame, fields: str, compute: Callable[[Slice], dict[str, np.ndarray]],
                      text: str = "text", keep: Iterable[str] | None = None) -> DataFrame:
    """``df``'s columns ``keep`` (default: all) and the columns ``fields`` that ``compute``
    gives for the texts of a slice.  A kept column with a computed one's name gives way."""
    new = T.StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    read = [*dict.fromkeys([*kept, text])]
    schema = T.StructType([df.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [compute(part) for part in slices(batch.column(read.index(text)))]
            if made:
                added = [pa.array(np.concatenate([m[name] for m in made])) for name in new.names]
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *added], names=schema.names)

    return df.select(*read).mapInArrow(run, schema)


def bit_filter(hashes: DataFrame, bits: int = 24) -> np.ndarray:
    """A Bloom filter of 2**``bits`` bits over the column ``h`` (64-bit hashes), as bytes.

    Two bits stand for each hash, see :func:`passes`.  The size is fixed whatever the
    table's size: what reaches the driver is at most 2**bits / 8 bytes.  A fuller filter
    lets more rows pass and never loses one."""
    size = 1 << bits
    place = F.explode(F.array(F.col("h").bitwiseAND(size - 1), F.shiftrightunsigned("h", 36).bitwiseAND(size - 1)))
    words = (hashes.select(place.alias("i"))
             .groupBy(F.shiftright("i", 5).alias("w"))
             .agg(F.bit_or(F.expr("shiftleft(1L, CAST(i & 31 AS INT))")).alias("m")))
    out = np.zeros(size >> 5, np.uint32)
    found = words.toArrow()
    out[found.column("w").to_numpy()] = found.column("m").to_numpy().astype(np.uint32)
    return out


def passes(words: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Positions of ``h`` (unsigned 64-bit) whose two bits are both set in the filter."""
    size = np.uint64((len(words) << 5) - 1)

    def bit(i: np.ndarray) -> np.ndarray:
        return (words[i >> np.uint64(5)] >> (i & np.uint64(31)).astype(np.uint32)) & np.uint32(1) != 0

    at = np.flatnonzero(bit(h & size))
    return at[bit((h[at] >> np.uint64(36)) & size)]


def bucket_counts(df: DataFrame, hashes: Callable[[Slice], np.ndarray], bits: int = 21,
                  text: str = "text", finish: Callable[[np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """How many of the hashes of all texts fall in each of 2**``bits`` buckets.

    Each task counts into one array and hands it on in compressed pieces, which are
    added up piece by piece; the driver gets one array of fixed size.  A bucket's count is
    never below that of any one hash in it.  ``finish`` turns a piece of the counts into what
    is wanted of it, before it leaves its task."""
    size, piece = 1 << bits, 1 << min(bits, 17)
    finish = finish or np.asarray

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, held = np.zeros(size, np.uint32), [], 0
        for batch in batches:
            for part in slices(batch.column(0)):
                waiting.append((hashes(part) & np.uint64(size - 1)).astype(np.uint32))
                held += len(waiting[-1])
                if held > size:
                    total += np.bincount(np.concatenate(waiting), minlength=size).astype(np.uint32)
                    waiting, held = [], 0
        if held:
            total += np.bincount(np.concatenate(waiting), minlength=size).astype(np.uint32)
        if total.any():
            packed = [pa.compress(b, "zstd", asbytes=True) for b in total.reshape(-1, piece)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(packed)), pa.int32()), pa.array(packed, pa.binary())],
                                             names=["piece", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, packed in zip(*(c.to_pylist() for c in batch.columns)):
                got = np.frombuffer(pa.decompress(packed, 4 * piece, "zstd", asbytes=True), np.uint32)
                sums[k] = sums.get(k, 0) + got.astype(np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums.keys(), pa.int32()), pa.array([finish(v).tobytes() for v in sums.values()], pa.binary())],
                names=["piece", "counts"])

    parts = df.select(text).mapInArrow(count, "piece int, counts binary")
    found = parts.repartition(size // piece, "piece").mapInArrow(add, "piece int, counts binary").collect()
    out = np.tile(finish(np.zeros(piece, np.int64)), (size // piece, 1))
    for row in found:
        out[row.piece] = np.frombuffer(row.counts, out.dtype)
    return out.ravel()
