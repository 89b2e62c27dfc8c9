"""Whitened principal components of embeddings, by mixed-precision eigenvectors.

Vectors become whole numbers, so sums and distances from the mean are exact.  The covariance
is summed up by Spark; its eigenvectors are first found in single precision and then corrected
by matrix multiplications alone (Ogita and Aishima), each of which about doubles the number of
right digits.  That correction divides by the gaps between eigenvalues, so eigenvectors whose
eigenvalues are too close to be told apart are turned by a small solve of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.llm.words import slices
from zonal.session import materialize
from zonal.sources.tables import read_table

SCALE = 256
HALF = np.int64(1 << 32)


def whole_vectors(column: pa.Array | pa.ChunkedArray, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The usable vectors of a list column: their rows, their sizes, and floor(``scale`` * entry)
    of all their entries end to end.

    Unusable are null and empty vectors and those with an entry that is null, not finite or
    too large for a 64-bit integer."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    column = column.take(pa.array(rows))
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = np.floor(scale * column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
    bad = np.concatenate([[0], np.cumsum(~(np.abs(entries) < 2.0 ** 62))])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    good = (np.diff(bad[ends]) == 0) & (sizes > 0)
    return rows[good], sizes[good], entries[np.repeat(good, sizes)].astype(np.int64)


def _sum_over_tasks(df: DataFrame, compute: Callable[[np.ndarray], np.ndarray], size: int, shape: tuple[int, ...],
                    kind: str) -> np.ndarray:
    """The sum of ``compute``'s arrays over all vectors of the column ``x``.  Each task adds up
    its own; their sums are added row by row in parallel, and the driver gets one array whose
    size depends on ``size``, the dimensions of a vector, alone."""
    fields = "row int, sums binary"

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += compute(part.data.view("<i8").reshape(-1, size))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())],
                                         names=["row", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, packed in zip(*(c.to_pylist() for c in batch.columns)):
                sums[row] = sums.get(row, 0) + np.frombuffer(packed, kind)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
                                             names=["row", "sums"])

    out = np.zeros(shape, kind)
    for found in df.select("x").mapInArrow(own, fields).repartition("row").mapInArrow(add, fields).collect():
        out[found.row] = np.frombuffer(found.sums, kind)
    return out


def _corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """One correction of the approximate eigenvectors ``x`` of ``a``: the better ones, their
    eigenvalues, which neighbours (by eigenvalue) are too close to be told apart, and how large
    the correction was."""
    left = np.eye(len(a), dtype=a.dtype) - x.T @ x
    s = x.T @ a @ x
    s = (s + s.T) / 2  # else the vectors of close eigenvalues lose their right angles
    values = np.diag(s) / (1 - np.diag(left))
    off = s - np.diag(values)
    close = 2 * (np.linalg.norm(off.astype(float)) + np.abs(values).max() * np.linalg.norm(left.astype(float)))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > close
    change = np.where(apart, (s + values[None, :] * left) / np.where(apart, gaps, 1), left / 2)
    order = np.argsort(-values)
    return (x + x @ change)[:, order], values[order], ~(np.diff(-values[order]) > close), float(np.abs(change).max())


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit eigenvectors as columns, to
    double precision.  The largest entry of each is positive."""
    size = np.abs(a).max() or 1.0
    a = (a / size).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    last = np.inf
    for n in range(12):
        x, values, joined, change = _corrected(a, x)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(int)))
        for start, end in zip(edges[::2], edges[1::2] + 1):  # a cluster: solve within what it spans
            own = x[:, start:end]
            inner = own.T @ (a @ own - values[start:end].mean() * own)
            turn = np.linalg.eigh(((inner + inner.T) / (np.abs(inner).max() or 1)).astype(float))[1][:, ::-1]
            x[:, start:end] = own @ turn.astype(np.longdouble)
        if change < 1e-17 or (n > 3 and change > last / 2):  # as right as the gaps allow
            break
        last = change
    x = x / np.sqrt((x * x).sum(0))
    x = x * np.sign(x[np.abs(x).argmax(0), np.arange(len(a))])
    return (values * size).astype(float), x.astype(float)


def _squared_distance(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """The sum of (n * x - sums)**2 over the entries of each row, exact; None beyond 64 bits."""
    reach = n * max(1, int(np.abs(x).max(initial=0))) + max(map(abs, sums), default=0)
    if reach * reach * max(1, x.shape[1]) < 1 << 63:
        return ((n * x - np.array(sums, np.int64)) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(1).tolist()
    return [v if v < 1 << 63 else None for v in exact]


def whitened(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """The first principal components of all usable vectors, scaled to unit variance.

    Entries become x = floor(256 * entry).  Mean and covariance are those of the ``n`` distinct
    x vectors, each counted once, so copies have no weight.  A row for each vector and component
    (from 1, by falling variance): ``key``, ``component``, ``n``, ``deviation`` (sum of
    (n * x - sum)**2 over the dimensions, exact; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far the
    covariance of the whitened distinct vectors is from the identity, measured on them).

    Null and empty vectors and those with null or non-finite entries are left out, and so are
    those of another size than most (of two equally common sizes the larger counts).  Repeated
    rows each get theirs.  Components without variance have no whitened value (null).  No usable
    vector gives no rows.  Other columns are ignored.  What reaches the driver is one
    square matrix of a vector's dimensions."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, sizes, x = whole_vectors(batch.column(0))
            ends = np.concatenate([[0], np.cumsum(sizes)]) * 8
            yield pa.RecordBatch.from_arrays([pa.BinaryArray.from_buffers(
                pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(x.astype("<i8"))])], names=["x"])

    distinct = materialize(vectors.select(vector).mapInArrow(encode, "x binary").distinct())
    common = (distinct.groupBy(F.octet_length("x").alias("bytes")).count()
              .orderBy(F.desc("count"), F.desc("bytes")).first())
    n, size = (common["count"], common["bytes"] // 8) if common else (0, 1)
    fitted = distinct.filter(F.octet_length("x") == 8 * size)

    halves = _sum_over_tasks(fitted, lambda x: np.stack([(x // HALF).sum(0), (x % HALF).sum(0)]), size, (2, size), "<i8")
    sums = [int(high) * int(HALF) + int(low) for high, low in halves.T]
    mean = np.array([s / n for s in sums]) if n else np.zeros(size)

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _sum_over_tasks(fitted, products, size, (size, size), "<f8") / max(n, 1)
    values, axes = eigenvectors(covariance)
    kept = min(components, size)
    with_variance = values[:kept] > size * np.finfo(float).eps * max(values[0], 0)
    scaled = np.where(with_variance, axes[:, :kept] / np.sqrt(np.where(with_variance, values[:kept], 1)), np.nan)
    used = scaled[:, with_variance]

    def white_products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ used
        return white.T @ white

    error = None
    if with_variance.any():
        got = _sum_over_tasks(fitted, white_products, size, (used.shape[1],) * 2, "<f8") / n
        error = float(np.abs(got - np.eye(len(got))).max())
    total = float(np.trace(covariance))
    explained = [float(v) / total if total else None for v in values[:kept]]
    schema = T.StructType([T.StructField("key", vectors.schema[key].dataType)] + T.StructType.fromDDL(
        "component int, n long, deviation long, whitened double, explained double, identity_error double").fields)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, x = whole_vectors(batch.column(1))
            rows, x = rows[sizes == size], x[np.repeat(sizes == size, sizes)].reshape(-1, size)
            white = ((x - mean) @ scaled).ravel()
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(rows, kept))),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(white), n, np.int64)),
                pa.array([d for d in _squared_distance(x, n, sums) for _ in range(kept)], pa.int64()),
                pa.array(white, mask=np.isnan(white)),
                pa.array(explained * len(rows), pa.float64()),
                pa.array([error] * len(white), pa.float64()),
            ], names=schema.names)

    return vectors.select(F.col(key).alias("key"), vector).mapInArrow(project, schema).withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitened(read_table(spark, base_dir, "embeddings"))
