"""Polygon shapefiles (``.shp`` geometry, ``.shx`` index, ``.dbf`` attributes) as
DataFrames of attributes plus a multipolygon ``shape`` column
(``array<array<array<struct<lon, lat>>>>``, outer ring first and counter-clockwise,
holes clockwise, rings closed).

Reading is distributed by record ranges: the driver only lists the files and their
sizes (the index has 8 bytes per record after a 100-byte header, so the record count
is known without reading it); each task then reads its slice of the index, the
geometry records it points to and the matching fixed-width attribute rows.  No file
is read whole by one task.  Writing produces one shapefile set per Arrow batch.
Paths must be on a file system every executor can open (a shared mount).

Only polygon (type 5) and null (type 0) records are supported.
"""

from __future__ import annotations

import os
import struct
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from zonal.session import local_path

# The decoding functions run on executors; shipping this module's functions by value
# means executors need only the standard library, pyarrow and pyspark.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINT = pa.struct([("lon", pa.float64()), ("lat", pa.float64())])
SHAPE = pa.list_(pa.list_(pa.list_(POINT)))
SHAPE_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(
    T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]))))
HEADER_BYTES = 100
POLYGON, NULL_SHAPE = 5, 0
MAX_TEXT_BYTES, MAX_NAME_BYTES = 254, 10


# -- geometry helpers ---------------------------------------------------------

def signed_area(ring: list[tuple[float, float]]) -> float:
    return 0.5 * sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(ring, ring[1:]))


def point_in_ring(x: float, y: float, ring: list[tuple[float, float]]) -> bool:
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def group_rings(rings: list[list[tuple[float, float]]]) -> list[list[list[tuple[float, float]]]]:
    """Shapefile rings (outer clockwise, holes counter-clockwise) into polygons of
    (outer counter-clockwise, holes clockwise).  A hole goes to the smallest outer
    ring containing its first vertex."""
    outers = [r for r in rings if signed_area(r) <= 0]
    holes = [r for r in rings if signed_area(r) > 0]
    polys = [[o[::-1]] for o in outers]
    for h in holes:
        best, best_area = None, None
        for i, o in enumerate(outers):
            if point_in_ring(h[0][0], h[0][1], o):
                a = abs(signed_area(o))
                if best_area is None or a < best_area:
                    best, best_area = i, a
        if best is None:
            polys.append([h[::-1]])
        else:
            polys[best].append(h[::-1])
    return polys


# -- reading ------------------------------------------------------------------

def _dbf_header(path: str):
    with open(path, "rb") as f:
        head = f.read(32)
        n, header_len, record_len = struct.unpack("<IHH", head[4:12])
        fields = []
        while True:
            d = f.read(32)
            if not d or d[0] == 0x0D:
                break
            name = d[:11].split(b"\x00")[0].decode("ascii").lower()
            fields.append((name, chr(d[11]), d[16], d[17]))
    return n, header_len, record_len, fields


def _field_type(kind: str, decimals: int):
    if kind == "N" and decimals == 0:
        return T.LongType(), pa.int64()
    if kind in ("N", "F"):
        return T.DoubleType(), pa.float64()
    return T.StringType(), pa.string()


def _decode_field(raw: bytes, kind: str, decimals: int):
    text = raw.decode("utf-8", errors="replace").strip()
    if text == "":
        return None
    if kind == "N" and decimals == 0:
        return int(text)
    if kind in ("N", "F"):
        return float(text)
    return text


def _decode_polygon(content: bytes):
    kind = struct.unpack("<i", content[:4])[0]
    if kind == NULL_SHAPE:
        return None
    if kind != POLYGON:
        raise ValueError(f"unsupported shape type {kind}")
    n_parts, n_points = struct.unpack("<ii", content[36:44])
    parts = list(struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts]))
    base = 44 + 4 * n_parts
    xy = struct.unpack(f"<{2 * n_points}d", content[base:base + 16 * n_points])
    pts = list(zip(xy[0::2], xy[1::2]))
    bounds = parts + [n_points]
    rings = [pts[a:b] for a, b in zip(bounds, bounds[1:])]
    return [[[{"lon": x, "lat": y} for x, y in ring] for ring in poly] for poly in group_rings(rings)]


def _decode_ranges(fields):
    names = [f[0] for f in fields]
    arrow_schema = pa.schema([(f[0], _field_type(f[1], f[3])[1]) for f in fields] + [("shape", SHAPE)])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, count in zip(*(batch.column(i).to_pylist() for i in range(3))):
                stem = path[:-4]
                with open(stem + ".shx", "rb") as f:
                    f.seek(HEADER_BYTES + 8 * start)
                    index = f.read(8 * count)
                entries = [struct.unpack(">ii", index[8 * i:8 * i + 8]) for i in range(count)]
                shapes = []
                with open(path, "rb") as f:
                    for offset, length in entries:
                        f.seek(2 * offset + 8)
                        shapes.append(_decode_polygon(f.read(2 * length)))
                _, header_len, record_len, own_fields = _dbf_header(stem + ".dbf")
                cols = {n: [] for n in names}
                with open(stem + ".dbf", "rb") as f:
                    f.seek(header_len + record_len * start)
                    block = f.read(record_len * count)
                for i in range(count):
                    rec = block[i * record_len:(i + 1) * record_len]
                    pos = 1
                    for name, kind, width, decimals in own_fields:
                        cols[name].append(_decode_field(rec[pos:pos + width], kind, decimals))
                        pos += width
                yield pa.RecordBatch.from_arrays([pa.array(cols[n], arrow_schema.field(n).type) for n in names]
                                                 + [pa.array(shapes, SHAPE)], schema=arrow_schema)
    return decode


def shapefile_paths(path: str) -> list[str]:
    """The ``.shp`` files at ``path`` (a file, or a folder of them)."""
    p = local_path(path)
    if os.path.isdir(p):
        return sorted(os.path.join(p, f) for f in os.listdir(p) if f.lower().endswith(".shp") and f.count(".") == 1)
    return [p]


def read_shapefiles(spark: SparkSession, path: str, records_per_task: int = 2000) -> DataFrame:
    """Attributes and multipolygon ``shape`` of every record of the shapefiles at
    ``path``, decoded in parallel, ``records_per_task`` records per task."""
    files = shapefile_paths(path)
    if not files:
        raise FileNotFoundError(f"no .shp files at {path}")
    fields = _dbf_header(files[0][:-4] + ".dbf")[3]
    ranges = []
    for shp in files:
        n = (os.path.getsize(shp[:-4] + ".shx") - HEADER_BYTES) // 8
        ranges += [(shp, s, min(records_per_task, n - s)) for s in range(0, n, records_per_task)]
    schema = T.StructType([T.StructField(f[0], _field_type(f[1], f[3])[0]) for f in fields]
                          + [T.StructField("shape", SHAPE_TYPE)])
    tasks = spark.createDataFrame(ranges, "path string, start long, count long")
    tasks = tasks.repartition(max(1, len(ranges)))
    return tasks.mapInArrow(_decode_ranges(fields), schema)


# -- writing ------------------------------------------------------------------

def _shp_header(file_words: int, box) -> bytes:
    return (struct.pack(">7i", 9994, 0, 0, 0, 0, 0, file_words) + struct.pack("<2i", 1000, POLYGON)
            + struct.pack("<8d", box[0], box[1], box[2], box[3], 0.0, 0.0, 0.0, 0.0))


def _polygon_content(shape) -> bytes:
    if shape is None:
        return struct.pack("<i", NULL_SHAPE)
    rings = [[(p["lon"], p["lat"]) for p in ring][::-1] for poly in shape for ring in poly]
    pts = [p for r in rings for p in r]
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    parts, k = [], 0
    for r in rings:
        parts.append(k)
        k += len(r)
    return (struct.pack("<i4d2i", POLYGON, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
            + struct.pack(f"<{len(parts)}i", *parts) + struct.pack(f"<{2 * len(pts)}d", *[c for p in pts for c in p]))


def _write_set(stem: str, rows: list[dict], attrs: list[tuple[str, str]]) -> None:
    contents = [_polygon_content(r["shape"]) for r in rows]
    boxes = [struct.unpack("<4d", c[4:36]) for c in contents if len(c) > 4]
    box = (min(b[0] for b in boxes), min(b[1] for b in boxes), max(b[2] for b in boxes),
           max(b[3] for b in boxes)) if boxes else (0.0, 0.0, 0.0, 0.0)
    offset = HEADER_BYTES // 2
    index = []
    for c in contents:
        index.append((offset, len(c) // 2))
        offset += 4 + len(c) // 2
    with open(stem + ".shp", "wb") as f:
        f.write(_shp_header(offset, box))
        for i, c in enumerate(contents):
            f.write(struct.pack(">2i", i + 1, len(c) // 2) + c)
    with open(stem + ".shx", "wb") as f:
        f.write(_shp_header(HEADER_BYTES // 2 + 4 * len(contents), box))
        for off, length in index:
            f.write(struct.pack(">2i", off, length))
    widths = []
    for name, kind in attrs:
        if kind == "C":
            w = max([len((r[name] or "").encode("utf-8")) for r in rows] + [1])
            if w > MAX_TEXT_BYTES:
                raise ValueError(f"column {name}: a text of {w} bytes; shapefiles hold at most {MAX_TEXT_BYTES}")
            widths.append(w)
        else:
            widths.append(20)
    record_len = 1 + sum(widths)
    header_len = 32 + 32 * len(attrs) + 1
    with open(stem + ".dbf", "wb") as f:
        f.write(struct.pack("<B3BIHH20x", 3, 126, 1, 1, len(rows), header_len, record_len))
        for (name, kind), w in zip(attrs, widths):
            f.write(struct.pack("<11sc4xBB14x", name.upper().encode("ascii"), kind.encode("ascii"), w, 0))
        f.write(b"\x0d")
        for r in rows:
            rec = b" "
            for (name, kind), w in zip(attrs, widths):
                v = r[name]
                if kind == "C":
                    rec += (v or "").encode("utf-8")[:w].ljust(w, b" ")
                else:
                    rec += ("" if v is None else str(int(v))).encode("ascii").rjust(w, b" ")
            f.write(rec)
        f.write(b"\x1a")


def write_shapefiles(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` (text and integer attribute columns plus ``shape``) as shapefile sets
    under ``folder``, one per Arrow batch of a partition, so a task holds one batch at a
    time; returns (file, records) per set.

    Sets are named by partition and batch: a task that runs again replaces its sets.
    Texts and column names too long for the format are refused, not cut."""
    attrs = []
    for f in df.schema.fields:
        if f.name == "shape":
            continue
        if len(f.name.encode("utf-8")) > MAX_NAME_BYTES:
            raise ValueError(f"column {f.name}: shapefile column names have at most {MAX_NAME_BYTES} bytes")
        if isinstance(f.dataType, T.StringType):
            attrs.append((f.name, "C"))
        elif isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType)):
            attrs.append((f.name, "N"))
        else:
            raise TypeError(f"column {f.name}: only text and integer attributes are written")
    target = local_path(folder)
    os.makedirs(target, exist_ok=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        for k, batch in enumerate(b for b in batches if len(b)):
            stem = os.path.join(target, f"part-{task.partitionId():05d}-{k:05d}")
            attempt = f"{stem}.{task.taskAttemptId()}"
            _write_set(attempt, batch.to_pylist(), attrs)
            for kind in (".dbf", ".shx", ".shp"):
                os.replace(attempt + kind, stem + kind)
            yield pa.RecordBatch.from_pydict({"file": [stem + ".shp"], "records": [len(batch)]})

    return df.mapInArrow(write, "file string, records long")
