"""Polygon operators on multipolygon columns
(``array<array<array<struct<lon, lat>>>>``: polygons, rings, vertices).

Touching is found without a per-row geometry library: rings are exploded into
segments, segments are cut into pieces no longer than a cell of a regular grid and
assigned to the cells that their pieces' boxes cover (closed bounds, so a shared corner
lands in the same cell on both sides), and the segments of different areas meet in an equi-join on the cell.  Each candidate
pair of segments is tested with orientation arithmetic:

* *contact*: the segments properly cross, or an endpoint of one lies within ``eps``
  of the other (shared vertices, shared edges, corners and T-junctions where one
  ring has an extra vertex mid-edge),
* *overlap*: the segments properly cross, or they are collinear, share a stretch of
  positive length and run in the same direction.  With outer rings
  counter-clockwise and holes clockwise, a polygon's interior lies left of every
  boundary segment, so a shared stretch traversed the same way has both interiors
  on the same side (identical shapes, a shape inside another sharing an edge),
  while neighbours traverse their shared edges in opposite directions.

Two areas touch when some pair is in contact, no pair overlaps and no part of either
border lies strictly inside the other area.  Borders that never properly cross can only
change sides where they meet, so one point between each two meetings decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.session import materialize


def vertices(shape: str | Column) -> Column:
    """All vertices of all parts and rings, flattened."""
    s = F.col(shape) if isinstance(shape, str) else shape
    return F.flatten(F.flatten(s))


def bounding_boxes(zones: DataFrame, key: str, shape: str) -> DataFrame:
    """Per area: min/max lon and lat over every vertex of every part (no shuffle)."""
    v = vertices(shape)
    return zones.select(
        key,
        F.array_min(F.transform(v, lambda p: p["lon"])).alias("min_lon"),
        F.array_max(F.transform(v, lambda p: p["lon"])).alias("max_lon"),
        F.array_min(F.transform(v, lambda p: p["lat"])).alias("min_lat"),
        F.array_max(F.transform(v, lambda p: p["lat"])).alias("max_lat"),
    )


def grid_cells(zones: DataFrame, key: str, shape: str, size: float) -> DataFrame:
    """Every (area, cell_x, cell_y) whose cell of ``size`` degrees the area's
    bounding box covers; a box on a cell border belongs to both cells."""
    b = bounding_boxes(zones, key, shape)
    xs = F.sequence(F.floor(F.col("min_lon") / size), F.floor(F.col("max_lon") / size))
    ys = F.sequence(F.floor(F.col("min_lat") / size), F.floor(F.col("max_lat") / size))
    return b.select(key, F.explode(xs).alias("cell_x"), "min_lat", "max_lat") \
        .select(key, "cell_x", F.explode(ys).alias("cell_y"))


def ring_segments(zones: DataFrame, key: str, shape: str) -> DataFrame:
    """One row per boundary segment (x1, y1, x2, y2) of every ring of every part."""
    rings = zones.select(key, F.explode(F.flatten(F.col(shape))).alias("ring"))
    segs = F.transform(
        F.sequence(F.lit(0), F.size("ring") - 2),
        lambda i: F.struct(
            F.col("ring")[i]["lon"].alias("x1"), F.col("ring")[i]["lat"].alias("y1"),
            F.col("ring")[i + 1]["lon"].alias("x2"), F.col("ring")[i + 1]["lat"].alias("y2"),
        ),
    )
    return rings.filter(F.size("ring") >= 2).select(key, F.explode(segs).alias("s")).select(key, "s.*")


def segment_cell_size(segments: DataFrame, factor: float = 1.0) -> float:
    """A grid size from the data: ``factor`` times the mean segment extent."""
    ext = F.greatest(F.abs(F.col("x2") - F.col("x1")), F.abs(F.col("y2") - F.col("y1")))
    mean = segments.agg(F.avg(ext)).first()[0]
    return max(float(mean or 1.0) * factor, 1e-6)


def _segment_cells(segments: DataFrame, size: float, eps: float) -> DataFrame:
    """Each segment once or more per grid cell near it.  A long one is followed piece by
    piece, so its cells grow with its length and not with its bounding box."""
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    n = F.greatest(F.lit(1), F.ceil(F.greatest(F.abs(dx), F.abs(dy)) / size))
    pieces = segments.withColumn("n", n).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n"))))

    def covered(start: str, extent: Column) -> Column:
        one = F.col(start) + extent * (F.col("k") - 1) / F.col("n")
        two = F.col(start) + extent * F.col("k") / F.col("n")
        return F.sequence(F.floor((F.least(one, two) - eps) / size), F.floor((F.greatest(one, two) + eps) / size))

    return pieces.withColumn("cx", F.explode(covered("x1", dx))) \
        .withColumn("cy", F.explode(covered("y1", dy))).drop("n", "k")


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _point_segment_dist2(px, py, ax, ay, bx, by) -> Column:
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((px - ax) * dx + (py - ay) * dy) / len2).otherwise(F.lit(0.0))
    t = F.least(F.lit(1.0), F.greatest(F.lit(0.0), t))
    ex, ey = ax + t * dx - px, ay + t * dy - py
    return ex * ex + ey * ey


def touching_pairs(zones: DataFrame, key: str, shape: str, cell: float | None = None,
                   eps: float = 1e-9) -> DataFrame:
    """Unordered pairs ``(a, b)`` with ``a < b`` of areas whose boundaries touch."""
    segs = ring_segments(zones, key, shape)
    size = cell or segment_cell_size(segs)
    cells = _segment_cells(segs, size, eps)
    a = cells.select(F.col(key).alias("a"), "cx", "cy", *[F.col(c).alias(f"a{c}") for c in ("x1", "y1", "x2", "y2")])
    b = cells.select(F.col(key).alias("b"), "cx", "cy", *[F.col(c).alias(f"b{c}") for c in ("x1", "y1", "x2", "y2")])
    j = a.join(b, ["cx", "cy"]).filter(F.col("a") < F.col("b"))
    ax1, ay1, ax2, ay2 = (F.col(c) for c in ("ax1", "ay1", "ax2", "ay2"))
    bx1, by1, bx2, by2 = (F.col(c) for c in ("bx1", "by1", "bx2", "by2"))
    d1 = _orient(bx1, by1, bx2, by2, ax1, ay1)
    d2 = _orient(bx1, by1, bx2, by2, ax2, ay2)
    d3 = _orient(ax1, ay1, ax2, ay2, bx1, by1)
    d4 = _orient(ax1, ay1, ax2, ay2, bx2, by2)
    crossing = (d1 * d2 < 0) & (d3 * d4 < 0)
    e2 = eps * eps
    adx, ady = ax2 - ax1, ay2 - ay1
    bdx, bdy = bx2 - bx1, by2 - by1
    alen = F.sqrt(adx * adx + ady * ady)
    collinear = (F.abs(d3) <= eps * alen) & (F.abs(d4) <= eps * alen) & (alen > 0)
    # Projections of b's endpoints on a's direction give the shared stretch.
    t1 = ((bx1 - ax1) * adx + (by1 - ay1) * ady) / (alen * alen)
    t2 = ((bx2 - ax1) * adx + (by2 - ay1) * ady) / (alen * alen)
    shared = F.least(F.lit(1.0), F.greatest(t1, t2)) - F.greatest(F.lit(0.0), F.least(t1, t2))
    same_way = collinear & (shared * alen > eps) & (adx * bdx + ady * bdy > 0)
    near = (
        (_point_segment_dist2(ax1, ay1, bx1, by1, bx2, by2) <= e2)
        | (_point_segment_dist2(ax2, ay2, bx1, by1, bx2, by2) <= e2)
        | (_point_segment_dist2(bx1, by1, ax1, ay1, ax2, ay2) <= e2)
        | (_point_segment_dist2(bx2, by2, ax1, ay1, ax2, ay2) <= e2)
    )
    # Overlapping segments are always in contact too, so only contacts are kept.
    contacts = materialize(j.filter(crossing | near).withColumn("overlap", crossing | same_way).drop("cx", "cy").distinct())
    candidates = contacts.groupBy("a", "b").agg(F.max("overlap").alias("overlap")).filter(~F.col("overlap")).select("a", "b")
    points = border_points(contacts, eps).join(_both_ways(candidates), ["a", "b"], "left_semi").unionByName(
        _both_ways(candidates).join(ring_points(zones, key, shape).withColumnRenamed(key, "a"), "a"))
    return candidates.join(nested_pairs(points, segs.withColumnRenamed(key, "b"), size, eps), ["a", "b"], "left_anti")


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def ring_points(zones: DataFrame, key: str, shape: str) -> DataFrame:
    """One vertex of every ring; it decides for rings that never meet the other border."""
    rings = zones.select(key, F.explode(F.flatten(F.col(shape))).alias("r")).filter(F.size("r") >= 3)
    return rings.select(key, F.col("r")[0]["lon"].alias("px"), F.col("r")[0]["lat"].alias("py"))


def border_points(contacts: DataFrame, eps: float) -> DataFrame:
    """Points ``(a, b, px, py)`` on the border of ``a``: the middle of every piece into which
    the corners of ``b`` cut those of its segments that meet ``b``, for both orders of a pair."""
    corners = ("x1", "y1", "x2", "y2")

    def side(own: str, other: str) -> DataFrame:
        return contacts.select(F.col(own).alias("a"), F.col(other).alias("b"), *[F.col(own + c).alias(c) for c in corners],
                               *[F.col(other + c).alias("o" + c) for c in corners])

    x1, y1, x2, y2 = (F.col(c) for c in corners)
    dx, dy = x2 - x1, y2 - y1
    length = F.sqrt(dx * dx + dy * dy)

    def cut(x: Column, y: Column) -> Column:
        """Where along the segment the corner lies, from 0 to 1; NULL if it is not on it."""
        at = ((x - x1) * dx + (y - y1) * dy) / (length * length)
        return F.when(_point_segment_dist2(x, y, x1, y1, x2, y2) <= eps * eps, F.least(F.lit(1.0), F.greatest(F.lit(0.0), at)))

    cuts = F.array(F.lit(0.0), F.lit(1.0), cut(F.col("ox1"), F.col("oy1")), cut(F.col("ox2"), F.col("oy2")))
    ends = (side("a", "b").unionByName(side("b", "a")).filter(length > 0)
            .select("a", "b", *corners, F.explode(cuts).alias("cut")).filter("cut IS NOT NULL")
            .groupBy("a", "b", *corners).agg(F.array_sort(F.collect_set("cut")).alias("cuts")))
    pieces = F.arrays_zip(F.expr("slice(cuts, 1, size(cuts) - 1)").alias("lo"), F.expr("slice(cuts, 2, size(cuts) - 1)").alias("hi"))
    middle = (F.col("p.lo") + F.col("p.hi")) / 2
    return (ends.withColumn("p", F.explode(pieces)).filter((F.col("p.hi") - F.col("p.lo")) * length > 4 * eps)
            .select("a", "b", (x1 + middle * dx).alias("px"), (y1 + middle * dy).alias("py")))


def nested_pairs(points: DataFrame, segs: DataFrame, size: float, eps: float) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, where one of the ``points`` ``(a, b, px, py)`` of an area
    lies strictly inside the other, whose segments are ``segs`` ``(b, x1, y1, x2, y2)``.

    Inside is decided by casting a ray east from the point and counting the other
    area's boundary segments it crosses; only segments in the point's latitude band
    of the grid can cross it, so the join is on (area, band)."""
    bands = segs.withColumn("cy", F.explode(F.sequence(
        F.floor((F.least("y1", "y2") - eps) / size), F.floor((F.greatest("y1", "y2") + eps) / size))))
    j = points.withColumn("cy", F.floor(F.col("py") / size)).join(bands, ["b", "cy"])
    px, py = F.col("px"), F.col("py")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    crosses = ((y1 > py) != (y2 > py)) & (px < x1 + (py - y1) * (x2 - x1) / (y2 - y1))
    on_edge = _point_segment_dist2(px, py, x1, y1, x2, y2) <= 4 * eps * eps
    per_point = j.groupBy("a", "b", "px", "py").agg(
        F.max(on_edge).alias("on_edge"), F.count_if(crosses).alias("crossings"))
    inside = per_point.filter(~F.col("on_edge") & (F.col("crossings") % 2 == 1))
    return inside.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def adjacency_edges(zones: DataFrame, key: str, shape: str, cell: float | None = None) -> DataFrame:
    """Ordered pairs ``(src, dst)`` of touching areas, in both directions."""
    p = touching_pairs(zones, key, shape, cell)
    return p.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        p.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
