"""Outlines of groups of adjoining areas: their union, with the borders between them dissolved.

With outer rings counter-clockwise and holes clockwise, two neighbours run along their common
border in opposite directions, so the edges of a group that have a counterpart vanish and the
others are its outline.  An edge may have several short counterparts, where only one side has
a vertex; it is cut at such vertices first.  Cutting and cancelling are joins and sums over all
edges; what is left of one group is then put together into rings.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.operators.polygons import _point_segment_dist2, _segment_cells, ring_segments, segment_cell_size

ENDS = ["x1", "y1", "x2", "y2"]
SHAPE = "array<array<array<struct<lon:double,lat:double>>>>"
Point = tuple[float, float]


def outer_edges(areas: DataFrame, group: str, shape: str, eps: float = 1e-9) -> DataFrame:
    """``group`` and ``x1, y1, x2, y2``: the edges of each group that border on no other of its areas."""
    edges = ring_segments(areas, group, shape).filter("x1 != x2 OR y1 != y2")
    size = segment_cell_size(edges)
    corners = edges.select(group, F.col("x1").alias("px"), F.col("y1").alias("py")).distinct() \
        .withColumns({"cx": F.floor(F.col("px") / size), "cy": F.floor(F.col("py") / size)})
    x1, y1, x2, y2, px, py = map(F.col, [*ENDS, "px", "py"])
    near = _point_segment_dist2(px, py, x1, y1, x2, y2) <= eps * eps
    own_end = ((px == x1) & (py == y1)) | ((px == x2) & (py == y2))
    along = (px - x1) * (x2 - x1) + (py - y1) * (y2 - y1)
    cuts = (_segment_cells(edges.distinct(), size, eps).join(corners, [group, "cx", "cy"]).filter(near & ~own_end)
            .groupBy(group, *ENDS).agg(F.array_sort(F.collect_set(F.struct(along.alias("along"), px.alias("x"), py.alias("y")))).alias("cuts")))
    stops = F.concat(F.array(F.struct(x1.alias("x"), y1.alias("y"))),
                     F.coalesce(F.transform("cuts", lambda c: F.struct(c["x"].alias("x"), c["y"].alias("y"))), F.array()),
                     F.array(F.struct(x2.alias("x"), y2.alias("y"))))
    pieces = edges.join(cuts, [group, *ENDS], "left").select(group, stops.alias("s")).select(
        group, F.explode(F.arrays_zip(F.slice("s", F.lit(1), F.size("s") - 1).alias("a"), F.slice("s", F.lit(2), F.size("s") - 1).alias("b"))).alias("p"))
    ahead = F.col("p.a") < F.col("p.b")
    net = pieces.groupBy(group, F.least("p.a", "p.b").alias("low"), F.greatest("p.a", "p.b").alias("high")).agg(
        F.sum(F.when(ahead, 1).otherwise(-1)).alias("net")).filter("net != 0")
    start, end = F.when(F.col("net") > 0, F.col("low")).otherwise(F.col("high")), F.when(F.col("net") > 0, F.col("high")).otherwise(F.col("low"))
    return net.select(group, start["x"].alias("x1"), start["y"].alias("y1"), end["x"].alias("x2"), end["y"].alias("y2"))


def signed_area(ring: list[Point]) -> float:
    """Above 0 for a closed ring that runs counter-clockwise."""
    x, y = ring[0]
    return math.fsum((a - x) * (d - y) - (c - x) * (b - y) for (a, b), (c, d) in zip(ring, ring[1:])) / 2


def _without_loops(path: list[Point]) -> list[list[Point]]:
    """A closed path, given without its end, as rings that do not meet themselves."""
    rings, open_path, at = [], [], {}
    for p in [*path, path[0]]:
        if p in at:
            rings.append([*open_path[at[p]:], p])
            for q in open_path[at[p] + 1:]:
                del at[q]
            del open_path[at[p] + 1:]
        else:
            at[p] = len(open_path)
            open_path.append(p)
    return rings


def trace_rings(edges: list[tuple[Point, Point]]) -> list[list[Point]]:
    """Directed edges with the interior on their left as closed rings that do not meet themselves.

    Where several edges leave a corner, a ring goes on along the interior that it came from: by the
    first edge clockwise.  Areas that only share a corner so stay apart.  A ring that comes back
    to a corner is a ring and a hole."""
    ways: dict[Point, list[Point]] = defaultdict(list)
    for a, b in sorted(edges):
        ways[a].append(b)

    def onward(a: Point, b: Point) -> Point:
        if len(ways[b]) == 1:
            return ways[b][0]
        back = math.atan2(a[1] - b[1], a[0] - b[0])
        return min(ways[b], key=lambda c: (back - math.atan2(c[1] - b[1], c[0] - b[0])) % (2 * math.pi))

    rings, done = [], set()
    for edge in sorted(edges):
        path = []
        while edge not in done:
            done.add(edge)
            path.append(edge[0])
            edge = edge[1], onward(*edge)
        if path:
            rings += _without_loops(path)
    return rings


def _contains(ring: list[Point], x: float, y: float) -> bool:
    odd = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay <= y) != (by <= y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            odd = not odd
    return odd


def as_polygons(rings: list[list[Point]]) -> list[list[list[Point]]]:
    """Rings as polygons: each hole goes to the smallest outer ring around it."""
    outer = sorted((r for r in rings if signed_area(r) > 0), key=signed_area)
    polygons = [[r] for r in outer]
    for hole in (r for r in rings if signed_area(r) < 0):
        (ax, ay), (bx, by) = hole[:2]
        around = next((p for p in polygons if -signed_area(hole) < signed_area(p[0]) and _contains(p[0], (ax + bx) / 2, (ay + by) / 2)), None)
        if around is None:
            raise ValueError(f"a hole at {hole[0]} lies in no outer ring; areas must not overlap")
        around.append(hole)
    return polygons


def dissolved(areas: DataFrame, group: str, shape: str) -> DataFrame:
    """A row for each ``group``: ``shape`` (the union of its areas), ``polygons`` and ``holes`` (how many)
    and ``area`` (in square units of the coordinates, without holes).

    Areas must not overlap, with outer rings counter-clockwise and holes clockwise.  Areas that only share
    corners stay separate polygons; gaps that a group encloses are holes.  One task holds the outline
    of one group, not its areas."""
    kind = areas.schema[group].dataType
    schema = T.StructType([T.StructField("group", kind)] + T.StructType.fromDDL(f"shape {SHAPE}, polygons int, holes int, area double").fields)

    def put_together(rows: pd.DataFrame) -> pd.DataFrame:
        edges = [((a, b), (c, d)) for a, b, c, d in rows[ENDS].itertuples(index=False)]
        polygons = as_polygons(trace_rings(edges))
        rings = [r for p in polygons for r in p]
        return pd.DataFrame([{
            "group": rows["group"].iloc[0], "shape": [[[{"lon": x, "lat": y} for x, y in r] for r in p] for p in polygons],
            "polygons": len(polygons), "holes": len(rings) - len(polygons), "area": math.fsum(map(signed_area, rings))}])

    found = outer_edges(areas, group, shape).withColumnRenamed(group, "group")
    return found.groupBy("group").applyInPandas(put_together, schema).withColumnRenamed("group", group)
