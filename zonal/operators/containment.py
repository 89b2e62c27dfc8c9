"""Finding the area in which a point lies, without a geometry library.

A regular grid is laid over the areas once.  Where a cell lies wholly inside an area, every
point of the cell does too.  Where a border passes, the cell keeps the edges that a ray
from one of its points to the east can meet, and the point is inside if the ray meets an odd
number of them.  Each point looks into one cell, so points are neither multiplied nor
shuffled more than for that one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells are taken this much larger (in units of the coordinates), so rounding loses no edge.
MARGIN = 1e-9


def _edges(polygon: Column) -> Column:
    """All edges of a polygon's rings, each from its lower end: rings may run either way."""
    def of_ring(ring: Column) -> Column:
        pairs = F.arrays_zip(F.slice(ring, F.lit(1), F.size(ring) - 1).alias("a"), F.slice(ring, F.lit(2), F.size(ring) - 1).alias("b"))
        return F.transform(pairs, lambda p: F.struct(
            F.least(F.struct(p["a"]["lat"].alias("y"), p["a"]["lon"].alias("x")), F.struct(p["b"]["lat"].alias("y"), p["b"]["lon"].alias("x"))).alias("low"),
            F.greatest(F.struct(p["a"]["lat"].alias("y"), p["a"]["lon"].alias("x")), F.struct(p["b"]["lat"].alias("y"), p["b"]["lon"].alias("x"))).alias("high")))

    return F.flatten(F.transform(F.filter(polygon, lambda r: F.size(r) > 1), of_ring))


def _side(edge: Column, x: Column, y: Column) -> Column:
    """Above 0 if the edge's line lies east of the point, 0 if the point is on it."""
    low, high = edge["low"], edge["high"]
    return (high["x"] - low["x"]) * (y - low["y"]) - (x - low["x"]) * (high["y"] - low["y"])


def _inside(edges: Column, x: Column, y: Column) -> Column:
    """Whether an odd number of edges lies east of the point, at its height."""
    met = F.filter(edges, lambda e: (e["low"]["y"] <= y) & (y < e["high"]["y"]) & (_side(e, x, y) > 0))
    return F.size(met) % 2 == 1


def _on_border(edges: Column, x: Column, y: Column) -> Column:
    def on(e: Column) -> Column:
        return ((_side(e, x, y) == 0) & y.between(e["low"]["y"], e["high"]["y"])
                & x.between(F.least(e["low"]["x"], e["high"]["x"]), F.greatest(e["low"]["x"], e["high"]["x"])))

    return F.exists(edges, on)


def area_grid(areas: DataFrame, key: str, shape: str, size: float) -> DataFrame:
    """``cell_x``, ``cell_y`` and ``candidates``: the polygons that reach into the cell, as ``area``
    and ``edges`` (NULL where the cell lies wholly inside)."""
    parts = areas.select(F.col(key).alias("area"), F.explode(shape).alias("polygon")).select("area", _edges(F.col("polygon")).alias("edges"))
    xs = F.transform("edges", lambda e: F.least(e["low"]["x"], e["high"]["x"]))
    to = F.transform("edges", lambda e: F.greatest(e["low"]["x"], e["high"]["x"]))

    def cells(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(F.floor((first - MARGIN) / size), F.floor((last + MARGIN) / size)))

    boxed = parts.filter(F.size("edges") > 0).select(
        "*", F.array_min(xs).alias("x0"), F.array_max(to).alias("x1"),
        F.array_min(F.transform("edges", lambda e: e["low"]["y"])).alias("y0"), F.array_max(F.transform("edges", lambda e: e["high"]["y"])).alias("y1"))
    placed = boxed.select("*", cells(F.col("x0"), F.col("x1")).alias("cell_x")).select("*", cells(F.col("y0"), F.col("y1")).alias("cell_y"))
    left, low = F.col("cell_x") * size, F.col("cell_y") * size

    def east(e: Column) -> Column:
        return ((F.greatest(e["low"]["x"], e["high"]["x"]) >= left - MARGIN) & (e["high"]["y"] >= low - MARGIN)
                & (e["low"]["y"] <= low + size + MARGIN))

    kept = placed.withColumn("edges", F.filter("edges", east))
    border = F.exists("edges", lambda e: F.least(e["low"]["x"], e["high"]["x"]) <= left + size + MARGIN)
    middle = _inside(F.col("edges"), left + size / 2, low + size / 2)
    told = kept.withColumn("border", border).filter(F.col("border") | middle)
    return told.groupBy("cell_x", "cell_y").agg(
        F.collect_list(F.struct("area", F.when(F.col("border"), F.col("edges")).alias("edges"))).alias("candidates"))


def mean_extent(areas: DataFrame, shape: str) -> float:
    """The mean width of the areas' parts, in units of the coordinates."""
    ring = areas.select(F.explode(shape).alias("polygon")).select(F.transform(F.flatten("polygon"), lambda p: p["lon"]).alias("x"))
    return float(ring.agg(F.avg(F.array_max("x") - F.array_min("x"))).first()[0] or 1.0)


def with_area(points: DataFrame, lon: str, lat: str, areas: DataFrame, key: str, shape: str, size: float | None = None,
              out: str = "area") -> DataFrame:
    """``points`` with ``out``, the lowest ``key`` among the ``areas`` that contain the point; NULL if
    none does or a coordinate is NULL.

    Coordinates count as plane ones.  All parts of an area count, inner rings are holes, and
    borders belong to the area.  Neither the order of areas nor the direction or the first
    vertex of a ring matters.  ``size`` of the grid's cells changes the work, not the result."""
    size = size or max(mean_extent(areas, shape) / 3, 1e-6)
    grid = area_grid(areas, key, shape, size)
    x, y = F.col(lon), F.col(lat)
    inside = F.filter("candidates", lambda c: c["edges"].isNull() | _on_border(c["edges"], x, y) | _inside(c["edges"], x, y))
    return (points.withColumns({"cell_x": F.floor(x / size), "cell_y": F.floor(y / size)})
            .join(grid, ["cell_x", "cell_y"], "left")
            .select(*points.columns, F.array_min(F.transform(inside, lambda c: c["area"])).alias(out)))
