"""Outlines of merged areas, on squares of a grid and on the real areas."""

import itertools
import random

import pytest

from zonal.operators.outlines import dissolved, signed_area
from zonal.plans import regions, zones

SHAPE = "g long, shape array<array<array<struct<lon:double,lat:double>>>>"


def parts(cells):
    """Grid cells as parts that are connected by their sides."""
    cells, found = set(cells), []
    while cells:
        found.append(set())
        todo = {cells.pop()}
        while todo:
            x, y = todo.pop()
            found[-1].add((x, y))
            near = {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)} & cells
            cells -= near
            todo |= near
    return found


def test_groups_of_squares(spark):
    r = random.Random(7)
    rows, groups = [], {}
    for g in range(30):
        cells = groups[g] = [c for c in itertools.product(range(6), repeat=2) if r.random() < (0.3, 0.6, 0.9)[g % 3]] or [(0, 0)]
        for x, y in cells:
            ring = [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1)]
            if r.random() < 0.5:  # a vertex that the neighbour lacks
                k = r.randrange(4)
                a, b = ring[k], ring[(k + 1) % 4]
                ring.insert(k + 1, (a[0] * 0.7 + b[0] * 0.3, a[1] * 0.7 + b[1] * 0.3))
            k = r.randrange(len(ring))
            ring = ring[k:] + ring[:k + 1]
            rows.append((g, [[[(float(a), float(b)) for a, b in ring]]]))
    got = {x.g: x for x in dissolved(spark.createDataFrame(rows, SHAPE), "g", "shape").collect()}
    for g, cells in groups.items():
        around = set(itertools.product(range(-1, 7), repeat=2))
        holes = sum(len(parts(around - part)) - 1 for part in parts(cells))
        assert got[g].area == pytest.approx(len(cells))
        assert (got[g].polygons, got[g].holes) == (len(parts(cells)), holes)
        for polygon in got[g].shape:
            for k, ring in enumerate(polygon):
                assert ring[0] == ring[-1] and len(set(ring[1:])) == len(ring) - 1
                assert (signed_area([tuple(p) for p in ring]) > 0) == (k == 0)


def test_regions_cover_their_members(spark, sf0001):
    shapes = {r.region_id: r for r in regions.region_shapes(spark, sf0001).collect()}
    own = {z.zcta5ce10: sum(signed_area([tuple(p) for p in ring]) for polygon in z.shape for ring in polygon)
           for z in zones.zones(spark, sf0001).collect()}
    total = {}
    for r in regions.merge_regions(spark, sf0001).collect():
        total[r.region_id] = total.get(r.region_id, 0) + own[r.zip]
    assert {k: pytest.approx(v) for k, v in total.items()} == {k: r.area for k, r in shapes.items()}
    assert all(len(r.shape) == r.polygons for r in shapes.values())
    for r in shapes.values():
        for ring in itertools.chain(*r.shape):
            assert abs(signed_area([tuple(p) for p in ring])) > 1e-6  # no slivers
