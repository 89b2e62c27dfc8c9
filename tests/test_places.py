"""Points in areas, site plans and uncertain membership, against plain models."""

import itertools
import random
from fractions import Fraction

from zonal.operators.containment import with_area
from zonal.operators.covering import greedy_cover
from zonal.operators.joins import surely_not_in
from zonal.plans import zones

SHAPE = "zip string, shape array<array<array<struct<lon:double,lat:double>>>>"


def holds(shape, x, y):
    """Exact ray casting over all parts, borders included."""
    x, y = Fraction(x), Fraction(y)
    for polygon in shape:
        odd = False
        for ring in polygon:
            for (ax, ay), (bx, by) in itertools.pairwise([tuple(map(Fraction, p)) for p in ring]):
                side = (bx - ax) * (y - ay) - (x - ax) * (by - ay)
                if side == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                    return True
                if (ay <= y) != (by <= y) and (side > 0) == (by > ay):
                    odd = not odd
        if odd:
            return True
    return False


def box(x0, y0, x1, y1):
    return [(float(x), float(y)) for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))]


def test_points_in_areas_with_holes_islands_and_borders(spark):
    r = random.Random(3)
    shapes = {
        "b": [[box(0, 0, 8, 8), box(2, 2, 4, 4)[::-1]], [box(20, 0, 21, 1)]],
        "c": [[box(2, 2, 4, 4)], [[(8.0, 0.0), (12.0, 0.0), (8.0, 8.0), (8.0, 4.0), (8.0, 0.0)]]],
        "a": [[[(30.0, 0.0), (34.0, 0.0), (32.0, 1.0), (34.0, 4.0), (30.0, 4.0), (31.0, 2.0), (30.0, 0.0)]]],
        "d": [[box(-5, 6, 3, 12)[::-1]]],
        "e": [],
    }
    points = [(x / 2, y / 2) for x in range(-12, 70, 3) for y in range(-2, 26)] + [(r.uniform(-6, 36), r.uniform(-1, 13)) for _ in range(400)]
    points += [p for s in shapes.values() for polygon in s for ring in polygon for p in ring]
    want = [min((k for k, s in shapes.items() if holds(s, x, y)), default=None) for x, y in points]
    areas = spark.createDataFrame(list(shapes.items()), SHAPE)
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points)] + [(-1, None, 1.0), (-2, 1.0, None)], "i int, x double, y double")
    for size in (None, 0.7, 50.0):
        got = {row.i: row.area for row in with_area(table, "x", "y", areas, "zip", "shape", size).collect()}
        assert [got[i] for i in range(len(points))] == want and got[-1] is None and got[-2] is None and len(got) == len(points) + 2


def test_calls_are_placed(spark, sf0001):
    rows = zones.call_zip_from_position(spark, sf0001).collect()
    assert len({r.call_id for r in rows}) == len(rows)
    shapes = {z.zcta5ce10: z.shape for z in zones.zones(spark, sf0001).collect()}
    at = {c.call_id: (c.longitude, c.latitude) for c in spark.read.parquet(f"{sf0001}/incident_calls.parquet").collect()}
    for r in rows[:150]:
        found = None if None in at[r.call_id] else min((k for k, s in shapes.items() if holds(s, *at[r.call_id])), default=None)
        assert r.area == found
        assert r.agrees == (None if not r.zip or found is None else r.zip == found)


def test_sites_come_in_the_order_of_one_by_one_choice(spark):
    r = random.Random(5)
    people = {f"{i:03d}": r.choice((1, 5, 5, 9, 40)) for i in range(120)}
    covers = {(s, s) for s in people} | {(a, b) for i in range(150) for a, b in itertools.permutations(r.sample(sorted(people)[i % 100:i % 100 + 12], 2))}
    left, want = dict(people), []
    while left:
        gain = {s: sum(left.get(p, 0) for t, p in covers if t == s) for s in people}
        site = min(gain, key=lambda s: (-gain[s], s))
        left = {p: w for p, w in left.items() if (site, p) not in covers}
        want.append((len(want) + 1, site, gain[site], sum(left.values())))
    got = greedy_cover(spark.createDataFrame(list(covers), "site string, place string"),
                       spark.createDataFrame(list(people.items()), "place string, weight long")).orderBy("place").collect()
    assert [tuple(x) for x in got] == want


def test_site_plan_reaches_everyone(spark, sf0001):
    plan = zones.er_site_plan(spark, sf0001).orderBy("site").collect()
    assert plan and plan[-1].uncovered == 0
    for a, b in itertools.pairwise(plan):
        assert b.site == a.site + 1 and b.gained <= a.gained and b.uncovered == a.uncovered - b.gained


def test_unknown_values_rule_out_what_they_may_be(spark):
    left = spark.createDataFrame([(a, b) for a in ("x", "y", None) for b in ("1", "2", None)], "a string, b string")
    cases = [[], [("x", "1")], [("x", None)], [(None, "2")], [("x", "1"), (None, "2")], [(None, None)], [("z", "1"), ("y", None)]]
    for right in cases:
        got = {tuple(r) for r in surely_not_in(left, spark.createDataFrame(right, "a string, b string"), ["a", "b"]).collect()}
        whole = {tuple(r) for r in left.collect()}
        want = {(a, b) for a, b in whole if a and b and not any((c in (None, a)) and (d in (None, b)) for c, d in right)}
        assert got == (want if right else whole)


def test_dosage_beside_that_of_neighbors(spark, sf0001):
    rows = {r.zip: r for r in zones.dosage_versus_neighbors(spark, sf0001).collect()}
    people = {r.zip: r.pop for r in zones.zone_pop(spark, sf0001).collect()}
    near = {}
    for e in zones.edges(spark, sf0001).collect():
        near.setdefault(e.src, []).append(e.dst)
    assert set(rows) == {z for z, p in people.items() if p and p > 0} and any(r.dosage for r in rows.values())
    for z, r in rows.items():
        around = [n for n in near.get(z, []) if n in rows]
        rate = sum(rows[n].dosage for n in around) / sum(people[n] for n in around) if around else None
        assert (r.rate, r.neighbor_rate) == (r.dosage / people[z], rate)
        assert r.ratio == (r.rate / rate if rate else None)
