"""Distance joins and touching polygons: fixed cases and brute-force comparisons."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from zonal.functions.columns import EARTH_RADIUS_MILES
from zonal.operators.polygons import _segment_cells, adjacency_edges, grid_cells, touching_pairs
from zonal.operators.proximity import nearest_per_probe, nearest_in_rounds, within_radius

SHAPE = "key string, shape array<array<array<struct<lon:double,lat:double>>>>"


def hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_MILES * math.asin(math.sqrt(min(1.0, a)))


def pts(spark, rows, names):
    return spark.createDataFrame(rows, names)


def test_nearest_probe_and_radius(spark):
    probe = pts(spark, [(1, -72.993983, 40.824369)], "pid int, plon double, plat double")
    sites = pts(spark, [("north", -72.993983, 40.924369), ("east", -72.893983, 40.824369)],
                "site string, lon double, lat double")
    pairs = within_radius(probe, sites, 100.0)
    best = nearest_per_probe(pairs, ["pid"], "site").first()
    assert best.site == "east" and round(best.distance_miles, 2) == 5.23
    d = {r.site: round(r.distance_miles, 2) for r in pairs.collect()}
    assert d == {"east": 5.23, "north": 6.91}
    assert within_radius(probe, sites, 5.0).count() == 0


def test_radius_crosses_antimeridian(spark):
    probe = pts(spark, [(1, 179.95, 0.0)], "pid int, plon double, plat double")
    sites = pts(spark, [("w", -179.95, 0.0)], "site string, lon double, lat double")
    r = within_radius(probe, sites, 100.0).collect()
    assert len(r) == 1 and round(r[0].distance_miles, 2) == 6.91


def test_radius_join_equals_brute_force(spark):
    rnd = random.Random(7)
    probes = [(i, rnd.uniform(-180, 180), rnd.uniform(-89.9, 89.9)) for i in range(60)]
    probes += [(100, 179.99, 10.0), (101, 0.0, 89.95), (102, -179.99, -89.95), (103, None, 1.0)]
    sites = [(f"s{j}", rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for j in range(400)]
    sites += [("w", -179.9, 10.0), ("pole", 120.0, 89.9), ("spole", 10.0, -89.99)]
    for radius in (150.0, 900.0):
        got = {(r.pid, r.site) for r in within_radius(
            pts(spark, probes, "pid int, plon double, plat double"),
            pts(spark, sites, "site string, lon double, lat double"), radius).collect()}
        exp = {(p, s) for p, px, py in probes if px is not None for s, sx, sy in sites if hav(px, py, sx, sy) < radius}
        assert got == exp


def test_nearest_without_limit(spark):
    probes = pts(spark, [("a", 0.0, 0.0), ("b", 100.0, 45.0), ("c", None, 3.0)], "zip string, plon double, plat double")
    sites = pts(spark, [("f1", 1.0, 1.0), ("f2", -120.0, -40.0)], "facility_id string, lon double, lat double")
    got = {r.zip: r.facility_id for r in nearest_in_rounds(probes, sites, ["zip"], "facility_id").collect()}
    exp = {}
    for z, x, y in [("a", 0.0, 0.0), ("b", 100.0, 45.0)]:
        exp[z] = min(("f1", 1.0, 1.0), ("f2", -120.0, -40.0), key=lambda s: hav(x, y, s[1], s[2]))[0]
    assert got == exp


def square(x0, y0, x1, y1):
    return [ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))]


def ring(*xy):
    return [{"lon": float(x), "lat": float(y)} for x, y in xy + (xy[0],)]


CASES = [
    ("A", [square(0, 0, 1, 1)]),
    ("B", [square(1, 0, 2, 1)]),                         # shares an edge with A
    ("C", [square(1, 1, 2, 2)]),                         # shares a corner with A, an edge with B
    ("D", [[ring((0, 1), (1, 1.0), (0.5, 3), (0, 3))]]),  # on A's top edge; corner of B and C
    ("E", [[ring((3, 0), (4, 0), (3, 1))]]),
    ("F", [[ring((4, 1), (3.6, 1), (4, 0.6))]]),         # boxes overlap E's, shapes apart
    ("G", [square(10, 0, 12, 2)]),
    ("H", [square(11, 1, 13, 3)]),                       # overlaps G
    ("I", [square(20, 0, 21, 1), square(30, 0, 31, 1)]),
    ("J", [square(31, 0, 32, 1)]),                       # touches I's second part
    ("K", [square(40, 0, 43, 3) + [ring((41, 1), (41, 2), (42, 2), (42, 1))]]),
    ("L", [square(41, 1, 42, 2)]),                       # fills K's hole exactly
    ("M", [[ring((50, 0), (52, 0), (52, 1), (50, 1))]]),
    ("N", [[ring((51, 1), (51.5, 2), (50.5, 2))]]),      # vertex on M's edge (T-junction)
    ("O", [square(60, 0, 61, 1)]),
    ("P", [square(60, 0, 61, 1)]),                       # identical to O
    ("Q", [square(70, 0, 73, 3)]),
    ("R", [square(70, 1, 71, 2)]),                       # inside Q, sharing part of its west edge
    ("S", [square(80, 0, 84, 4)]),
    ("T", [[ring((80, 2), (82, 1), (83, 2), (82, 3))]]),  # inside S, meeting its edge at one point
    ("U", [[ring((90, 0), (96, 0), (96, 6), (90, 6)), ring((92, 2), (92, 4), (94, 4), (94, 2))]]),
    ("V", [[ring((92, 3), (93, 2.5), (93.5, 3), (93, 3.5))]]),  # in U's hole, meeting its rim at one point
]


def test_touching_cases(spark):
    z = spark.createDataFrame(CASES, SHAPE)
    got = {tuple(r) for r in touching_pairs(z, "key", "shape").collect()}
    assert got == {("A", "B"), ("A", "C"), ("B", "C"), ("A", "D"), ("B", "D"), ("C", "D"), ("I", "J"), ("K", "L"),
                   ("M", "N"), ("U", "V")}
    e = adjacency_edges(z, "key", "shape")
    assert e.filter(F.col("src") == F.col("dst")).count() == 0
    fwd = {tuple(r) for r in e.collect()}
    assert fwd == {(b, a) for a, b in fwd}


def test_touching_does_not_depend_on_cell_size(spark):
    z = spark.createDataFrame(CASES, SHAPE)
    base = {tuple(r) for r in touching_pairs(z, "key", "shape").collect()}
    for cell in (0.3, 1.0, 7.0, 100.0):
        assert {tuple(r) for r in touching_pairs(z, "key", "shape", cell=cell).collect()} == base


def test_overlap_through_corners_is_found_from_any_first_vertex(spark):
    """The kite crosses the square's east edge only at its own corners."""
    kite = [(104, 1), (106, 2), (104, 3), (103, 2)]
    turned = [(f"K{i}", [[ring(*(kite[i:] + kite[:i]))]]) for i in range(4)]
    for t in turned:
        z = spark.createDataFrame([("A", [square(100, 0, 104, 4)]), t], SHAPE)
        assert touching_pairs(z, "key", "shape").count() == 0
    z = spark.createDataFrame([("A", [[ring((104, 4), (100, 4), (100, 0), (104, 0))]]), turned[0]], SHAPE)
    assert touching_pairs(z, "key", "shape").count() == 0


def test_long_borders_take_cells_along_their_length(spark):
    s = spark.createDataFrame([(0.0003, 0.0007, 1.0, 1.0)], "x1 double, y1 double, x2 double, y2 double")
    cells = _segment_cells(s, 0.002, 1e-9)
    assert 500 <= cells.select("cx", "cy").distinct().count() and cells.count() <= 4 * 501


def test_nearest_stays_within_its_limit(spark):
    probes = pts(spark, [("a", 0.0, 0.0), ("b", 3.0, 0.0)], "zip string, plon double, plat double")
    sites = pts(spark, [("f1", 1.0, 0.0), ("f2", 1.2, 0.0)], "facility_id string, lon double, lat double")
    got = nearest_in_rounds(probes, sites, ["zip"], "facility_id", limit_miles=100.0).collect()
    assert [(r.zip, r.facility_id) for r in got] == [("a", "f1")]


def brute_adjacency(path):
    """Vertex-on-boundary test over all pairs with overlapping boxes."""
    t = pq.read_table(path, columns=["zcta5ce10", "shape"]).to_pylist()
    segs = {}
    for r in t:
        segs[r["zcta5ce10"]] = np.array([(a["lon"], a["lat"], b["lon"], b["lat"]) for p in r["shape"]
                                         for ring_ in p for a, b in zip(ring_, ring_[1:])])

    def on(px, py, s, eps=1e-9):
        ax, ay, bx, by = s.T
        dx, dy = bx - ax, by - ay
        l2 = dx * dx + dy * dy
        t_ = np.clip(np.where(l2 > 0, ((px - ax) * dx + (py - ay) * dy) / np.where(l2 > 0, l2, 1), 0), 0, 1)
        return bool(np.any((ax + t_ * dx - px) ** 2 + (ay + t_ * dy - py) ** 2 <= eps * eps))
    keys = sorted(segs)
    box = {k: (segs[k][:, [0, 2]].min(), segs[k][:, [0, 2]].max(), segs[k][:, [1, 3]].min(), segs[k][:, [1, 3]].max())
           for k in keys}
    out = set()
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            A, B = box[a], box[b]
            if A[1] < B[0] - 1e-9 or B[1] < A[0] - 1e-9 or A[3] < B[2] - 1e-9 or B[3] < A[2] - 1e-9:
                continue
            if any(on(x, y, segs[b]) for x, y in segs[a][:, :2]) or any(on(x, y, segs[a]) for x, y in segs[b][:, :2]):
                out |= {(a, b), (b, a)}
    return out


def test_zone_adjacency_matches_brute_force(spark, sf001):
    path = f"{sf001}/zip_zones.parquet"
    got = {tuple(r) for r in adjacency_edges(spark.read.parquet(path), "zcta5ce10", "shape").collect()}
    assert got == brute_adjacency(path)


def test_zone_adjacency_odd_rows(spark, odd):
    path = f"{odd}/zip_zones.parquet"
    got = {tuple(r) for r in adjacency_edges(spark.read.parquet(path), "zcta5ce10", "shape").collect()}
    assert got == brute_adjacency(path)


def test_grid_cells_closed_bounds(spark):
    z = spark.createDataFrame([("A", [square(0.85, 0.0, 1.7, 0.5)])], SHAPE)
    got = sorted((r.cell_x, r.cell_y) for r in grid_cells(z, "key", "shape", 0.85).collect())
    assert got == [(1, 0), (2, 0)]


def test_spatial_plans_use_equi_joins(spark, sf001):
    from zonal.plans import facilities, zones
    for df in (zones.zip_adjacency_edges(spark, sf001), facilities.nearest_er_per_call(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_er_distance_per_zone_matches_brute_force(spark, sf001):
    from zonal.plans import facilities, zones
    sites = [(r.facility_id, r.lon, r.lat) for r in facilities.er_facilities(spark, sf001).collect()]
    z = spark.read.parquet(f"{sf001}/zip_zones.parquet").collect()
    exp = {}
    for r in z:
        x, y = float(r.intptlon10), float(r.intptlat10)
        best = min(sites, key=lambda s: (hav(x, y, s[1], s[2]), s[0]))
        exp[r.zcta5ce10] = (best[0], round(hav(x, y, best[1], best[2]), 6))
    got = {r.zip: (r.facility_id, round(r.distance_miles, 6)) for r in zones.er_distance_per_zone(spark, sf001).collect()}
    assert got == exp


def test_uncovered_row_of_four(spark, tables):
    """Areas A-B-C-D in a row, a facility in each, the emergency service only in A:
    B is covered by touching A, C and D are not."""
    import datetime as dt
    from zonal.plans import zones
    codes = ["10001", "10002", "10003", "10004"]
    zone_rows = [(c, c, "B5", "G6350", "S", 1, 0, "+0.5", f"+{i}.5", [square(i, 0, i + 1, 1)])
                 for i, c in enumerate(codes)]
    fac_schema = ("facility_id string, facility_name string, description string, address1 string, "
                  "address2 string, city string, state string, zip_code string, county_code string, "
                  "county string, latitude double, longitude double, extracted_at timestamp")
    t = dt.datetime(2020, 1, 1)
    fac_rows = [(str(i), f"F{i}", "Hospital", "a", None, "c", "NY", c, "1", "X", 0.5, i + 0.5, t)
                for i, c in enumerate(codes)]
    base = tables(
        zip_zones=(zone_rows, "zcta5ce10 string, geoid10 string, classfp10 string, mtfcc10 string, "
                              "funcstat10 string, aland10 bigint, awater10 bigint, intptlat10 string, "
                              "intptlon10 string, shape array<array<array<struct<lon:double,lat:double>>>>"),
        facilities=(fac_rows, fac_schema),
        certifications=([("0", "F0", "Hospital", "Inpatient Services", "Emergency Department", None, "X"),
                         ("1", "F1", "Hospital", "Beds", "Medical", 10, "X")],
                        "facility_id string, facility_name string, description string, attribute_type string, "
                        "attribute_value string, measure_value bigint, county string"),
    )
    assert sorted(r.zip for r in zones.uncovered_facility_zips(spark, base).collect()) == ["10003", "10004"]
    hops = {r.zip: r.hops for r in zones.er_hops_per_zip(spark, base).collect()}
    assert hops == {"10001": 0, "10002": 1, "10003": 2, "10004": 3}
