"""Property tests: the grid radius join equals brute force for any cell size, and
the region merge equals a sequential model on random graphs."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from test_regions import graph, sequential_absorb, sequential_merge
from test_spatial import hav
from zonal.operators.proximity import within_radius
from zonal.plans import regions

coord = st.tuples(st.floats(-180, 180, allow_nan=False), st.floats(-89.5, 89.5, allow_nan=False))


@settings(max_examples=12, deadline=None)
@given(probes=st.lists(coord, min_size=1, max_size=8), sites=st.lists(coord, min_size=1, max_size=30),
       radius=st.sampled_from([50.0, 400.0, 3000.0]), cells=st.sampled_from([None, 0.5, 3.0, 45.0]))
def test_radius_join_any_cell_size(spark, probes, sites, radius, cells):
    p = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(probes)], "pid int, plon double, plat double")
    s = spark.createDataFrame([(j, x, y) for j, (x, y) in enumerate(sites)], "sid int, lon double, lat double")
    got = {(r.pid, r.sid) for r in within_radius(p, s, radius, cell=cells).collect()}
    exp = {(i, j) for i, (px, py) in enumerate(probes) for j, (sx, sy) in enumerate(sites)
           if hav(px, py, sx, sy) < radius}
    # Pairs within 1e-9 miles of the radius may fall either way in floating point.
    edge = {(i, j) for i, (px, py) in enumerate(probes) for j, (sx, sy) in enumerate(sites)
            if abs(hav(px, py, sx, sy) - radius) < 1e-9}
    assert got - edge == exp - edge


@st.composite
def grid_graph(draw):
    w, h = draw(st.integers(2, 5)), draw(st.integers(1, 4))
    keys = [f"{draw(st.integers(0, 99)):02d}{i:03d}" for i in range(w * h)]
    pops = {k: draw(st.one_of(st.none(), st.integers(0, 30))) for k in keys}
    edges = set()
    for i in range(w * h):
        x, y = i % w, i // w
        for dx, dy in ((1, 0), (0, 1), (1, 1)):
            if x + dx < w and y + dy < h and draw(st.booleans()):
                edges.add((keys[i], keys[(y + dy) * w + x + dx]))
    return pops, sorted(edges)


@settings(max_examples=5, deadline=None)
@given(g=grid_graph(), threshold=st.integers(5, 25))
def test_merges_match_models(spark, g, threshold):
    pops, edges = g
    nodes, e = graph(spark, pops, edges)
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    out, _ = regions.region_table(nodes, e, threshold)
    assert {r.zip: r.region_id for r in out.collect()} == sequential_merge(pops, adj, threshold)
    _, pairs = regions.absorb_pairs(nodes, e, threshold)
    assert {tuple(r) for r in pairs.collect()} == sequential_absorb(pops, adj, threshold)
