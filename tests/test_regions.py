"""Graph iterations and the two ZIP merges, against small sequential models."""

from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from zonal.operators.graph import bfs_hops, connected_components
from zonal.plans import regions, zones


def graph(spark, pops, edges):
    nodes = spark.createDataFrame(list(pops.items()), "zip string, pop bigint")
    e = spark.createDataFrame([(a, b) for a, b in edges] + [(b, a) for a, b in edges], "src string, dst string")
    return nodes, e


def test_bfs_and_components(spark):
    nodes, e = graph(spark, {k: 0 for k in "abcdef"}, [("a", "b"), ("b", "c"), ("c", "d"), ("e", "f")])
    hops = {r.zip: r.hops for r in bfs_hops(nodes, e, nodes.filter("zip = 'a'"), key="zip").collect()}
    assert hops == {"a": 0, "b": 1, "c": 2, "d": 3, "e": None, "f": None}
    comp = {r.zip: r.component for r in connected_components(nodes, e, key="zip").collect()}
    assert comp == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e"}


def test_components_long_path(spark):
    keys = [f"{i:05d}" for i in range(200)]
    order = keys[::2] + keys[1::2][::-1]
    nodes, e = graph(spark, {k: 0 for k in keys}, list(zip(order, order[1:])))
    comp = {r.component for r in connected_components(nodes, e, key="zip").collect()}
    assert comp == {"00000"}


PATH = {"1": 8, "2": 4, "3": 7, "4": 20}
PATH_EDGES = [("1", "2"), ("2", "3"), ("3", "4")]


def test_absorb_path(spark):
    nodes, e = graph(spark, PATH, PATH_EDGES)
    state, pairs = regions.absorb_pairs(nodes, e, 10)
    assert {tuple(r) for r in pairs.collect()} == {("1", "2"), ("3", "2"), ("4", "3")}
    rep = {r.zip: (r.pop, r.neighbors, r.aver) for r in regions.absorb_report(state, pairs, e, 10).collect()}
    assert rep == {"1": (12, "2", 10), "3": (11, "2, 4", 10), "4": (27, "3", 10)}


def test_merge_path_with_island(spark):
    nodes, e = graph(spark, {**PATH, "5": 1}, PATH_EDGES)
    out, rounds = regions.region_table(nodes, e, 10)
    got = {r.zip: (r.region_id, r.region_pop, r.meets_threshold) for r in out.collect()}
    assert got == {"1": ("1", 19, True), "2": ("1", 19, True), "3": ("1", 19, True), "4": ("4", 20, True),
                   "5": ("5", 1, False)}


def sequential_absorb(pops, adj, T):
    small = {z: pops[z] is not None and pops[z] < T for z in pops}
    active = {}
    for z in sorted(pops):
        active[z] = not (small[z] and any(active[n] for n in adj[z] if n < z))
    return {(a, b) for a in pops for b in adj[a] if active[a] and small[b]}


def sequential_merge(pops, adj, T):
    member = {z: z for z in pops}
    while True:
        rp, radj = defaultdict(int), defaultdict(set)
        for z, r in member.items():
            rp[r] += pops[z] or 0
        for z in pops:
            for n in adj[z]:
                if member[z] != member[n]:
                    radj[member[z]].add(member[n])
        point = {r: min(radj[r], key=lambda b: (rp[b], b)) for r in rp if rp[r] <= T and radj[r]}
        if not point:
            return member
        for r in list(point):
            if point.get(point[r]) == r and r < point[r]:
                del point[r]

        def root(r):
            while r in point:
                r = point[r]
            return r
        groups = defaultdict(list)
        for r in rp:
            groups[root(r)].append(r)
        new = {r: min(g) for g in groups.values() for r in g}
        member = {z: new[r] for z, r in member.items()}


def real_graph(spark, base):
    T = regions.threshold_value(spark, base)
    pops = {r.zip: r.pop for r in zones.zone_pop(spark, base).collect()}
    adj = defaultdict(set)
    for r in zones.edges(spark, base).collect():
        adj[r.src].add(r.dst)
    return T, pops, adj


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_absorb_matches_sequential_model(spark, which, request):
    sf001 = request.getfixturevalue(which)
    T, pops, adj = real_graph(spark, sf001)
    got = {tuple(r) for r in regions.absorb_small_neighbors(spark, sf001).collect()}
    assert got == sequential_absorb(pops, adj, T)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_merge_matches_model_and_laws(spark, which, request):
    sf001 = request.getfixturevalue(which)
    T, pops, adj = real_graph(spark, sf001)
    rows = regions.merge_regions(spark, sf001).collect()
    got = {r.zip: r.region_id for r in rows}
    assert got == sequential_merge(pops, adj, T)
    members = defaultdict(set)
    for z, r in got.items():
        members[r].add(z)
    assert sum(r.region_pop for r in {r.region_id: r for r in rows}.values()) == sum(p or 0 for p in pops.values())
    for rid, ms in members.items():
        assert rid == min(ms)
        seen, todo = {rid}, [rid]
        while todo:
            for n in adj[todo.pop()]:
                if n in ms and n not in seen:
                    seen.add(n)
                    todo.append(n)
        assert seen == ms
    summary = {r.region_id: (r.members, r.region_pop) for r in regions.region_summary(spark, sf001).collect()}
    assert {k: v[0] for k, v in summary.items()} == {k: len(v) for k, v in members.items()}


def test_hops_match_model(spark, sf001):
    got = {r.zip: r.hops for r in zones.er_hops_per_zip(spark, sf001).collect()}
    served = {r.code for r in zones.served_codes(spark, sf001).collect()}
    _, pops, adj = real_graph(spark, sf001)
    dist = {z: 0 for z in pops if z in served}
    frontier = list(dist)
    while frontier:
        nxt = []
        for z in frontier:
            for n in adj[z]:
                if n not in dist:
                    dist[n] = dist[z] + 1
                    nxt.append(n)
        frontier = nxt
    assert got == {z: dist.get(z) for z in pops}


def test_uncovered_matches_model(spark, sf001):
    from zonal.functions.columns import zip5
    from zonal.plans.facilities import facilities_current
    served = {r.code for r in zones.served_codes(spark, sf001).collect()}
    _, pops, adj = real_graph(spark, sf001)
    codes = {r.z for r in facilities_current(spark, sf001).select(zip5("zip_code").alias("z")).collect()}
    def covered(z):
        return z in served or any(n in served for n in adj[z])
    got = {r.zip for r in zones.uncovered_facility_zips(spark, sf001).collect()}
    assert got == {z for z in pops if z in codes and not covered(z)}
    got = {r.zip for r in zones.uncovered_zips_in_range(spark, sf001).collect()}
    assert got == {z for z in pops if z.isdigit() and 10000 < int(z) <= 14975 and not covered(z)}


def test_written_merge_tables(spark, sf0001, tmp_path):
    regions.write_absorption(spark, sf0001, str(tmp_path / "a"))
    pops = {r.zip: r.pop for r in spark.read.parquet(str(tmp_path / "a" / "populations")).collect()}
    report = {r.zip: r.pop for r in regions.absorb_small_neighbors_report(spark, sf0001).collect()}
    assert all(pops[z] == p for z, p in report.items())
    lists = {r.zip: r.neighbors for r in spark.read.parquet(str(tmp_path / "a" / "neighbors")).collect()}
    assert lists.keys() == pops.keys()
    assert {z: n for z, n in lists.items() if n} == {r.zip: r.neighbors for r in zones.zip_neighbor_lists(spark, sf0001).collect()}
    rounds = regions.write_regions(spark, sf0001, str(tmp_path / "r"))
    assert spark.read.parquet(str(tmp_path / "r" / "run")).first().rounds == rounds >= 1


def test_uncovered_population_matches_model(spark, sf001):
    served = {r.code for r in zones.served_codes(spark, sf001).collect()}
    _, pops, adj = real_graph(spark, sf001)
    covered = {z for z in pops if z in served or any(n in served for n in adj[z])}
    row = zones.uncovered_population(spark, sf001).first()
    assert row.zones == len(pops) and row.zones_uncovered == len(pops) - len(covered)
    assert row.population == sum(p or 0 for p in pops.values())
    assert row.population_uncovered == sum(pops[z] or 0 for z in pops if z not in covered)
