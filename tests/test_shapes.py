"""Shapefile writing and reading: exact round trips, holes, islands, null shapes."""

import pytest
from pyspark.sql import functions as F

from zonal.sources.shapes import group_rings, read_shapefiles, write_shapefiles

SCHEMA = "code string, n bigint, shape array<array<array<struct<lon:double,lat:double>>>>"


def ring(*xy):
    return [{"lon": float(x), "lat": float(y)} for x, y in xy + (xy[0],)]


ROWS = [
    ("a", 1, [[ring((0, 0), (1, 0), (1, 1), (0, 1))]]),
    ("b", None, [[ring((0, 0), (4, 0), (4, 4), (0, 4)), ring((1, 1), (1, 2), (2, 2), (2, 1))],
                 [ring((10, 10), (11, 10), (10.5, 11))]]),
    ("", 3, None),
    ("dé", -5, [[ring((-179.5, -10.25), (-179.0, -10.25), (-179.0, -10.0))]]),
]


def test_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(2)
    written = write_shapefiles(df, str(tmp_path / "shp")).collect()
    assert sum(r.records for r in written) == len(ROWS)
    back = read_shapefiles(spark, str(tmp_path / "shp"), records_per_task=1)
    got = {(r.code, r.n, str(r.shape)) for r in back.collect()}
    exp = {(c or None, n, str(s) if s is None else str(
        spark.createDataFrame([(s,)], "s array<array<array<struct<lon:double,lat:double>>>>").first().s))
        for c, n, s in ROWS}
    assert got == exp
    assert back.rdd.getNumPartitions() == len(ROWS)


def test_holes_join_their_outer_ring():
    outer_cw = [(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)]
    hole_ccw = [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]
    island_cw = [(9, 9), (9, 10), (10, 10), (10, 9), (9, 9)]
    polys = group_rings([outer_cw, island_cw, hole_ccw])
    assert polys == [[outer_cw[::-1], hole_ccw[::-1]], [island_cw[::-1]]]


def test_feeds_adjacency(spark, tmp_path, sf0001):
    from zonal.operators.polygons import adjacency_edges
    zones = spark.read.parquet(f"{sf0001}/zip_zones.parquet")
    write_shapefiles(zones.repartition(3), str(tmp_path / "z")).collect()
    back = read_shapefiles(spark, str(tmp_path / "z"), records_per_task=10)
    a = {tuple(r) for r in adjacency_edges(back, "zcta5ce10", "shape").collect()}
    b = {tuple(r) for r in adjacency_edges(zones, "zcta5ce10", "shape").collect()}
    assert a == b and len(a) > 0
    assert back.filter(F.col("shape").isNull()).count() == 0


def test_a_repeated_write_adds_no_rows(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(2).persist()
    for _ in range(2):
        write_shapefiles(df, str(tmp_path / "shp")).collect()
    assert read_shapefiles(spark, str(tmp_path / "shp")).count() == len(ROWS)


def test_what_the_format_cannot_hold_is_refused(spark, tmp_path):
    df = spark.createDataFrame([("x" * 300, 1, None)], SCHEMA)
    with pytest.raises(Exception, match="300 bytes"):
        write_shapefiles(df, str(tmp_path / "long")).collect()
    with pytest.raises(ValueError, match="column names"):
        write_shapefiles(df.withColumnRenamed("code", "a_long_column_name"), str(tmp_path / "name"))
    with pytest.raises(ValueError, match="shared mount"):
        write_shapefiles(df, "hdfs://namenode:8020/zones")
