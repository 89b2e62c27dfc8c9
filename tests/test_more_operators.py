"""Generic operators: monthly smoothing, k nearest with units, NOT IN, fan-out ranking."""

import datetime as dt

from zonal.operators.joins import not_in
from zonal.operators.proximity import nearest_sites
from zonal.operators.timeseries import monthly_smoothed
from zonal.plans import shipments
from test_loading import RAW42, shipment_row


def test_monthly_smoothed_by_group(spark):
    df = spark.createDataFrame([("a", dt.date(2020, 1, 5), 10), ("a", dt.date(2020, 2, 5), 21),
                                ("a", dt.date(2020, 4, 5), 40), ("b", dt.date(2020, 1, 1), 7),
                                ("b", None, 9)], "k string, d date, v bigint")
    got = {(r.k, r.time): (r.total, r.smooth) for r in monthly_smoothed(df, "d", "v", ["k"]).collect()}
    assert got == {("a", "202001"): (10, 15), ("a", "202002"): (21, 23), ("a", "202004"): (40, 30),
                   ("b", "202001"): (7, 8), ("b", None): (9, 8)}


def test_nearest_k_and_units(spark):
    probe = spark.createDataFrame([(1, -72.993983, 40.824369)], "pid int, plon double, plat double")
    sites = spark.createDataFrame([("north", -72.993983, 40.924369), ("east", -72.893983, 40.824369),
                                   ("far", -70.0, 40.8)], "site string, lon double, lat double")
    two = nearest_sites(probe, sites, ["pid"], "site", 100.0, "mile", k=2).orderBy("rank").collect()
    assert [(r.site, r.rank, round(r.distance, 2)) for r in two] == [("east", 1, 5.23), ("north", 2, 6.91)]
    km = nearest_sites(probe, sites, ["pid"], "site", 10.0, "km", k=1).collect()
    assert [r.site for r in km] == ["east"]
    assert abs(km[0].distance - two[0].distance * 1.609344) < 1e-9
    assert nearest_sites(probe, sites, ["pid"], "site", 5000.0, "metre").count() == 0


def test_not_in_null_rule(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("b",)], "k string")
    assert [r.k for r in not_in(left, right, "k").collect()] == ["a"]
    with_null = spark.createDataFrame([("b",), (None,)], "k string")
    assert not_in(left, with_null, "k").count() == 0


def test_fanout_ranking(spark, tables):
    base = tables(
        shipments=([shipment_row(buyer_zip="10001", mme="100")], RAW42),
        zip_population=([(10001, 1, 1, 10), (10001, 2, 2, 10)], "zip int, county int, geoid bigint, zpop bigint"),
    )
    one = [tuple(r) for r in shipments.zip_mme_per_capita(spark, base).collect()]
    assert one == [(10001, 10, 100)]
    fan = [tuple(r) for r in shipments.zip_mme_per_capita(spark, base, duplicates="fanout").collect()]
    assert fan == [(10001, 20, 200), (10001, 20, 200)]
