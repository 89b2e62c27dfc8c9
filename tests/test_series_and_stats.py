"""Moving averages, ranking and statistics on small built inputs."""

import math

from pyspark.sql import functions as F

from zonal.operators.keys import asc_key, desc_key, one_row_per_key
from zonal.operators.stats import moments, population_stddev, profile_table
from zonal.operators.timeseries import centred_mean
from zonal.plans import shipments
from test_loading import RAW42, shipment_row


def test_monthly_smoothing_skips_missing_months(spark):
    raw = spark.createDataFrame([
        shipment_row(transaction_date="01152010", dosage_unit="10"),
        shipment_row(transaction_date="02152010", dosage_unit="21"),
        shipment_row(transaction_date="04152010", dosage_unit="40"),
    ], RAW42)
    g = shipments._monthly(shipments.typed_shipments(raw), [])
    assert [(r.time, r.dosage, r.smooth) for r in g.orderBy("time").collect()] == \
        [("201001", 10, 15), ("201002", 21, 23), ("201004", 40, 30)]


def test_undated_group_is_last(spark):
    raw = spark.createDataFrame([
        shipment_row(transaction_date="01152010", dosage_unit="10"),
        shipment_row(transaction_date="bad", dosage_unit="30"),
    ], RAW42)
    g = shipments._monthly(shipments.typed_shipments(raw), []).collect()
    assert {(r.time, r.dosage, r.smooth) for r in g} == {("201001", 10, 20), (None, 30, 20)}


def test_centred_mean_double(spark):
    df = spark.createDataFrame([(1, 1), (2, None), (3, 5)], "t int, v bigint")
    out = centred_mean(df, F.col("t").asc(), "v").orderBy("t").collect()
    assert [r.smooth for r in out] == [1.0, 3.0, 5.0]


def test_per_capita_ranking(spark, tables):
    raw = [shipment_row(buyer_zip="10001", mme="90"), shipment_row(buyer_zip="10002", mme="90"),
           shipment_row(buyer_zip="10003", mme="70"), shipment_row(buyer_zip="10004", mme="70"),
           shipment_row(buyer_zip="1000x", mme="70"), shipment_row(buyer_zip="10005", mme="100")]
    base = tables(
        shipments=(raw, RAW42),
        zip_population=([(10001, 1, 1, 10), (10002, 1, 2, 10), (10003, 1, 3, 10), (10004, 1, 4, 0),
                         (10005, 1, 5, 10), (10005, 2, 6, 5)], "zip int, county int, geoid bigint, zpop bigint"),
    )
    ranked = {r.zip: (r.normalized, r.mme_sum, r.rank) for r in shipments.zip_mme_per_capita_ranked(spark, base).collect()}
    assert ranked == {10005: (10, 100, 1), 10001: (9, 90, 2), 10002: (9, 90, 2), 10003: (7, 70, 4)}
    top = [r.zip for r in shipments.top_zip_mme_per_capita(spark, base, k=3).collect()]
    assert top == [10005, 10001, 10002]


def test_population_stddev(spark):
    df = spark.createDataFrame([(float(x),) if x is not None else (None,) for x in
                                [2, 4, 4, 4, 5, 5, 7, 9, None]], "salary double")
    assert math.isclose(population_stddev(df, "salary").first().std, 2.0, rel_tol=1e-12)
    assert population_stddev(df.limit(1), "salary").first().std == 0.0
    assert population_stddev(df.filter("false"), "salary").first().std is None


def test_stddev_is_accurate_with_huge_values(spark):
    vals = [50000.0 + i for i in range(1000)] + [1e9, 1e9 + 1, 1e9 + 2]
    df = spark.createDataFrame([(v,) for v in vals], "salary double").repartition(7)
    mean = sum(vals) / len(vals)
    exact = math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals))
    got = population_stddev(df, "salary").first().std
    assert abs(got - exact) / exact < 1e-9
    m = moments(df, "salary").first()
    assert m.n == len(vals) and abs(m.var_pop - exact ** 2) / exact ** 2 < 1e-9


def test_one_row_per_key_orders(spark):
    df = spark.createDataFrame([(1, 5, None), (1, 3, 7), (1, 3, 8), (2, None, 1), (2, None, 0)],
                               "zip int, county int, zpop bigint")
    got = {tuple(r) for r in one_row_per_key(df, ["zip"], [desc_key("zpop"), asc_key("county")]).collect()}
    assert got == {(1, 3, 8), (2, None, 1)}


def test_profile(spark):
    df = spark.createDataFrame([(1, None), (1, 20), (3, 20)], "a int, b bigint")
    got = {r.column_name: tuple(r)[1:] for r in profile_table(df).collect()}
    assert got == {"a": (3, 0, 2, "1", "3"), "b": (3, 1, 1, "20", "20")}
    df = spark.createDataFrame([(1.5, "x", 100.0), (-2e-7, "y", 1e9)], "a double, b string, c double").withColumn("d", F.col("a").cast("decimal(9,2)"))
    got = {r.column_name: (r.min_value, r.max_value) for r in profile_table(df).collect()}
    assert got == {"a": ("-0.0000002", "1.5"), "b": ("x", "y"), "c": ("100", "1000000000"), "d": ("0", "1.5")}


def test_recorded_statistics(spark, sf0001, tmp_path):
    from zonal.plans.population import record_statistics, zip_population_profile
    from zonal.sources.tables import read_table
    stats = {r.column_name: r for r in record_statistics(
        spark, read_table(spark, sf0001, "zip_population"), str(tmp_path / "zp"), "zip_population_stats").collect()}
    prof = {r.column_name: r for r in zip_population_profile(spark, sf0001).collect()}
    for c in ("zip", "county", "geoid", "zpop"):
        assert stats[c].min_value == prof[c].min_value and stats[c].max_value == prof[c].max_value
        assert int(stats[c].nulls) == prof[c].nulls
    info = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED zip_population_stats").collect()}
    assert f"{prof['zip'].rows} rows" in info["Statistics"]
