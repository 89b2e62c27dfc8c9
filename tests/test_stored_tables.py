"""Jobs that keep tables: what they store beside their result, and how runs build on each other."""

from datetime import datetime

from zonal.plans import facilities, population, regions
from zonal.sources.sinks import latest_result

SCHEMA = ("facility_id string, facility_name string, description string, address1 string, address2 string, city string, "
          "state string, zip_code string, county_code string, county string, latitude double, longitude double, "
          "extracted_at timestamp")


def row(key, name, day):
    return (key, name, *[None] * 10, datetime(2020, 1, day))


def test_extracts_are_merged_into_the_stored_tables(spark, tmp_path):
    base, path = str(tmp_path), str(tmp_path / "facilities.parquet")

    def deliver(*rows):
        spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(path)
        current = {r.facility_id: r.facility_name for r in facilities.facilities_current(spark, base).collect()}
        history = {(r.facility_id, r.valid_from.day): r.valid_to and r.valid_to.day
                   for r in facilities.facilities_history(spark, base).collect()}
        return current, history

    first = [row("a", "old", 1), row("a", "old", 1), row("b", "only", 1), row("Facility ID", "Facility Name", 1)]
    assert deliver(*first) == ({"a": "old", "b": "only"}, {("a", 1): None, ("b", 1): None})
    audit = spark.read.parquet(latest_result(spark, "facilities_current", base) + "/audit").first()
    assert (audit.rows_read, audit.rows_skipped, audit.rows_deleted) == (4, 1, 1)
    merged = ({"a": "new", "b": "only"}, {("a", 1): 3, ("a", 3): None, ("b", 1): None})
    assert deliver(row("a", "new", 3)) == merged
    assert deliver(*first) == merged  # known extracts change nothing


def test_merge_jobs_store_their_tables(spark, sf0001):
    pairs = regions.absorb_small_neighbors(spark, sf0001).count()
    stored = latest_result(spark, "absorb_small_neighbors", sf0001)
    assert pairs and spark.read.parquet(f"{stored}/neighbors").count() == spark.read.parquet(f"{stored}/populations").count()
    regions.merge_regions(spark, sf0001)
    assert spark.read.parquet(latest_result(spark, "merge_regions", sf0001) + "/run").first().rounds >= 1


def test_orphans_are_counted(spark, odd):
    orphans = facilities.certifications_orphans(spark, odd).collect()
    report = spark.read.parquet(latest_result(spark, "certifications_orphans", odd) + "/report").first()
    assert tuple(report) == (len(orphans), len({r.facility_id for r in orphans} - {None}))


def test_the_catalog_knows_the_population_table(spark, sf0001):
    for _ in range(2):
        rows = population.zip_population_profile(spark, sf0001).first().rows
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {population.catalog_name(sf0001)}").collect()}
    assert f"{rows} rows" in info["Statistics"]
    assert spark.table(population.catalog_name(sf0001)).count() == rows
