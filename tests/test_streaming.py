"""Streaming jobs: results equal the batch jobs, also across a stop and restart."""

import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from zonal.plans import epidemic, facilities, shipments
from zonal.streaming import jobs


def split_table(src, folder, name, order, parts):
    """Write a table as ``parts`` files in ``order``, the way files would arrive."""
    t = pq.read_table(src).sort_by(order)
    os.makedirs(folder, exist_ok=True)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"{name}-{i:03d}.parquet")
        paths.append((p, t.slice(i * step, step)))
    return paths


def arrive(files):
    for p, chunk in files:
        pq.write_table(chunk, p)
        time.sleep(0.01)


def test_call_dedup_survives_restart(spark, sf001, tmp_path):
    files = split_table(f"{sf001}/incident_calls.parquet", str(tmp_path / "in"), "calls", "logged_at", 4)
    arrive(files[:2])
    target = str(tmp_path / "out")
    first = jobs.dedup_calls(spark, str(tmp_path / "in"), "calls-*.parquet", target, max_files_per_trigger=1)
    n_first = first.count()
    arrive(files[2:])
    out = jobs.dedup_calls(spark, str(tmp_path / "in"), "calls-*.parquet", target, max_files_per_trigger=1)
    rows = out.collect()
    assert len(rows) > n_first
    assert len(rows) == len({r.call_id for r in rows})
    assert set(map(tuple, rows)) == set(map(tuple, facilities.distinct_calls(spark, sf001).collect()))


def test_case_totals_survive_restart(spark, sf001, tmp_path):
    files = split_table(f"{sf001}/case_reports.parquet", str(tmp_path / "in"), "reports", "reported_at", 3)
    target = str(tmp_path / "out")
    arrive(files[:1])
    jobs.case_daily_totals(spark, str(tmp_path / "in"), "reports-*.parquet", target, max_files_per_trigger=1)
    arrive(files[1:])
    got = jobs.case_daily_totals(spark, str(tmp_path / "in"), "reports-*.parquet", target, max_files_per_trigger=1)
    r = epidemic.load_reports(spark, sf001)
    exp = r.groupBy("location", "date").agg(F.sum("new_cases").alias("c"), F.sum("new_deaths").alias("d"))
    assert set(map(tuple, got.collect())) == set(map(tuple, exp.collect()))
    raw = spark.read.parquet(f"{sf001}/case_reports.parquet")
    rejected = epidemic.checked_reports(raw).filter(F.col("reject_reason").isNotNull()).count()
    assert spark.read.parquet(f"{target}/quarantine").count() == rejected


def test_hourly_calls_and_nearest_er(spark, sf001, tmp_path):
    files = split_table(f"{sf001}/incident_calls.parquet", str(tmp_path / "in"), "calls", "logged_at", 3)
    arrive(files)
    got = jobs.hourly_calls_per_zip(spark, str(tmp_path / "in"), "calls-*.parquet", str(tmp_path / "h"),
                                    max_files_per_trigger=1)
    calls = facilities.distinct_calls(spark, sf001).filter(F.col("zip") != "")
    exp = calls.groupBy("zip", F.date_trunc("hour", "received_at").alias("w")).agg(F.count(F.lit(1)))
    assert set(map(tuple, got.collect())) == set(map(tuple, exp.collect()))
    near = jobs.nearest_er_stream(spark, str(tmp_path / "in"), "calls-*.parquet",
                                  facilities.er_facilities(spark, sf001), str(tmp_path / "n"), max_files_per_trigger=1)
    assert set(map(tuple, near.collect())) == set(map(tuple, facilities.nearest_er_per_call(spark, sf001).collect()))


def test_shipment_ingest_equals_bulk_load(spark, sf0001, tmp_path):
    files = split_table(f"{sf0001}/shipments.parquet", str(tmp_path / "in"), "ship", "transaction_id", 3)
    target = str(tmp_path / "out")
    arrive(files[:2])
    jobs.ingest_shipments(spark, str(tmp_path / "in"), "ship-*.parquet", target, max_files_per_trigger=1)
    arrive(files[2:])
    got = jobs.ingest_shipments(spark, str(tmp_path / "in"), "ship-*.parquet", target, max_files_per_trigger=1)
    exp = shipments.load_shipments(spark, sf0001)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, exp.collect()), key=repr)
    assert spark.read.parquet(f"{target}/warnings").count() > 0


def test_hourly_calls_survive_restart(spark, sf001, tmp_path):
    files = split_table(f"{sf001}/incident_calls.parquet", str(tmp_path / "in"), "calls", "logged_at", 4)
    target = str(tmp_path / "h")
    arrive(files[:2])
    jobs.hourly_calls_per_zip(spark, str(tmp_path / "in"), "calls-*.parquet", target, max_files_per_trigger=1)
    arrive(files[2:])
    got = jobs.hourly_calls_per_zip(spark, str(tmp_path / "in"), "calls-*.parquet", target, max_files_per_trigger=1)
    calls = facilities.distinct_calls(spark, sf001).filter(F.col("zip") != "")
    exp = calls.groupBy("zip", F.date_trunc("hour", "received_at").alias("w")).agg(F.count(F.lit(1)))
    assert set(map(tuple, got.collect())) == set(map(tuple, exp.collect()))


def test_files_in_any_order_give_every_call_once(spark, sf001, tmp_path):
    files = split_table(f"{sf001}/incident_calls.parquet", str(tmp_path / "in"), "calls", "logged_at", 3)
    target = str(tmp_path / "out")
    for k in (2, 0, 1):  # the newest file comes first
        arrive([files[k]])
        out = jobs.dedup_calls(spark, str(tmp_path / "in"), "calls-*.parquet", target)
    assert set(map(tuple, out.collect())) == set(map(tuple, facilities.distinct_calls(spark, sf001).collect()))
    assert out.count() == facilities.distinct_calls(spark, sf001).count()


def test_streams_read_tables_of_many_files_and_resume(spark, sf0001, tmp_path):
    from zonal.plans import streams
    files = split_table(f"{sf0001}/incident_calls.parquet", str(tmp_path / "incident_calls.parquet"), "part", "logged_at", 3)
    arrive(files[:2])
    first = streams.call_stream_dedup(spark, str(tmp_path)).count()
    arrive(files[2:])
    rows = streams.call_stream_dedup(spark, str(tmp_path)).collect()
    assert len(rows) > first and set(map(tuple, rows)) == set(map(tuple, facilities.distinct_calls(spark, sf0001).collect()))


def test_a_batch_opens_only_its_own_days(spark, tmp_path):
    from zonal.streaming.common import first_deliveries, read_batches, stored_on
    store = str(tmp_path / "store")

    def batch(first, last):
        return spark.range(first, last).withColumn("at", F.timestamp_seconds(F.col("id") * 86400))

    assert first_deliveries(batch(0, 20), 0, store, "id", "at").count() == 20
    assert [r.id for r in first_deliveries(batch(18, 22), 1, store, "id", "at").orderBy("id").collect()] == [20, 21]
    stored = read_batches(spark, store, batch(0, 1).withColumn("arrival_day", F.to_date("at")).schema)
    found = stored_on(stored, batch(18, 22), "at").select("id")
    assert sorted(r.id for r in found.collect()) == [18, 19, 20, 21]
    assert "PartitionFilters: [arrival_day" in found._jdf.queryExecution().executedPlan().toString()
    assert stored_on(stored, batch(0, 0), "at").isEmpty()
