"""The streaming jobs run over the input tables, each table read as a stream of
arriving files from its folder; results are read back from the job's target.  A second run goes on where the
first one stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonal.plans.facilities import er_facilities
from zonal.session import job_dir
from zonal.sources.tables import table_path
from zonal.streaming import jobs


FILES = "*.parquet"


def _files(base_dir: str, name: str) -> str:
    """A pattern for the table's folder of files, or for its only file."""
    return table_path(base_dir, name)[:-1] + "[t]"


def shipments_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    out = jobs.ingest_shipments(spark, _files(base_dir, "shipments"), FILES, job_dir(spark, "shipments-stream", base_dir))
    return out.select("buyer_dea_no", "buyer_zip", "transaction_date", "drug_name", "dosage_unit", "mme")


def case_stream_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.case_daily_totals(spark, _files(base_dir, "case_reports"), FILES, job_dir(spark, "case-stream", base_dir))


def call_stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.dedup_calls(spark, _files(base_dir, "incident_calls"), FILES, job_dir(spark, "call-dedup", base_dir))


def call_stream_nearest_er(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.nearest_er_stream(spark, _files(base_dir, "incident_calls"), FILES, er_facilities(spark, base_dir),
                                  job_dir(spark, "call-nearest", base_dir))


def calls_per_zip_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.hourly_calls_per_zip(spark, _files(base_dir, "incident_calls"), FILES, job_dir(spark, "call-hourly", base_dir))
