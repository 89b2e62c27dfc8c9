"""Streaming jobs: shipment file ingest, running case totals, call deduplication,
nearest emergency department per call, and hourly call counts per ZIP.

Each job is a function of the source folder (and the file name pattern of the table
inside it) and a target folder holding the outputs and the checkpoints.  Calling a
job again on the same target resumes from its checkpoint and processes only files
that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonal.plans.epidemic import checked_reports
from zonal.plans.facilities import nearest_er_for_calls
from zonal.plans.shipments import SHIPMENT_COLUMNS, SHIPMENT_SPEC
from zonal.sources.delimited import conform_columns, load_warnings
from zonal.streaming.common import file_stream, first_deliveries, read_batches, run_until_caught_up

def _schema(spark: SparkSession, directory: str, file_glob: str):
    return spark.read.option("pathGlobFilter", file_glob).parquet(directory).schema


def ingest_shipments(spark: SparkSession, directory: str, file_glob: str, target: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Type newly arrived shipment files and append them to ``target/table``;
    per-batch warnings go to ``target/warnings``.  Returns the typed table."""
    raw = file_stream(spark, directory, _schema(spark, directory, file_glob), file_glob, max_files_per_trigger)
    rows = raw.select("*", F.col("_metadata.file_path").alias("_row_file"),
                      F.col("_metadata.row_index").alias("_row_index"))

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        conform_columns(df, SHIPMENT_SPEC).select(*SHIPMENT_COLUMNS) \
            .write.mode("overwrite").parquet(f"{target}/table/batch_id={batch_id}")
        load_warnings(df, SHIPMENT_SPEC).write.mode("overwrite").parquet(f"{target}/warnings/batch_id={batch_id}")
        df.unpersist()

    run_until_caught_up(rows.writeStream.foreachBatch(write), f"{target}/_checkpoint")
    typed_schema = conform_columns(spark.createDataFrame([], raw.schema), SHIPMENT_SPEC).select(*SHIPMENT_COLUMNS).schema
    return read_batches(spark, f"{target}/table", typed_schema).drop("batch_id")


def case_daily_totals(spark: SparkSession, directory: str, file_glob: str, target: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New cases and deaths per location and date over all reports so far.

    Of each batch, invalid rows go to ``target/quarantine``, reports not seen before to
    ``target/reports`` and their sums per location and date to ``target/totals``.  The
    totals are the sums over all batches, so a report weeks late still counts."""
    raw = file_stream(spark, directory, _schema(spark, directory, file_glob), file_glob, max_files_per_trigger)

    def write(df: DataFrame, batch_id: int) -> None:
        checked = checked_reports(df)
        checked.filter(F.col("reject_reason").isNotNull()).drop("_date") \
            .write.mode("overwrite").parquet(f"{target}/quarantine/batch_id={batch_id}")
        valid = checked.filter(F.col("reject_reason").isNull()).select(
            "report_id", F.col("_date").alias("date"), "location", "new_cases", "new_deaths", "reported_at")
        new = first_deliveries(valid, batch_id, f"{target}/reports", "report_id", "reported_at")
        new.groupBy("location", "date").agg(F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths")) \
            .write.mode("overwrite").parquet(f"{target}/totals/batch_id={batch_id}")

    run_until_caught_up(raw.writeStream.foreachBatch(write), f"{target}/_checkpoint")
    schema = StructType.fromDDL("location string, date date, cases bigint, deaths bigint")
    return read_batches(spark, f"{target}/totals", schema).groupBy("location", "date").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))


def _each_call_once(spark: SparkSession, directory: str, file_glob: str, target: str,
                    max_files_per_trigger: int | None, use=None) -> StructType:
    """Store every call once in ``target/calls``; ``use`` gets each batch's new calls and id."""
    schema = _schema(spark, directory, file_glob)
    raw = file_stream(spark, directory, schema, file_glob, max_files_per_trigger)

    def write(df: DataFrame, batch_id: int) -> None:
        new = first_deliveries(df, batch_id, f"{target}/calls", "call_id", "logged_at")
        if use:
            use(new, batch_id)

    run_until_caught_up(raw.writeStream.foreachBatch(write), f"{target}/_checkpoint")
    return schema


def dedup_calls(spark: SparkSession, directory: str, file_glob: str, target: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Each call passed through once into ``target/calls``, across restarts."""
    schema = _each_call_once(spark, directory, file_glob, target, max_files_per_trigger)
    return read_batches(spark, f"{target}/calls", schema).select(*schema.names)


def nearest_er_stream(spark: SparkSession, directory: str, file_glob: str, sites: DataFrame, target: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Assign each arriving call its nearest ER facility within 100 miles.  Each
    micro-batch of new calls is joined to the static facility table with the grid
    radius join."""
    fixed = sites.select("facility_id", "lon", "lat")

    def assign(calls: DataFrame, batch_id: int) -> None:
        nearest_er_for_calls(calls, fixed).write.mode("overwrite").parquet(f"{target}/assigned/batch_id={batch_id}")

    _each_call_once(spark, directory, file_glob, target, max_files_per_trigger, assign)
    schema = StructType.fromDDL("call_id bigint, facility_id string, distance_miles double")
    return read_batches(spark, f"{target}/assigned", schema).drop("batch_id")


def hourly_calls_per_zip(spark: SparkSession, directory: str, file_glob: str, target: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct calls per ZIP text and hour of receipt, late calls included: the sums of what
    each batch adds."""
    def count(calls: DataFrame, batch_id: int) -> None:
        calls.filter(F.col("zip") != "").groupBy("zip", F.date_trunc("hour", "received_at").alias("window_start")) \
            .agg(F.count(F.lit(1)).alias("calls")).write.mode("overwrite").parquet(f"{target}/counts/batch_id={batch_id}")

    _each_call_once(spark, directory, file_glob, target, max_files_per_trigger, count)
    schema = StructType.fromDDL("zip string, window_start timestamp, calls bigint")
    return read_batches(spark, f"{target}/counts", schema).groupBy("zip", "window_start").agg(F.sum("calls").alias("calls"))
