"""Writing results out: delimited exports and line-oriented text results."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.session import job_dir


def _text(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def export_csv(df: DataFrame, path: str) -> None:
    """Export a result as CSV with a header row (one folder of part files)."""
    df.write.mode("overwrite").option("header", "true").csv(path)


def write_key_value(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``key<TAB>value`` lines (NULL written as empty text)."""
    df.select(F.concat_ws("\t", _text(key), _text(value)).alias("value")).write.mode("overwrite").text(path)


def write_tuples(df: DataFrame, key: str, value: str, path: str, sort: bool = True) -> None:
    """Write ``(key,value)`` lines, in ascending key order when ``sort`` is set.

    The sort is a range-partitioned global sort, so part files are in key order and
    no single task holds the whole result."""
    lines = df.select(
        key, F.concat(F.lit("("), _text(key), F.lit(","), _text(value), F.lit(")")).alias("value")
    )
    if sort:
        lines = lines.orderBy(key)
    lines.select("value").write.mode("overwrite").text(path)


def write_xml_elements(df: DataFrame, column: str, path: str, order: str | None = None) -> None:
    """Write one XML element per line, optionally in ascending ``order``."""
    out = df.orderBy(order) if order else df
    out.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def new_result(spark: SparkSession, name: str, base_dir: str) -> str:
    """A new folder for one result of the job ``name``.  Earlier results stay as they are, so
    whoever reads one is not disturbed by a later run."""
    return f"{job_dir(spark, name, base_dir)}/{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def announce(spark: SparkSession, folder: str) -> None:
    """Make the complete result in ``folder`` the one that :func:`latest_result` finds."""
    job, _, result = folder.rpartition("/")
    spark.range(1).select(F.lit(result).alias("result")).coalesce(1).write.mode("append").parquet(f"{job}/results")


def latest_result(spark: SparkSession, name: str, base_dir: str) -> str:
    """The folder of the newest complete result of the job ``name``."""
    job = job_dir(spark, name, base_dir)
    return f"{job}/{spark.read.parquet(f'{job}/results').agg(F.max('result')).first()[0]}"


def earlier_result(spark: SparkSession, name: str, base_dir: str) -> str | None:
    """As :func:`latest_result`, but None where the job has no complete result yet."""
    try:
        return latest_result(spark, name, base_dir)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish(df: DataFrame, name: str, base_dir: str, export: Callable[[DataFrame, str], None] | None = None) -> DataFrame:
    """Store a job's result in a folder of its own under the work folder and return the stored
    table.  ``export`` writes it out once more in the form it is handed on in, to
    ``<folder>/export``.  A job with arguments names them in ``name``."""
    spark = df.sparkSession
    target = new_result(spark, name, base_dir)
    df.write.parquet(f"{target}/table")
    stored = spark.read.schema(df.schema).parquet(f"{target}/table")
    if export:
        export(stored, f"{target}/export")
    announce(spark, target)
    return stored
