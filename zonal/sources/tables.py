"""Reading the input tables: one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line (column ``value``)."""
    return spark.read.text(path)


def read_xml_files(spark: SparkSession, path: str, row_tag: str, schema: str) -> DataFrame:
    """XML files as one row per ``row_tag`` element, at any depth, with a declared
    schema (attributes as ``_name`` fields, repeated children as arrays).  Large
    files are split between tasks by the reader."""
    return (spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", "false")
            .schema(schema).load(path))
