"""A training corpus from raw documents: filtered, cleaned, deduplicated, decontaminated, packed.

``run(spark, sf_dir)`` applies the stages in order.  Each takes (spark, docs, sf_dir), its
result is written as Parquet, and the next one reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonal.llm.boilerplate import drop_boilerplate
from zonal.llm.decontamination import without_benchmark
from zonal.llm.packing import pack_documents
from zonal.llm.quality import keep_good
from zonal.llm.similarity import one_of_each_group
from zonal.session import run_dir
from zonal.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs learned from labels."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many of them."""
    return drop_boilerplate(docs).drop("n_lines", "n_dropped")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces and their places in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; their results stay in a new folder
    under the session's checkpoint folder."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
