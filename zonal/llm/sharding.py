"""Contiguous shards of nearly equal size, cut from global byte prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.session import materialize
from zonal.sources.tables import read_table


def with_offsets(rows: DataFrame, order: list[str], size: str) -> DataFrame:
    """``rows`` with ``row`` (0, 1, ... in ``order``), ``before`` (sum of ``size`` over all
    earlier rows) and ``total`` (sum over all rows).

    Rows are range-partitioned by ``order``; each range adds up its own rows, and the
    ranges' totals, one row each, are added up in a second step.  No task sees more than
    one range.  The ranges are stored, so a repeated task finds the same ones."""
    ranges = materialize(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    inside = Window.partitionBy("range").orderBy(*order)
    sums = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranges.groupBy("range").agg(F.sum(size).alias("s"), F.count(F.lit(1)).alias("n"))
              .select("range",
                      F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("range_before"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("range_row"),
                      F.sum("s").over(Window.orderBy("range").rowsBetween(
                          Window.unboundedPreceding, Window.unboundedFollowing)).alias("total")))
    return (ranges.withColumn("row", F.row_number().over(inside) - 1)
            .withColumn("before", F.sum(size).over(sums) - F.col(size))
            .join(totals, "range")
            .withColumn("row", F.col("row") + F.col("range_row"))
            .withColumn("before", F.col("before") + F.col("range_before"))
            .drop("range", "range_before", "range_row"))


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its line end; 1 for a null text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def balanced_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every document to one of ``shards`` contiguous shards of nearly equal bytes.

    Documents are laid end to end in ``key`` order and cut at equal byte targets; one lying
    across a cut goes to the side that holds its middle, so a shard misses its target by
    at most half a document at either end.  Returns ``key``, ``size`` (text bytes + 1),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (0, 1, ... within the shard).

    A null text is empty (size 1).  Null or repeated keys are ordered by size and
    checksum; rows equal in all three may swap places.  An empty table gives no rows.
    Other columns are ignored and with fewer documents than shards some stay empty."""
    sizes = docs.select(F.col(key).alias("key"), text_bytes(F.col(text)).alias("size"),
                        F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"))
    placed = with_offsets(sizes, ["key", "size", "text_crc32"], "size").withColumn(
        "shard", F.expr(f"CAST((2 * before + size) * {int(shards)} DIV (2 * total) AS INT)"))
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # at most one row a shard
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 16, key: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` to ``path``, one folder ``shard=<n>`` per shard, in slot order.  ``key``
    must be unique and not null."""
    placed = balanced_shards(docs, shards, key, text).select(key, "shard", "slot")
    (docs.join(placed, key).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .drop("slot").write.partitionBy("shard").mode("errorifexists").parquet(path))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal bytes."""
    placed = balanced_shards(read_table(spark, base_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
