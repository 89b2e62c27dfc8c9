"""Lines that a site repeats on many of its pages, and pages without them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.session import materialize
from zonal.sources.tables import read_table

#: Up to so many line hashes (8 bytes each) are sent to every executor.
BROADCAST_VALUES = 2_000_000
#: A line on more than one in twenty pages of a site belongs to the site, not to the pages ...
RATIO = 0.05
#: ... if it stands on so many different pages; on small sites a few chance repeats reach the ratio.
MIN_PAGES = 10


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, the hashes of lines on more than ``ratio`` of its pages and on at least
    ``min_pages``: columns ``site`` and ``lines`` (array<long>).

    Pages of a site with equal text count once, so a page copied often does not make its own
    lines boilerplate.  Counts are summed within each task before any shuffle, so a line
    on every page of a huge site costs one row a task.  A site has at most (mean lines a
    page) / ``ratio`` such lines."""
    page = pages.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.col(text).alias("t"),
                        F.xxhash64(text).alias("page")).filter("t IS NOT NULL")
    lines = F.array_distinct(F.transform(F.filter(F.split("t", "\n"), lambda x: F.trim(x) != ""), _line_key))
    totals = page.groupBy("site").agg(F.count_distinct("page").alias("pages"))
    counts = (page.select("site", "page", F.explode(lines).alias("line")).distinct()
              .groupBy("site", "line").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_pages))
    return (counts.join(totals, "site").filter(F.col("n") > ratio * F.col("pages"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` without their site's boilerplate lines, and ``n_lines`` and ``n_dropped``.

    Lines end at ``\\n`` and are compared without the blanks around them; blank lines stay.
    Every page stays, if need be with an empty text; a null text stays null (0 lines).  Null
    sites form one site together with empty ones.  Columns of the names added give way."""
    pages = pages.drop("n_lines", "n_dropped")
    found = materialize(boilerplate_lines(pages, site, text, ratio, min_pages).toDF("_site", "_lines"))
    if (found.agg(F.sum(F.size("_lines") + F.octet_length("_site"))).first()[0] or 0) <= BROADCAST_VALUES:
        found = F.broadcast(found)  # else both sides are shuffled by site
    joined = pages.withColumn("_site", F.coalesce(F.col(site).cast("string"), F.lit(""))).join(found, "_site", "left")
    lines = F.split(F.col(text), "\n")
    kept = F.when(F.col("_lines").isNull(), lines).otherwise(
        F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("_lines", _line_key(x))))
    return joined.withColumns({"_all": lines, "_kept": kept}).select(
        *[F.array_join("_kept", "\n").alias(c) if c == text else F.col(c) for c in pages.columns],
        F.coalesce(F.size("_all"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("_all") - F.size("_kept"), F.lit(0)).alias("n_dropped"))


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    out = drop_boilerplate(read_table(spark, base_dir, "documents"))
    return out.select("doc_id", "source", "n_lines", "n_dropped", "text")
