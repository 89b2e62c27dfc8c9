"""ZIP population table jobs: one row per ZIP, column profile."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from zonal.operators.keys import asc_key, desc_key, one_row_per_key
from zonal.operators.stats import profile_table
from zonal.sources.sinks import announce, new_result
from zonal.sources.tables import read_table


def zip_population_one_per_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ZIP the row with the largest population (NULL smallest), ties to the
    lowest county."""
    pop = read_table(spark, base_dir, "zip_population")
    return one_row_per_key(pop, ["zip"], [desc_key("zpop"), asc_key("county")])


def zip_population_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values, min and max for each population column.  The table is also
    registered as :func:`catalog_name` with statistics, which the planner uses where
    ``spark.sql.cbo.enabled`` is set."""
    pop = read_table(spark, base_dir, "zip_population")
    target = new_result(spark, "zip_population_profile", base_dir)
    record_statistics(spark, pop, f"{target}/table", catalog_name(base_dir)).write.parquet(f"{target}/statistics")
    announce(spark, target)
    return profile_table(pop, ["zip", "county", "geoid", "zpop"])


def catalog_name(base_dir: str) -> str:
    """The catalog table that has the populations of ``base_dir`` with their statistics."""
    return f"zonal_zip_population_{zlib.crc32(base_dir.rstrip('/').encode()):08x}"


def record_statistics(spark: SparkSession, df: DataFrame, path: str, table: str) -> DataFrame:
    """Store ``df`` at ``path``, register it as catalog table ``table`` and record
    row and column statistics (counts, NULLs, distinct values, min, max) that the
    cost-based planner uses for join ordering and broadcast decisions.  Returns the
    recorded column statistics as rows.  A table of that name is pointed to ``path``; its
    earlier files stay."""
    df.write.mode("overwrite").parquet(path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION :path", {"path": path})
    else:
        spark.catalog.createTable(table, path=path, source="parquet")
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
    rows = []
    for c in df.columns:
        info = {r.info_name: r.info_value for r in spark.sql(f"DESCRIBE EXTENDED {table} {c}").collect()}
        rows.append((c, info.get("min"), info.get("max"), info.get("num_nulls"), info.get("distinct_count")))
    return spark.createDataFrame(rows, "column_name string, min_value string, max_value string, nulls string, "
                                       "distinct_values string")


ZIP_POPULATION_ONE_PER_ZIP_SQL = """SELECT zip, county, geoid, zpop FROM (
  SELECT *, row_number() OVER (PARTITION BY zip ORDER BY zpop DESC NULLS LAST, county) AS rn FROM zip_population)
WHERE rn = 1"""

ZIP_POPULATION_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls,
       count(DISTINCT {c}) AS distinct_values, CAST(min({c}) AS VARCHAR) AS min_value,
       CAST(max({c}) AS VARCHAR) AS max_value FROM zip_population"""
    for c in ("zip", "county", "geoid", "zpop")
)
