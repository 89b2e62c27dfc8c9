"""Drug shipment jobs: bulk load of the 42-column transaction text, monthly smoothed
dosage, per-capita ranking of buyer ZIP codes, yearly top buyers and shares.

All jobs type the raw text with :data:`SHIPMENT_SPEC` first, so every job sees the
same values: empty text NULL, text cut to its width, numbers truncated toward zero,
dates parsed strictly from ``MMDDYYYY``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.functions.columns import month_key, truncating_divide, zip_as_int
from zonal.operators.ranking import rank_desc, top_k_per_group
from zonal.operators.timeseries import centred_mean
from zonal.session import run_dir
from zonal.sources.delimited import (
    ColumnSpec, LoadSpec, audit_frame, conform_columns, load_warnings, with_row_ids, write_typed,
)
from zonal.sources.handover import fingerprint, read_delimited_rows, write_delimited
from zonal.sources.sinks import announce, export_csv, new_result, publish
from zonal.sources.tables import read_table

# Column order of the shipment file; widths and numeric types of the typed table.
SHIPMENT_COLUMNS = [
    "reporter_dea_no", "reporter_bus_act", "reporter_name", "reporter_addl_co_info",
    "reporter_address1", "reporter_address2", "reporter_city", "reporter_state", "reporter_zip",
    "reporter_county", "buyer_dea_no", "buyer_bus_act", "buyer_name", "buyer_addl_co_info",
    "buyer_address1", "buyer_address2", "buyer_city", "buyer_state", "buyer_zip", "buyer_county",
    "transaction_code", "drug_code", "ndc_no", "drug_name", "quantity", "unit", "action_indicator",
    "order_form_no", "correction_no", "strength", "transaction_date", "calc_base_wt_in_gm",
    "dosage_unit", "transaction_id", "product_name", "ingredient_name", "measure",
    "mme_conversion_factor", "combined_labeler_name", "reporter_family", "dos_str", "mme",
]
SHIPMENT_WIDTHS = {"reporter_zip": 5, "buyer_zip": 5, "drug_code": 4}
SHIPMENT_DECIMALS = {"calc_base_wt_in_gm", "dosage_unit", "mme_conversion_factor", "dos_str", "mme"}


def _shipment_column(name: str) -> ColumnSpec:
    if name == "quantity":
        return ColumnSpec(name, "float")
    if name == "transaction_date":
        return ColumnSpec(name, "date", pattern="MMddyyyy")
    if name in SHIPMENT_DECIMALS:
        return ColumnSpec(name, "decimal", digits=10)
    return ColumnSpec(name, "text", width=SHIPMENT_WIDTHS.get(name, 128))


SHIPMENT_SPEC = LoadSpec(tuple(_shipment_column(n) for n in SHIPMENT_COLUMNS))


def typed_shipments(raw: DataFrame) -> DataFrame:
    """The typed shipment rows (42 columns), one per raw row, repeats kept."""
    return conform_columns(raw, SHIPMENT_SPEC).select(*SHIPMENT_COLUMNS)


def load_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_shipments(read_table(spark, base_dir, "shipments"))


def bulk_load(spark: SparkSession, raw: DataFrame, target: str) -> dict[str, str]:
    """Load raw shipment text into a typed, compressed table at ``target``.

    Writes ``target/table`` (replacing it), ``target/warnings`` (one row per nulled or
    cut value, naming the source file, row and column) and ``target/audit``.  The
    warnings and audit are computed from the same conformed plan; each output is one
    distributed job with no data passing through the driver.
    """
    rows = with_row_ids(raw)
    write_typed(typed_shipments(rows), f"{target}/table")
    write_typed(load_warnings(rows, SHIPMENT_SPEC), f"{target}/warnings")
    # The audit needs only counts: rows from the written table's metadata, values
    # from the (small) warnings table, so the input is not scanned a third time.
    spark = raw.sparkSession
    n = spark.read.parquet(f"{target}/table").count()
    w = spark.read.parquet(f"{target}/warnings").agg(
        F.count_if(F.col("kind") == "nulled").alias("nulled"), F.count_if(F.col("kind") == "cut").alias("cut"))
    audit = w.select(
        F.lit(n).cast("bigint").alias("rows_read"), F.lit(0).cast("bigint").alias("rows_skipped"),
        F.lit(n).cast("bigint").alias("rows_loaded"), F.lit(0).cast("bigint").alias("rows_rejected"),
        F.lit(0).cast("bigint").alias("rows_deleted"), F.lit(n).cast("bigint").alias("rows_committed"),
        F.col("nulled").cast("bigint").alias("values_nulled"), F.col("cut").cast("bigint").alias("values_cut"))
    write_typed(audit.coalesce(1), f"{target}/audit")
    return {k: f"{target}/{k}" for k in ("table", "warnings", "audit")}


def shipments_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulk-load the shipment table and return the written typed table."""
    target = new_result(spark, "shipments_load", base_dir)
    paths = bulk_load(spark, read_table(spark, base_dir, "shipments"), target)
    announce(spark, target)
    return spark.read.parquet(paths["table"])


def shipments_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the bulk load: rows read/skipped/loaded/rejected/deleted/committed and
    values nulled or cut."""
    return audit_frame(read_table(spark, base_dir, "shipments"), SHIPMENT_SPEC)


def hand_over(rows: DataFrame, target: str, by: str) -> DataFrame:
    """Write ``rows`` as delimited files by ``by``, load those files again and return the loaded rows.

    ``target/files`` has the files, ``target/loaded/fit=true`` the loaded rows, ``target/loaded/fit=false``
    lines that do not fit, with the reason, and ``target/audit`` how many rows were written, loaded
    and rejected.  ValueError where the loaded rows are not the written ones."""
    spark = rows.sparkSession
    sent = write_delimited(rows, f"{target}/files", by)
    found = read_delimited_rows(spark, f"{target}/files", rows.schema).withColumn("fit", F.col("reason").isNull())
    back = fingerprint(found, rows.columns, F.col("fit"),
                       write=lambda x: x.write.partitionBy("fit").parquet(f"{target}/loaded"))
    stored = spark.read.schema(found.schema).parquet(f"{target}/loaded")
    loaded = stored.filter("fit").select(*rows.columns)
    rejected = stored.filter("NOT fit").count()
    spark.createDataFrame([(sent["rows"], back["rows"], rejected)], "rows_written bigint, rows_loaded bigint, "
                          "rows_rejected bigint").coalesce(1).write.parquet(f"{target}/audit")
    if sent != back:
        raise ValueError(f"{sent['rows']} rows were written; {back['rows']} were loaded, {rejected} rejected, and they differ")
    return loaded


def shipment_files_handover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hand all shipments over as delimited files for each buyer state, and sum up what a reader of
    those files gets: rows, dosage units and MME for each state."""
    target = new_result(spark, "shipment_files_handover", base_dir)
    loaded = hand_over(load_shipments(spark, base_dir), target, "buyer_state")
    announce(spark, target)
    return loaded.groupBy("buyer_state").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("dosage_unit").cast("bigint").alias("dosage"),
        F.sum("mme").cast("bigint").alias("mme"))


def total_dosage_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of typed dosage units over every shipment row."""
    s = load_shipments(spark, base_dir)
    return s.agg(F.sum("dosage_unit").cast("bigint").alias("total"))


def _monthly(s: DataFrame, by: list[str]) -> DataFrame:
    g = s.groupBy(*by, month_key("transaction_date").alias("time")).agg(
        F.sum("dosage_unit").cast("bigint").alias("dosage")
    )
    return centred_mean(g, order=F.col("time").asc_nulls_last(), value="dosage", by=by,
                        out="smooth", truncate=True)


def monthly_dosage_smoothed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dosage units per ``yyyyMM`` month with a centred three-month mean (truncated).
    Rows without a valid date form a last group with ``time`` NULL."""
    g = _monthly(load_shipments(spark, base_dir), [])
    return publish(g.select("time", "dosage", "smooth"), "monthly_dosage_smoothed", base_dir, export_csv)


def monthly_dosage_smoothed_by_drug(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`monthly_dosage_smoothed`, separately for each drug name."""
    g = _monthly(load_shipments(spark, base_dir), ["drug_name"])
    return g.select("drug_name", "time", "dosage", "smooth")


def zip_population_max(pop: DataFrame) -> DataFrame:
    """One usable population per ZIP: the largest non-null zpop; NULL or 0 excluded."""
    return (
        pop.groupBy("zip").agg(F.max("zpop").alias("population"))
        .filter(F.col("population").isNotNull() & (F.col("population") != 0))
    )


def zip_mme_per_capita(spark: SparkSession, base_dir: str, duplicates: str = "max") -> DataFrame:
    """Every buyer ZIP with mme per resident (truncated).

    ``duplicates="max"`` uses one population per ZIP (the largest).  ``"fanout"``
    reproduces a plain join to a population table with repeated ZIP rows: each of a
    ZIP's n rows gives a result row whose sum is multiplied by n."""
    s = load_shipments(spark, base_dir)
    per_zip = (
        s.select(zip_as_int("buyer_zip").alias("zip"), "mme")
        .filter(F.col("zip").isNotNull() & F.col("mme").isNotNull())
        .groupBy("zip").agg(F.sum("mme").cast("bigint").alias("mme_sum"))
    )
    # Both sides hold at most one row per 5-digit code (<= 100,000 rows) after the
    # aggregation, so this join is small whatever the shipment volume.
    raw_pop = read_table(spark, base_dir, "zip_population")
    if duplicates == "fanout":
        rows = raw_pop.select("zip", F.col("zpop").alias("population")) \
            .filter(F.col("population").isNotNull() & (F.col("population") != 0))
        n = F.count(F.lit(1)).over(Window.partitionBy("zip"))
        j = per_zip.join(rows, "zip").withColumn("mme_sum", (F.col("mme_sum") * n).cast("bigint"))
        return j.select("zip", truncating_divide("mme_sum", "population").alias("normalized"), "mme_sum")
    pop = zip_population_max(raw_pop)
    return per_zip.join(pop, "zip").select(
        "zip", truncating_divide("mme_sum", "population").alias("normalized"), "mme_sum")


def zip_mme_per_capita_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    j = zip_mme_per_capita(spark, base_dir)
    return rank_desc(j, "normalized", out="rank").select("zip", "normalized", "mme_sum", "rank")


def top_zip_mme_per_capita(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` buyer ZIPs with the most mme per resident, ranked among all ZIPs."""
    order = [F.col("normalized").desc(), F.col("zip").asc()]
    top = zip_mme_per_capita_ranked(spark, base_dir).orderBy(*order).limit(k)
    return publish(top, f"top_zip_mme_per_capita/{k}", base_dir, export_csv).orderBy(*order)


def top_buyers_by_mme_per_year(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per calendar year, the ``k`` buyers receiving the most mme, ranked."""
    s = load_shipments(spark, base_dir)
    g = (
        s.filter(F.col("transaction_date").isNotNull() & F.col("mme").isNotNull())
        .groupBy(F.year("transaction_date").alias("year"), "buyer_dea_no")
        .agg(F.sum("mme").cast("bigint").alias("mme_sum"))
    )
    top = top_k_per_group(g, ["year"], [F.col("mme_sum").desc(), F.col("buyer_dea_no").asc()], k,
                          rank_col="rank", rank_order=[F.col("mme_sum").desc()])
    return top.select("year", "buyer_dea_no", "mme_sum", "rank")


def reporter_family_share_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distributor family's dosage units per year and its share of the year."""
    s = load_shipments(spark, base_dir)
    g = (
        s.filter(F.col("transaction_date").isNotNull() & F.col("dosage_unit").isNotNull())
        .groupBy(F.year("transaction_date").alias("year"), "reporter_family")
        .agg(F.sum("dosage_unit").cast("bigint").alias("dosage"))
    )
    year_total = F.sum("dosage").over(Window.partitionBy("year"))
    return g.select(
        "year", "reporter_family", "dosage",
        F.when(year_total != 0, F.col("dosage").cast("double") / year_total.cast("double")).alias("share"),
    )


def approx_distinct_buyers_per_month(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per month (relative std. error ``rsd``)."""
    s = load_shipments(spark, base_dir)
    return (
        s.filter(F.col("transaction_date").isNotNull())
        .groupBy(month_key("transaction_date").alias("time"))
        .agg(F.approx_count_distinct("buyer_dea_no", rsd).cast("double").alias("buyers"))
    )


def approx_dosage_quantiles_by_drug(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of dosage units per drug."""
    s = load_shipments(spark, base_dir)
    q = F.percentile_approx(F.col("dosage_unit").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        s.filter(F.col("dosage_unit").isNotNull())
        .groupBy("drug_name").agg(q.alias("q"))
        .select("drug_name", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


CLUSTERED_COLUMNS = ["buyer_zip", "transaction_date", "buyer_dea_no", "drug_name", "dosage_unit", "mme"]


def laid_out(typed: DataFrame) -> DataFrame:
    """The typed shipments by transaction month, buyer ZIP and date, with the column
    ``transaction_month``.  It is made after the shuffle, which carries the typed columns only.

    The range partitioning ends in a row hash, so a ZIP holding a large share of all rows is
    still spread over several tasks instead of one.
    """
    return (
        typed.repartitionByRange(
            F.trunc("transaction_date", "month"), "buyer_zip", "transaction_date", F.xxhash64(*typed.columns)
        )
        .withColumn("transaction_month", month_key("transaction_date"))
        .sortWithinPartitions("transaction_month", "buyer_zip", "transaction_date")
    )


def write_clustered(typed: DataFrame, path: str, files_per_month: int = 4) -> None:
    """Write the typed shipments laid out for date and ZIP filters.

    Rows are stored in one folder per transaction month (partition pruning for date
    ranges) and sorted by buyer ZIP then date inside each file, so Parquet row-group
    statistics let a ZIP filter skip the pieces that cannot match.
    """
    (laid_out(typed).write.mode("overwrite").option("compression", "zstd")
     .partitionBy("transaction_month").parquet(path))


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """The clustered copy with its 42 typed columns.  Filters on transaction_date or
    buyer_zip are pushed to the Parquet reader, which skips row groups whose
    statistics exclude the value."""
    return spark.read.parquet(path).drop("transaction_month")


def read_clustered_dates(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Rows of the clustered copy with ``start <= transaction_date <= end``; the month
    folders outside the range are not listed or opened at all."""
    lo, hi = start.strftime("%Y%m"), end.strftime("%Y%m")
    df = spark.read.parquet(path)
    return (df.filter(F.col("transaction_month").between(lo, hi))
            .filter(F.col("transaction_date").between(F.lit(start), F.lit(end)))
            .drop("transaction_month"))


def shipments_clustered_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clustered copy and return its key columns read back."""
    path = run_dir(spark, "shipments-clustered")
    write_clustered(load_shipments(spark, base_dir), path)
    return read_clustered(spark, path).select(*CLUSTERED_COLUMNS)


# ---------------------------------------------------------------------------
# DuckDB statements stating what the jobs above return, over the raw tables.

def _duck_dec(c: str) -> str:
    return (f"TRY_CAST(trunc(TRY_CAST(trim(nullif({c}, '')) AS DECIMAL(38,18))) AS DECIMAL(10,0))")


def _duck_date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN TRY_STRPTIME({c}, '%m%d%Y')::DATE END"


TYPED_SHIPMENTS_DUCKDB = f"""typed AS (
  SELECT nullif(buyer_dea_no, '') AS buyer_dea_no, nullif(drug_name, '') AS drug_name,
         nullif(reporter_family, '') AS reporter_family,
         substr(nullif(buyer_zip, ''), 1, 5) AS buyer_zip,
         {_duck_date('transaction_date')} AS transaction_date,
         {_duck_dec('dosage_unit')} AS dosage_unit, {_duck_dec('mme')} AS mme
  FROM shipments)"""

TOTAL_DOSAGE_UNITS_SQL = f"WITH {TYPED_SHIPMENTS_DUCKDB} SELECT CAST(sum(dosage_unit) AS BIGINT) AS total FROM typed"

MONTHLY_DOSAGE_SMOOTHED_SQL = f"""WITH {TYPED_SHIPMENTS_DUCKDB},
g AS (SELECT strftime(transaction_date, '%Y%m') AS time, CAST(sum(dosage_unit) AS BIGINT) AS dosage
      FROM typed GROUP BY 1),
w AS (SELECT time, dosage,
        sum(dosage) OVER (ORDER BY time ASC NULLS LAST ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS s,
        count(dosage) OVER (ORDER BY time ASC NULLS LAST ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS c
      FROM g)
SELECT time, dosage, CAST(CASE WHEN c > 0 THEN sign(s) * (abs(CAST(s AS BIGINT)) // c) END AS BIGINT) AS smooth FROM w"""

MONTHLY_DOSAGE_SMOOTHED_BY_DRUG_SQL = f"""WITH {TYPED_SHIPMENTS_DUCKDB},
g AS (SELECT drug_name, strftime(transaction_date, '%Y%m') AS time, CAST(sum(dosage_unit) AS BIGINT) AS dosage
      FROM typed GROUP BY 1, 2),
w AS (SELECT drug_name, time, dosage,
        sum(dosage) OVER (PARTITION BY drug_name ORDER BY time ASC NULLS LAST ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS s,
        count(dosage) OVER (PARTITION BY drug_name ORDER BY time ASC NULLS LAST ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS c
      FROM g)
SELECT drug_name, time, dosage, CAST(CASE WHEN c > 0 THEN sign(s) * (abs(CAST(s AS BIGINT)) // c) END AS BIGINT) AS smooth FROM w"""

ZIP_MME_PER_CAPITA_RANKED_SQL = f"""WITH {TYPED_SHIPMENTS_DUCKDB},
z AS (SELECT CAST(buyer_zip AS INTEGER) AS zip, mme FROM typed
      WHERE regexp_full_match(buyer_zip, '[0-9]{{5}}') AND mme IS NOT NULL),
s AS (SELECT zip, CAST(sum(mme) AS BIGINT) AS mme_sum FROM z GROUP BY zip),
p AS (SELECT zip, max(zpop) AS population FROM zip_population GROUP BY zip),
j AS (SELECT s.zip, CAST(trunc(s.mme_sum / p.population) AS BIGINT) AS normalized, s.mme_sum
      FROM s JOIN p ON s.zip = p.zip WHERE p.population IS NOT NULL AND p.population <> 0)
SELECT zip, normalized, mme_sum, CAST(rank() OVER (ORDER BY normalized DESC) AS INTEGER) AS rank FROM j"""

TOP_ZIP_MME_PER_CAPITA_SQL = f"""SELECT * FROM ({ZIP_MME_PER_CAPITA_RANKED_SQL}) ORDER BY normalized DESC, zip LIMIT 5"""

TOP_BUYERS_BY_MME_PER_YEAR_SQL = f"""WITH {TYPED_SHIPMENTS_DUCKDB},
g AS (SELECT CAST(year(transaction_date) AS INTEGER) AS year, buyer_dea_no, CAST(sum(mme) AS BIGINT) AS mme_sum
      FROM typed WHERE transaction_date IS NOT NULL AND mme IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY mme_sum DESC) AS INTEGER) AS rank,
             row_number() OVER (PARTITION BY year ORDER BY mme_sum DESC, buyer_dea_no) AS rn FROM g)
SELECT year, buyer_dea_no, mme_sum, rank FROM r WHERE rn <= 10"""

REPORTER_FAMILY_SHARE_PER_YEAR_SQL = f"""WITH {TYPED_SHIPMENTS_DUCKDB},
g AS (SELECT CAST(year(transaction_date) AS INTEGER) AS year, reporter_family, CAST(sum(dosage_unit) AS BIGINT) AS dosage
      FROM typed WHERE transaction_date IS NOT NULL AND dosage_unit IS NOT NULL GROUP BY 1, 2)
SELECT year, reporter_family, dosage,
       CASE WHEN sum(dosage) OVER (PARTITION BY year) <> 0
            THEN CAST(dosage AS DOUBLE) / CAST(sum(dosage) OVER (PARTITION BY year) AS DOUBLE) END AS share
FROM g"""
