"""Bulk loading of delimited text into typed tables.

Raw rows arrive with every column as text.  A :class:`LoadSpec` says how each column
is typed.  Loading follows the conventions of a database bulk loader:

* a bad value in a nullable column becomes NULL and raises a warning,
* text longer than its declared width is cut and raises a warning,
* a row whose *required* column cannot be typed is rejected,
* the audit reports ``read = skipped + loaded + rejected = committed``.

Everything is expressed with built-in column expressions, so typing a row costs no
Python and every check runs in the same scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.columns import cut_text, empty_to_null, float_value, strict_date, trunc_decimal


@dataclass(frozen=True)
class ColumnSpec:
    """How one raw text column is typed.

    kind is one of ``text`` (cut to ``width``), ``float``, ``decimal`` (truncated
    toward zero to ``digits`` whole digits) or ``date`` (parsed strictly with
    ``pattern``)."""

    name: str
    kind: str = "text"
    width: int = 128
    digits: int = 10
    pattern: str = "MMddyyyy"
    required: bool = False


@dataclass(frozen=True)
class LoadSpec:
    columns: tuple[ColumnSpec, ...]
    header: bool = False
    key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def typed_value(raw: Column, spec: ColumnSpec) -> Column:
    if spec.kind == "text":
        return cut_text(raw, spec.width)
    if spec.kind == "float":
        return float_value(empty_to_null(raw))
    if spec.kind == "decimal":
        return trunc_decimal(empty_to_null(raw), spec.digits)
    if spec.kind == "date":
        return strict_date(empty_to_null(raw), spec.pattern)
    raise ValueError(f"unknown column kind {spec.kind!r}")


def value_issue(raw: Column, typed: Column, spec: ColumnSpec) -> Column:
    """``'cut'``, ``'nulled'`` or NULL for one value."""
    if spec.kind == "text":
        return F.when(F.length(raw) > spec.width, F.lit("cut"))
    return F.when(raw.isNotNull() & (raw != "") & typed.isNull(), F.lit("nulled"))


def conform_columns(raw: DataFrame, spec: LoadSpec) -> DataFrame:
    """Typed columns plus an ``issues`` array of ``struct<column, kind>`` per row."""
    typed, issues = [], []
    for c in spec.columns:
        r = F.col(c.name)
        t = typed_value(r, c)
        typed.append(t.alias(c.name))
        issues.append(F.struct(F.lit(c.name).alias("column"), value_issue(r, t, c).alias("kind")))
    extra = [F.col(x) for x in raw.columns if x.startswith("_row_")]
    return raw.select(
        *extra,
        *typed,
        F.filter(F.array(*issues), lambda i: i["kind"].isNotNull()).alias("issues"),
    )


def required_missing(spec: LoadSpec) -> Column:
    """True when a required column is NULL after typing (the row is rejected)."""
    cond = F.lit(False)
    for c in spec.columns:
        if c.required:
            cond = cond | F.col(c.name).isNull()
    return cond


def with_row_ids(raw: DataFrame) -> DataFrame:
    """Add a stable row identity: the source file and the row's position in it."""
    return raw.select(
        "*",
        F.col("_metadata.file_path").alias("_row_file"),
        F.col("_metadata.row_index").alias("_row_index"),
    )


def any_issue(spec: LoadSpec) -> Column:
    """True when some value of the raw row would be nulled or cut (a cheap test that
    lets the warning array be built only for the few rows that need it)."""
    cond = F.lit(False)
    for c in spec.columns:
        r = F.col(c.name)
        cond = cond | value_issue(r, typed_value(r, c), c).isNotNull()
    return cond


def load_warnings(raw: DataFrame, spec: LoadSpec) -> DataFrame:
    """One row per nulled or cut value, naming the row (``_row_file``,
    ``_row_index``), the column and the kind."""
    flagged = conform_columns(raw.filter(any_issue(spec)), spec)
    return flagged.select("_row_file", "_row_index", F.explode("issues").alias("i")).select(
        "_row_file", "_row_index", F.col("i.column").alias("column"), F.col("i.kind").alias("kind"))


def audit_counts(spark: SparkSession, read: int, skipped: int, rejected: int, deleted: int,
                 nulled: int | None = None, cut: int | None = None) -> DataFrame:
    """The load audit as one row; ``loaded`` counts rows later deleted by a key."""
    loaded = read - skipped - rejected
    cols = {
        "rows_read": read, "rows_skipped": skipped, "rows_loaded": loaded,
        "rows_rejected": rejected, "rows_deleted": deleted, "rows_committed": read,
    }
    if nulled is not None:
        cols["values_nulled"] = nulled
        cols["values_cut"] = cut
    schema = ", ".join(f"{k} bigint" for k in cols)
    return spark.createDataFrame([tuple(int(v) for v in cols.values())], schema)


def issue_counts(spec: LoadSpec) -> tuple[Column, Column]:
    """Aggregates counting the nulled and the cut values of rows that hold each typed column and,
    as ``_text_<name>``, the text it was made of.

    Each column has a count of its own, which Spark compiles apart.  One sum over a wide row's
    values makes a method of over 8,000 bytes, which the JVM never compiles but interprets for every row."""
    nulled, cut = F.lit(0), F.lit(0)
    for c in spec.columns:
        found = F.count(value_issue(F.col(f"_text_{c.name}"), F.col(c.name), c))
        if c.kind == "text":
            cut = cut + found
        else:
            nulled = nulled + found
    return nulled.cast("bigint"), cut.cast("bigint")


def audit_frame(raw: DataFrame, spec: LoadSpec, skipped: Column | None = None) -> DataFrame:
    """The audit as a single aggregate over the raw rows (one pass, no driver loop).
    ``skipped`` marks rows that are headers loaded as data."""
    skipped = skipped if skipped is not None else F.lit(False)
    rejected = required_missing(spec) & ~skipped
    rows = raw.select(*[typed_value(F.col(c.name), c).alias(c.name) for c in spec.columns],
                      *[F.col(c.name).alias(f"_text_{c.name}") for c in spec.columns])
    nulled, cut = issue_counts(spec)
    agg = rows.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(skipped).alias("rows_skipped"),
        F.count_if(rejected).alias("rows_rejected"),
        nulled.alias("values_nulled"),
        cut.alias("values_cut"),
    )
    return agg.select(
        "rows_read",
        "rows_skipped",
        (F.col("rows_read") - F.col("rows_skipped") - F.col("rows_rejected")).alias("rows_loaded"),
        "rows_rejected",
        F.lit(0).cast("bigint").alias("rows_deleted"),
        F.col("rows_read").alias("rows_committed"),
        "values_nulled",
        "values_cut",
    )


def read_delimited(spark: SparkSession, path: str, spec: LoadSpec, sep: str = ",") -> DataFrame:
    """Read delimited text with an all-text schema, by position.  ``_row_text`` holds the whole
    line where its number of fields is wrong."""
    schema = ", ".join(f"`{n}` string" for n in [*spec.names, "_row_text"])
    return (
        spark.read.option("header", str(spec.header).lower())
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_row_text")
        .schema(schema)
        .csv(path)
    )


def write_typed(df: DataFrame, path: str, compression: str = "zstd") -> None:
    """Replace the table at ``path`` with ``df``, compressed."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def header_rows(spec: LoadSpec) -> Column:
    """True for a row that repeats the column names (a file header read as data);
    names compare without case or surrounding blanks."""
    cond = F.lit(True)
    for c in spec.columns:
        cond = cond & (F.lower(F.trim(F.col(c.name))) == F.lit(c.name.lower()))
    return F.coalesce(cond, F.lit(False))


def enforce_key(df: DataFrame, key: list[str], order: list[Column]) -> tuple[DataFrame, DataFrame]:
    """(kept, deleted): one row per key, the first by ``order``; the other rows of
    the key are the deleted ones.  A window per key, so no key's rows leave its
    task; a key's rows are all sorted together only within that key."""
    from pyspark.sql import Window
    w = Window.partitionBy(*key).orderBy(*order)
    ranked = df.withColumn("_key_rank", F.row_number().over(w))
    return (ranked.filter(F.col("_key_rank") == 1).drop("_key_rank"),
            ranked.filter(F.col("_key_rank") > 1).drop("_key_rank"))


def load_delimited(spark: SparkSession, path: str, spec: LoadSpec, target: str, sep: str = ",",
                   order: list[Column] | None = None) -> DataFrame:
    """Load delimited files into a typed table at ``target/table``, the way a
    database bulk loader does, and return the audit row.

    Header lines (rows repeating the column names) are skipped when ``spec.header``
    is set; a row with too many or too few fields or whose required column cannot be typed
    is rejected to ``target/rejected``; bad values in nullable columns become NULL and long text is
    cut (``target/warnings``, for loaded rows); duplicate keys after the load are deleted to
    ``target/deleted``.  ``read = skipped + loaded + rejected = committed``, and
    ``loaded`` counts rows later deleted.
    """
    raw = read_delimited(spark, path, LoadSpec(spec.columns, header=False, key=spec.key), sep)
    raw = raw.select("*", F.col("_metadata.file_path").alias("_row_file"),
                     F.monotonically_increasing_id().alias("_row_index"))
    skip = header_rows(spec) if spec.header else F.lit(False)
    marked = raw.withColumn("_skip", skip)
    data = marked.filter(~F.col("_skip")).drop("_skip")
    conformed = conform_columns(data, spec)
    bad = required_missing(spec) | F.col("_row_text").isNotNull()
    good = conformed.filter(~bad)
    conformed.filter(bad).drop("issues").write.mode("overwrite").parquet(f"{target}/rejected")
    typed_required = F.col("_row_text").isNotNull()
    for c in spec.columns:
        if c.required:
            typed_required = typed_required | typed_value(F.col(c.name), c).isNull()
    load_warnings(data.filter(~typed_required), spec).write.mode("overwrite").parquet(f"{target}/warnings")
    if spec.key:
        kept, deleted = enforce_key(good, list(spec.key), order or [F.col("_row_index")])
        deleted.drop("issues").write.mode("overwrite").parquet(f"{target}/deleted")
    else:
        kept = good
    kept.select(*spec.names).write.mode("overwrite").parquet(f"{target}/table")
    counts = marked.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if("_skip").alias("rows_skipped")).first()
    rejected = spark.read.parquet(f"{target}/rejected").count()
    deleted_n = spark.read.parquet(f"{target}/deleted").count() if spec.key else 0
    w = spark.read.parquet(f"{target}/warnings")
    nulled = w.filter(F.col("kind") == "nulled").count()
    cut = w.filter(F.col("kind") == "cut").count()
    return audit_counts(spark, counts["rows_read"], counts["rows_skipped"], rejected, deleted_n, nulled, cut)
