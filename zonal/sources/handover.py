"""Handing tables over as files that others can read, and proof that nothing got lost.

Delimited text has no word of its own for a missing value, and a line break inside a text
cuts a line in two.  Here a backslash starts a code: ``\\N`` alone is NULL, and in texts ``\\s``
is a backslash, ``\\n`` a line feed and ``\\r`` a carriage return.  So each row is one line,
files can be read in parts, and empty text, ``NULL`` and blanks stay what they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING = r"\N"
#: Characters that would break a line, and their codes; the backslash comes first.
CODES = (("\\", r"\s"), ("\n", r"\n"), ("\r", r"\r"))
LINE = "_line"
_FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _coded(value: Column) -> Column:
    text = value.cast("string")
    for char, code in CODES:
        text = F.replace(text, F.lit(char), F.lit(code))
    return F.coalesce(text, F.lit(MISSING))


def _decoded(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    plain = text
    for char, code in reversed(CODES):
        plain = F.replace(plain, F.lit(code), F.lit(char))
    return F.when(text != MISSING, plain)


def write_delimited(rows: DataFrame, path: str, by: str) -> Row:
    """Write ``rows`` (of plain values, no nested ones) to the new folder ``path`` as comma-delimited
    files with a header row, each value of ``by`` in a folder of its own.  A value that many
    rows share is spread over several files.  Returns the :func:`fingerprint` of what was written."""
    def write(spread: DataFrame) -> None:
        coded = spread.select(*[_coded(F.col(c)).alias(c) for c in rows.columns], F.col(by).alias(f"of_{by}"))
        coded.write.partitionBy(f"of_{by}").options(header="true", **_FORMAT).csv(path)

    return fingerprint(rows.hint("rebalance", F.col(by)), write=write)


def read_delimited_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of files from :func:`write_delimited`, in the types of ``schema``, with ``reason`` and
    ``line`` for those that do not fit: lines with too few or too many fields and values of
    another type.  Nothing is cut or filled up.  A file whose header names other columns stops the
    read."""
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema] + [T.StructField(LINE, T.StringType())])
    raw = spark.read.schema(texts).options(
        header="true", enforceSchema="false", recursiveFileLookup="true", mode="PERMISSIVE",
        columnNameOfCorruptRecord=LINE, **_FORMAT).csv(path)
    plain = raw.select(*[_decoded(F.col(f.name)).alias(f.name) for f in schema], LINE)
    values, unfit = [], []
    for f in schema:
        if isinstance(f.dataType, T.StringType):
            values.append(F.col(f.name))
            continue
        value = F.col(f.name).try_cast(f.dataType)
        values.append(value.alias(f.name))
        unfit.append(F.when(F.col(f.name).isNotNull() & value.isNull(), F.lit(f"{f.name} is no {f.dataType.simpleString()}")))
    reason = F.when(F.col(LINE).isNotNull(), F.lit("wrong number of fields"))
    if unfit:
        reason = F.coalesce(reason, *unfit)
    whole = F.to_csv(F.struct(*[_coded(F.col(f.name)).alias(f.name) for f in schema]), _FORMAT)
    return plain.select(*values, reason.alias("reason"), F.when(reason.isNotNull(), F.coalesce(LINE, whole)).alias("line"))


def fingerprint(rows: DataFrame, columns: list[str] | None = None, where: Column | None = None,
                write: Callable[[DataFrame], None] | None = None) -> Row:
    """The number of rows and two sums of row hashes.  Tables with the same rows, each as often, have
    the same fingerprint in whatever order they stand; others differ but for a chance of about
    2**-128.  No row is moved for it.  Only ``columns`` and the rows for which ``where`` is true count.

    ``write`` stores the rows it is given; they are then counted on their way there and not computed
    again.  It must not shuffle them: tasks before a shuffle can run twice, and would count twice."""
    text = F.to_json(F.struct(*(columns or rows.columns)), {"ignoreNullFields": "false"})
    counted = F.lit(True) if where is None else where
    # Multiplied, not chosen by a condition: behind one, Spark would make the text once for each hash.
    hashes = [(F.xxhash64(F.lit(seed), text) * counted.cast("bigint")).cast("decimal(20,0)") for seed in (1, 2)]
    marks = [F.count_if(counted).alias("rows"), *[F.sum(h).alias(f"sum{i}") for i, h in enumerate(hashes)]]
    if write is None:
        return rows.agg(*marks).first()
    seen = Observation()
    write(rows.observe(seen, *marks))
    return Row(**seen.get)


def write_xml_records(records: DataFrame, path: str, root: str, record: str, by: str) -> None:
    """Write each row as an element ``record``, many to a file below one element ``root``, to the new
    folder ``path``; each value of the column ``by``, which the elements leave out, has a folder of
    its own.  Columns named ``_x`` become attributes ``x``."""
    records.hint("rebalance", F.col(by)).write.partitionBy(by).options(rootTag=root, rowTag=record).xml(path)


def read_xml_records(spark: SparkSession, path: str, record: str, schema: T.StructType) -> DataFrame:
    """The elements ``record`` of all XML files below ``path``.  A damaged element stops the
    read."""
    return spark.read.schema(schema).options(
        rowTag=record, recursiveFileLookup="true", mode="FAILFAST", ignoreSurroundingSpaces="false").xml(path)
