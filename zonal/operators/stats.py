"""Summary statistics: moments, population standard deviation, column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def moments(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Count, sum, sum of squares and population variance of the non-null values.

    The variance comes from Spark's merged central moments, not from the
    sum-of-squares formula, which loses every digit when a few values are near 1e9
    and the rest near 5e4."""
    v = F.col(value)
    return df.groupBy(*by).agg(
        F.count(v).alias("n"),
        F.sum(v).cast("double").alias("total"),
        F.sum(v * v).cast("double").alias("sum_squares"),
        F.var_pop(v).alias("var_pop"),
    )


def population_stddev(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "std") -> DataFrame:
    """Standard deviation with divisor N over the non-null values; NULL with none."""
    return df.groupBy(*by).agg(F.stddev_pop(value).alias(out))


def profile_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: row count, NULL count, distinct non-null values, minimum and
    maximum (as text).  One aggregate over the table, then unpivoted."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"n{i}"),
            F.count_distinct(col).alias(f"d{i}"),
            F.min(col).alias(f"lo{i}"),
            F.max(col).alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("nulls"),
            F.col(f"d{i}").cast("bigint").alias("distinct_values"),
            _plain_text(F.col(f"lo{i}"), df.schema[c].dataType).alias("min_value"),
            _plain_text(F.col(f"hi{i}"), df.schema[c].dataType).alias("max_value"),
        )
        for i, c in enumerate(columns)
    ])
    return one.select("rows", F.inline(rows)).select(
        "column_name", "rows", "nulls", "distinct_values", "min_value", "max_value"
    )


def _plain_text(c: Column, kind: T.DataType) -> Column:
    """A value as text; numbers in plain decimals, without exponent or closing zeros, except fractions
    too large for 38 digits."""
    text = c.cast("string")
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        text = F.coalesce(text.try_cast("decimal(38,15)").cast("string"), text)
    if isinstance(kind, T.FractionalType):
        text = F.when(text.rlike(r"^-?\d+\.\d+$"), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)
    return text
