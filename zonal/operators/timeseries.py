"""Time-series operators over already-aggregated series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonal.functions.columns import truncating_divide


def centred_mean(df: DataFrame, order: Column, value: str, by: Sequence[str] = (), out: str = "smooth",
                 before: int = 1, after: int = 1, truncate: bool = False) -> DataFrame:
    """Mean of ``value`` over the rows from ``before`` rows back to ``after`` rows ahead
    in ``order`` (within ``by``).  The frame shrinks at both ends; missing periods
    are skipped, not filled; NULL values are left out of the mean.

    With ``truncate`` the mean is ``sum div count`` (a whole number truncated toward
    zero), otherwise a double.

    The input is one row per period (and group), so the frame is small; with no
    ``by`` columns the whole series is one window partition, which is fine only for
    series bounded by their calendar (months, days).
    """
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-before, after)
    if truncate:
        mean = truncating_divide(F.sum(value).over(w), F.count(value).over(w))
    else:
        mean = F.avg(value).over(w)
    return df.withColumn(out, mean)


def monthly_smoothed(df: DataFrame, date: str, value: str, by: Sequence[str] = (), before: int = 1,
                     after: int = 1, truncate: bool = True) -> DataFrame:
    """Sum of ``value`` per calendar month (``time`` as ``yyyyMM`` text, NULL dates as
    one last group) and its centred moving mean over the neighbouring months that
    have rows, per ``by`` group.  Columns: ``*by, time, total, smooth``."""
    g = df.groupBy(*by, F.date_format(F.col(date), "yyyyMM").alias("time")).agg(
        F.sum(value).cast("bigint").alias("total"))
    return centred_mean(g, F.col("time").asc_nulls_last(), "total", by, "smooth", before, after, truncate)
