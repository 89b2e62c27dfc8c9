"""Ranking and top-k operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, value: str, out: str = "rank", by: Sequence[str] = ()) -> DataFrame:
    """``RANK()`` by ``value`` descending: 1 plus the number of rows with a larger
    value; ties share a rank and leave gaps.

    Without ``by`` this is one window partition: use it on aggregated inputs whose
    size is bounded by their key domain (for example one row per 5-digit ZIP).
    """
    w = Window.partitionBy(*by).orderBy(F.col(value).desc())
    return df.withColumn(out, F.rank().over(w))


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str | None = None, rank_order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``k`` rows of each group in a total ``order``, optionally with a
    shared-tie ``RANK()`` by ``rank_order``.

    The filter on ``row_number`` lets Spark insert a group limit before the shuffle,
    so each task sends at most ``k`` rows per group.  The rank is computed after the
    limit: a kept row's rank only depends on rows ahead of it in ``order``, which are
    kept too, so ranking the kept rows is exact.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    top = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")
    if rank_col:
        top = top.withColumn(rank_col, F.rank().over(Window.partitionBy(*by).orderBy(*(rank_order or order))))
    return top
