"""Joins with SQL semantics that a plain anti join does not give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` whose ``key`` is ``NOT IN`` the keys of ``right``, with SQL's
    NULL rule: one NULL key on the right empties the result, and a NULL key on the
    left never qualifies.

    Spark plans a SQL ``NOT IN`` subquery as a null-aware join that falls back to a
    nested loop when the right side is large.  Here the NULL rule is settled first
    by one cheap existence probe, and the rest is an ordinary anti join that
    shuffles or broadcasts by size."""
    rk = right_key or key
    if not right.filter(F.col(rk).isNull()).limit(1).isEmpty():
        return left.limit(0)
    keys = right.select(F.col(rk).alias("_k")).distinct()
    return left.filter(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("_k"), "left_anti")


def surely_not_in(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose ``keys`` are certainly not among those of ``right``, where a NULL on the
    right stands for an unknown value: SQL's ``NOT IN`` over several columns.

    An unknown value may be any, so a right row rules out all left rows that agree with it in its
    known columns; one without a known column rules out all.  Rows of ``left`` with a NULL key never
    qualify unless ``right`` is empty.  Right rows are split by which columns they know, and each kind
    is an ordinary anti join on those; Spark would plan the condition as a nested loop."""
    columns, found = left.columns, right.select(*keys).distinct()
    kinds = found.select(*(F.col(k).isNotNull().alias(k) for k in keys)).distinct().collect()  # 2 ** len(keys) at most
    if kinds:
        left = left.dropna(subset=keys)
    for kind in kinds:
        known = [k for k in keys if kind[k]]
        if not known:
            return left.limit(0)
        same = F.lit(True)
        for k in keys:
            same = same & (F.col(k).isNotNull() if kind[k] else F.col(k).isNull())
        left = left.join(found.filter(same).select(*known), known, "left_anti")
    return left.select(*columns)
