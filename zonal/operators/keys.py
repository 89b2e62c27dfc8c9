"""Key enforcement: one row per key, latest version per key, version history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_key(c: str | Column, nulls_last: bool = True) -> Column:
    """Sort key ordering ``c`` ascending (NULL last by default)."""
    col = F.col(c) if isinstance(c, str) else c
    flag = col.isNull() if nulls_last else col.isNotNull()
    return F.struct(flag.alias("n"), col.alias("v"))


def desc_key(c: str | Column, nulls_last: bool = True) -> Column:
    """Sort key ordering a numeric column descending (NULL last by default)."""
    col = F.col(c) if isinstance(c, str) else c
    flag = col.isNull() if nulls_last else col.isNotNull()
    return F.struct(flag.alias("n"), (-col).alias("v"))


def one_row_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row by ``order`` (sort keys from :func:`asc_key` /
    :func:`desc_key`, which together should break every tie).

    Implemented as a ``min_by`` aggregate, so each task pre-aggregates before the
    shuffle: a key holding a large share of all rows still costs one row per task.
    """
    others = [c for c in df.columns if c not in key]
    sort = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])
    best = df.groupBy(*key).agg(F.min_by(F.struct(*others), sort).alias("_r"))
    return best.select(*key, *[F.col("_r")[c].alias(c) for c in others]).select(*df.columns)


def latest_per_key(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Per key, the row with the latest timestamp ``version``; rows equal in key and
    version must be identical copies.  Re-applying it, or applying it to the union of
    extracts in any order, gives the same table."""
    others = [c for c in df.columns if c not in key]
    best = df.groupBy(*key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_r"))
    return best.select(*key, *[F.col("_r")[c].alias(c) for c in others]).select(*df.columns)


def history_intervals(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Every distinct version of each key with ``valid_from``, ``valid_to`` (the next
    later version, NULL for the latest) and ``is_current``."""
    versions = df.dropDuplicates([*key, version])
    w = Window.partitionBy(*key).orderBy(version)
    return (
        versions.withColumn("valid_from", F.col(version))
        .withColumn("valid_to", F.lead(version).over(w))
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def update_by_key(df: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Overwrite the columns present in ``changes`` on the rows whose key matches;
    other rows and columns are unchanged (Parquet tables have no UPDATE, so the new
    table is a left join).  ``changes`` must hold at most one row per key."""
    cols = [c for c in changes.columns if c not in key]
    ch = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_hit"))
    j = df.join(ch, list(key), "left")
    return j.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])
