"""Keyed tables: one row per key, and replacing rows by key.

Both are plain aggregations and joins.  The reduction is a ``max`` over a
struct of the non-key columns, so Spark combines rows map-side before the
shuffle: a key that holds a third of all rows leaves each map task as a
single row and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_greatest(df: DataFrame, key: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per non-null key: the row whose other columns, compared in
    ``order`` (default: schema order), are greatest, nulls lowest.  Exact
    repeats collapse.  Columns keep ``df``'s order."""
    order = order or [c for c in df.columns if c not in key]
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(k).isNotNull()
    return (df.where(has_key)
            .groupBy(*key)
            .agg(F.max(F.struct(*order)).alias("_row"))
            .select(*[F.col(k) for k in key], *[F.col(f"_row.{c}").alias(c) for c in order])
            .select(*df.columns))


def upsert(stored: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Every ``batch`` row, plus every ``stored`` row whose key the batch lacks.

    ``batch`` must already be unique on ``key``.  Only the batch's keys meet
    the stored table in the anti-join; Spark broadcasts them when they are
    small and shuffles both sides otherwise.
    """
    kept = stored.join(batch.select(*key), on=key, how="left_anti")
    return kept.unionByName(batch.select(*stored.columns))
