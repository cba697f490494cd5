"""Merging a batch of rows into a table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_rows(current: DataFrame | None, batch: DataFrame, key: str, prefer: Sequence[Column] = ()) -> DataFrame:
    """One row per ``key`` of ``current`` and ``batch``, to be written as the table's next state.

    The row that sorts first by ``prefer`` wins, so batches may come in any order and
    again; without it a row of ``batch`` does.  Exact ties go by the other columns.
    Rows without a key are left out.
    """
    rows = batch.withColumn("_old", F.lit(False))
    if current is not None:
        rows = rows.unionByName(current.withColumn("_old", F.lit(True)))
    rest = [c for c in batch.columns if c != key]
    rank = F.struct(*[o.alias(f"_p{i}") for i, o in enumerate(prefer or [F.col("_old")])], *rest)
    best = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(rank).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col("_best")[c].alias(c) for c in batch.columns])
