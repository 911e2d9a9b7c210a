"""Pick one row per key: newest version, highest precedence, first arrival.

All pickers are aggregates over a struct ordered by the tie-break
columns, so Spark combines them map-side (partial aggregation) before
the shuffle.  A hot key therefore never gathers its raw rows in one
task, unlike a ``row_number()`` window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_max(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             carry: Sequence[str]) -> DataFrame:
    """Per key, the row with the largest ``order`` tuple (nulls lowest).

    Returns the keys, the order columns and the carried columns of that row.
    """
    fields = list(dict.fromkeys([*order, *carry]))
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def pick_min(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             carry: Sequence[str]) -> DataFrame:
    """Per key, the row with the smallest ``order`` tuple."""
    fields = list(dict.fromkeys([*order, *carry]))
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def table_max_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals the table-wide maximum (newest snapshot).

    The maximum is a one-row frame, so the semi join broadcasts a single
    value whatever the table size.
    """
    newest = df.agg(F.max(col).alias("_newest"))
    return df.join(F.broadcast(newest), F.col(col) == F.col("_newest"), "left_semi")


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (an aggregate) to every row.

    The one-row side is broadcast and matched on a constant key, so this
    is a hash join against a single row, never a product of two tables.
    """
    key = "_scalar_key"
    left = df.withColumn(key, F.lit(0))
    right = F.broadcast(one_row.withColumn(key, F.lit(0)))
    return left.join(right, key).drop(key)
