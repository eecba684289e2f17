"""Numbering the rows of groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qadump.operators.staging import staged


def number_in_groups(rows: DataFrame, keys: list[str], order: list[str], position: str,
                     previous: dict[str, str] | None = None, following: dict[str, str] | None = None) -> DataFrame:
    """``rows`` with ``position``: numbers from 1 in each group of equal ``keys``, by ``order`` ascending.

    ``previous`` and ``following`` map new columns to those whose value they take from the row
    before and the row after; it is NULL where there is none.  The columns of ``keys`` are never
    NULL, and those of ``keys`` and ``order`` together tell all rows apart; NULLs come first.

    The rows are divided by ranges of keys and order, so a group with very many rows is dealt
    over several pieces.  Each piece is numbered by itself.  Only groups that cross a border
    need more: the number of rows in their earlier pieces, and the rows next to the border.
    """
    previous, following = previous or {}, following or {}
    # Written once, so that a lost executor can't change where the borders are.
    held = staged(rows.repartitionByRange(*keys, *order).withColumn("_piece", F.spark_partition_id()), "ordered")
    ends = F.struct(*order, *dict.fromkeys(c for c in (*previous.values(), *following.values()) if c not in order))
    pieces = held.groupBy(*keys, "_piece").agg(F.count(F.lit(1)).alias("_n"), F.min(ends).alias("_first"), F.max(ends).alias("_last"))
    along = Window.partitionBy(*keys).orderBy("_piece")
    # At most two rows for each piece, so it can be sent to every task.
    crossing = pieces.select(*keys, "_piece", (F.sum("_n").over(along) - F.col("_n")).alias("_before"),
                             F.lag("_last").over(along).alias("_earlier"), F.lead("_first").over(along).alias("_later")).where(
                                 "_earlier is not null or _later is not null")
    inside = Window.partitionBy(*keys, "_piece").orderBy(*order)
    numbered = held.select(
        "*", F.row_number().over(inside).alias("_place"), F.lead(F.lit(1)).over(inside).isNull().alias("_ends"),
        *[F.lag(c).over(inside).alias(name) for name, c in previous.items()],
        *[F.lead(c).over(inside).alias(name) for name, c in following.items()])
    return numbered.join(F.broadcast(crossing), [*keys, "_piece"], "left").select(
        *rows.columns, (F.col("_place") + F.coalesce("_before", F.lit(0))).cast("bigint").alias(position),
        *[F.when(F.col("_place") == 1, F.col("_earlier")[c]).otherwise(F.col(name)).alias(name) for name, c in previous.items()],
        *[F.when(F.col("_ends"), F.col("_later")[c]).otherwise(F.col(name)).alias(name) for name, c in following.items()])


def running_max(rows: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the greatest ``value`` up to each row in its group of equal ``keys``, by ``order``.

    NULL values are passed over.  Rows are divided as in :func:`number_in_groups`, so no group has
    to fit into one task; a group that crosses a border carries the greatest value over it.
    """
    held = staged(rows.repartitionByRange(*keys, *order).withColumn("_piece", F.spark_partition_id()), "ordered")
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row for each piece, so it can be sent to every task.
    carried = held.groupBy(*keys, "_piece").agg(F.max(value).alias("_max")).select(
        *keys, "_piece", F.max("_max").over(earlier).alias("_earlier")).where("_earlier is not null")
    inside = Window.partitionBy(*keys, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return held.withColumn("_inside", F.max(value).over(inside)).join(
        F.broadcast(carried), [*keys, "_piece"], "left").select(*rows.columns, F.greatest("_inside", "_earlier").alias(name))
