"""Positions and running totals over aggregated tables.

These helpers number rows of *aggregated* tables (one row per segment, status, week or
scenario), never raw lead rows. Such tables hold at most one row per distinct key that
passed a minimum sample, so a window without partitioning, which gathers the table into
one task, stays small however many leads were aggregated. Tables whose number of keys grows
with the leads, such as pairs of widgets and states, take :func:`with_position_by_range`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadscope.session import materialize


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "Position",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Adds ``name``: 1, 2, ... in ``order`` (which must be a total order) within each group."""
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


#: The low bits of a generated row id count the rows of a partition, the others number the partitions.
ROW_BITS = 33


def with_position_by_range(df: DataFrame, order: Sequence[Column], name: str = "Position") -> DataFrame:
    """:func:`with_position` over a whole table of any size: no task sees more than its range of rows.

    The rows are dealt and sorted by ranges of ``order`` and written; a row's position is its place
    within its range plus the number of rows in the ranges before.
    """
    return _by_range(df, order, name, {})


def with_running_sums_by_range(df: DataFrame, order: Sequence[Column], sums: dict[str, str]) -> DataFrame:
    """:func:`with_running_sums` over a whole table of any size, dealt as for positions."""
    return _by_range(df, order, "_place", sums).drop("_place")


def _by_range(df: DataFrame, order: Sequence[Column], name: str, sums: dict[str, str]) -> DataFrame:
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = materialize(ranged.withColumn("_row", F.monotonically_increasing_id())).withColumn("_range", F.shiftright("_row", ROW_BITS))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_range").agg(F.count("*").alias("_start"), *[F.sum(src).alias(f"_before_{out}") for out, src in sums.items()])
    starts = totals.select("_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in totals.columns[1:]])
    place = F.col("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    within = Window.partitionBy("_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per partition, so small enough to send to every task.
    placed = rows.join(F.broadcast(starts), "_range").withColumns(
        {name: (F.col("_start") + place + 1).cast("int"), **{out: F.col(f"_before_{out}") + F.sum(src).over(within) for out, src in sums.items()}}
    )
    return placed.drop("_row", *starts.columns)


def with_running_sums(
    df: DataFrame,
    order: Sequence[Column],
    sums: dict[str, str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Adds running totals: ``sums`` maps a new column name to the column it sums."""
    w = Window.partitionBy(*partition_by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({out: F.sum(F.col(src)).over(w) for out, src in sums.items()})


def rate_order(rate: str, key: str | Sequence[str]) -> list[Column]:
    """Best rate first, ties by key ascending (binary order for text, numeric for numbers)."""
    keys = [key] if isinstance(key, str) else list(key)
    return [F.col(rate).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]
