"""Comparisons along time within each key, without one task per key.

A key's rows are sorted within time slices.  What a comparison needs from other
slices, their borders and row counts, is one small row per key and slice.  So a key
that holds much of a table is still worked on by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"


def time_slice(at: str, hours: int = 24) -> Column:
    """The slice a time falls into, counted from 1970 in UTC."""
    return F.floor(F.unix_micros(at) / F.lit(hours * 3_600_000_000)).alias(SLICE)


def with_neighbour(rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str],
                   name: str, step: int = -1) -> DataFrame:
    """Add the previous (``step`` -1) or next (1) row's ``columns`` as struct ``name``.

    ``rows`` has a slice column that rises with ``order``.  The struct is null
    at the end of a key's rows.
    """
    wanted, place = F.struct(*columns), F.struct(*order)
    inside = Window.partitionBy(*keys, SLICE).orderBy(*order)
    slices = Window.partitionBy(*keys).orderBy(SLICE)
    edge = F.max_by(wanted, place) if step < 0 else F.min_by(wanted, place)
    borders = rows.groupBy(*keys, SLICE).agg(edge.alias("_edge")).select(
        *keys, SLICE, F.lag("_edge", -step).over(slices).alias("_beyond"))
    beside = F.lag(wanted, -step).over(inside)
    return (rows.withColumn("_beside", beside).join(borders, [*keys, SLICE])
            .withColumn(name, F.coalesce("_beside", "_beyond")).drop("_beside", "_beyond"))


def numbered(rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, total: str | None = None) -> DataFrame:
    """Add each row's number (from 1) within its key, and the key's row count if ``total`` names it."""
    slices = Window.partitionBy(*keys).orderBy(SLICE)
    counts = rows.groupBy(*keys, SLICE).agg(F.count("*").alias("_n")).select(
        *keys, SLICE, (F.sum("_n").over(slices) - F.col("_n")).alias("_before"),
        *([F.sum("_n").over(Window.partitionBy(*keys)).alias(total)] if total else []))
    inside = F.row_number().over(Window.partitionBy(*keys, SLICE).orderBy(*order))
    return rows.withColumn("_place", inside).join(counts, [*keys, SLICE]).withColumn(
        name, F.col("_before") + F.col("_place")).drop("_before", "_place")


def periods(rows: DataFrame, key: str, value: str, at: str, tie: str) -> DataFrame:
    """Runs of equal values: one row per period in which a key kept one value.

    Returns key, period (from 1), value, valid_from, valid_to (the next
    period's start, null for the last), records and is_current.
    """
    order = [at, tie]
    placed = numbered(rows.select(key, value, *order, time_slice(at)), [key], order, "_row", "_rows")
    compared = with_neighbour(placed, [key], order, [value], "_last")
    starts = compared.where(F.col("_last").isNull() | ~F.col(f"_last.{value}").eqNullSafe(F.col(value))).drop("_last")
    followed = with_neighbour(numbered(starts, [key], order, "period"), [key], order, [at, "_row"], "_next", step=1)
    return followed.select(
        key, F.col("period").cast("int").alias("period"), value, F.col(at).alias("valid_from"), F.col(f"_next.{at}").alias("valid_to"),
        (F.coalesce("_next._row", F.col("_rows") + 1) - F.col("_row")).alias("records"), F.col("_next").isNull().alias("is_current"))


def carried(rows: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, name: str) -> DataFrame:
    """Add the last known value of ``column`` at or before each row, null before the first one."""
    so_far = Window.partitionBy(*keys, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col(column).isNotNull(), F.struct(*order))
    borders = rows.groupBy(*keys, SLICE).agg(F.max_by(column, known).alias("_edge")).select(
        *keys, SLICE, F.last("_edge", ignorenulls=True).over(earlier).alias("_beyond"))
    return (rows.withColumn("_here", F.last(column, ignorenulls=True).over(so_far)).join(borders, [*keys, SLICE])
            .withColumn(name, F.coalesce("_here", "_beyond")).drop("_here", "_beyond"))
