"""Repeatable per-group samples of exactly k rows, without shuffling whole groups.

Each row carries a hash-derived key ``u`` uniform in [0, 1).  A group's
sample is its k rows with the smallest ``(u, tie-breakers)``.  Ranking all of
a group's rows would sort a hot group in one task.  Instead rows are counted
per group and halving range of ``u`` (below 1, 1/2, 1/4, ...), and only rows in
the smallest range that still holds k of them, about k to 2k rows, are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import measured

HALVINGS = 50


def top_k_by_key(df: DataFrame, groups: Sequence[str], key: str, tie_breakers: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the smallest ``(key, *tie_breakers)`` per group.

    ``key`` must be uniform in [0, 1) (see ``uniform_key``); ``groups`` must
    name at least one non-null column.  The result keeps the input columns.  The range
    of each group is stored first, so Spark knows how small that table is and
    sends it to the rows instead of shuffling them.
    """
    groups = list(groups)
    if not groups:
        raise ValueError("top_k_by_key needs at least one group column")
    u = F.col(key)
    halving = F.when(u > 0, F.least(F.lit(HALVINGS), F.floor(-F.log2(u)))).otherwise(HALVINGS)
    held = F.sum("count").over(Window.partitionBy(*groups).orderBy(F.desc("_halving")))
    ranges = (df.groupBy(*groups, halving.alias("_halving")).count().withColumn("_held", held)
              .groupBy(*groups).agg(F.coalesce(F.max(F.when(F.col("_held") >= k, F.col("_halving"))), F.lit(0)).alias("_range")))
    pool = df.join(measured(ranges, "sample-ranges"), groups).where(halving >= F.col("_range"))
    order: list[Column] = [u, *[F.col(c) for c in tie_breakers]]
    w = Window.partitionBy(*groups).orderBy(*order)
    return pool.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select(*df.columns)


def uniform_key(*columns: str, seed: str = "sample") -> Column:
    """A repeatable key uniform in [0, 1) from a hash of ``columns``."""
    two_53 = 9007199254740992
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(two_53)).cast("double") / float(two_53)
