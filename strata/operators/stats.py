"""Exact quantiles per group with bounded memory and work per task.

A p-quantile here is the smallest value v with at least a fraction p of the
group's non-null values <= v (the median of 1, 2, 3, 4 is 2).

Rows are first counted per (group, value).  Totals over slices of the value
range tell which slice holds each quantile, and only the values in that slice
are ranked.  So no task ranks a whole group, however large it is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import approx_quantile
from strata.session import measured


def weighted_quantiles(counts: DataFrame, keys: Sequence[str], column: str, probs: Mapping[str, float],
                       width: float = 0.25) -> DataFrame:
    """Quantiles of ``column`` from rows that each stand for ``_c`` equal values.

    One row per group: ``keys`` plus one column per ``alias: p`` (p > 0).
    ``width`` is the part of the value range that is ranked at once.
    """
    known = counts.where(F.col(column).isNotNull()).select(
        *keys, column, "_c", F.floor(F.col(column) / width).alias("_slice"))
    upto, whole = Window.partitionBy(*keys).orderBy("_slice"), Window.partitionBy(*keys)
    wanted = F.explode(F.array(*[F.struct(F.lit(alias).alias("alias"), (F.lit(float(p)) * F.col("_n")).alias("rank"))
                                 for alias, p in probs.items()]))
    holding = (known.groupBy(*keys, "_slice").agg(F.sum("_c").alias("_w"))
               .select(*keys, "_slice", F.sum("_w").over(upto).alias("_upto"), "_w", F.sum("_w").over(whole).alias("_n"))
               .select(*keys, "_slice", (F.col("_upto") - F.col("_w")).alias("_before"), "_upto", wanted.alias("_q"))
               .where((F.col("_q.rank") > F.col("_before")) & (F.col("_q.rank") <= F.col("_upto"))))
    inside = null_safe_join(known, holding, [*keys, "_slice"], "inner")
    running = F.sum("_c").over(Window.partitionBy(*keys, "_q.alias").orderBy(column))
    ranked = inside.withColumn("_reached", F.col("_before") + running >= F.col("_q.rank"))
    return ranked.groupBy(*keys).agg(*[
        F.min(F.when((F.col("_q.alias") == alias) & F.col("_reached"), F.col(column))).alias(alias) for alias in probs])


def exact_quantiles(df: DataFrame, keys: Sequence[str], column: str,
                    probs: Mapping[str, float]) -> DataFrame:
    """Quantiles of ``column`` per group; groups without a value have no row."""
    return weighted_quantiles(df.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_c")), keys, column, probs)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null matches null (a null group key is a
    group of its own)."""
    renamed = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_k_{k}" for k in keys])


def grouped_with_quantiles(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], column: str,
                           probs: Mapping[str, float], exact: bool = True) -> DataFrame:
    """``df.groupBy(keys).agg(aggs)`` plus quantiles of ``column``.

    Exact quantiles come from ``exact_quantiles`` joined on the group keys;
    approximate ones from one ``percentile_approx`` sketch inside the same
    aggregation (rank error at most n / 10000).
    """
    if exact:
        stats = df.groupBy(*keys).agg(*aggs)
        return null_safe_join(stats, exact_quantiles(df, keys, column, probs), keys)
    names = list(probs)
    sketch = approx_quantile(column, [float(probs[n]) for n in names]).alias("_q")
    stats = df.groupBy(*keys).agg(*aggs, sketch)
    return stats.select("*", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]).drop("_q")


def grouped_value_stats(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float],
                        partial: Sequence[Column], final: Sequence[Column]) -> DataFrame:
    """Quantiles of ``value`` plus other statistics per group, from one pass over ``df``.

    ``df`` is aggregated per (group, value) into ``_c`` (rows) and the
    ``partial`` columns and stored; the ``final`` aggregates over these columns and
    the quantiles both start from that smaller table.
    """
    per_value = measured(df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"), *partial), "values-per-group")
    return null_safe_join(per_value.groupBy(*keys).agg(*final), weighted_quantiles(per_value, keys, value, probs), keys)


def weighted_mean(value: str) -> Column:
    """Mean of ``value`` from (value, ``_c``) pre-aggregates."""
    v = F.col(value)
    return F.try_divide(F.sum(F.when(v.isNotNull(), v * F.col("_c"))),
                        F.sum(F.when(v.isNotNull(), F.col("_c"))).cast("double"))


def deviation(n: Column, total: Column, squares: Column, low: Column, high: Column) -> Column:
    """Sample standard deviation from sums of the values and of their squares; null for one value.

    Take the sums about a point near the values (see ``CENTRE``), or digits are lost.
    """
    spread = F.greatest(F.lit(0.0), squares - total * total / n)
    return F.when(n > 1, F.when(low == high, F.lit(0.0)).otherwise(F.sqrt(F.try_divide(spread, n - 1))))


CENTRE = 120.0


def weighted_stddev(value: str) -> Column:
    """Sample standard deviation of ``value`` from (value, ``_c``) pre-aggregates."""
    v = F.col(value)
    off, count = v - CENTRE, F.when(v.isNotNull(), F.col("_c"))
    return deviation(F.sum(count).cast("double"), F.sum(count * off), F.sum(count * off * off), F.min(v), F.max(v))
