"""Scalar and aggregate Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def holds(predicate: Column) -> Column:
    """A predicate where null counts as false (a rule that cannot be
    evaluated fails)."""
    return F.coalesce(predicate, F.lit(False))


def clamp(c: str | Column, lo, hi) -> Column:
    """Clamp into ``[lo, hi]``; null stays null."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(lo), F.least(F.lit(hi), c)))


def bucket(c: str | Column, upper_bounds: Sequence[tuple[float, str]], last: str) -> Column:
    """Label by the first ``value < bound`` that holds; null and anything
    above the last bound get ``last``."""
    c = col(c)
    expr = None
    for bound, label in upper_bounds:
        expr = F.when(c < bound, label) if expr is None else expr.when(c < bound, label)
    return expr.otherwise(last) if expr is not None else F.lit(last)


def approx_quantile(column: str, p: float | Sequence[float], accuracy: int = 10000) -> Column:
    """Greenwald-Khanna quantile sketch; rank error at most n / accuracy."""
    return F.percentile_approx(column, p if isinstance(p, float) else list(p), accuracy)


def decimal_mean(c: str | Column) -> Column:
    """Mean of a decimal column as an exact decimal quotient.

    ``avg`` on a decimal rounds the mean to 6 places; rounding that again
    (say to cents) can differ from rounding the true mean once.  Dividing
    the exact sum by the count keeps 18 places, so a later ``round`` sees
    the true mean.  Null when no value is present.
    """
    c = col(c)
    return F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)"))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """True division that gives null instead of failing on a zero divisor."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over pairs with both values non-null.

    Null when fewer than two pairs exist or either side is constant.  Built
    from covariance and standard deviations so a constant side yields null
    instead of a division error under ANSI mode.
    """
    x, y = col(x).cast("double"), col(y).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def pair_count(x: str | Column, y: str | Column) -> Column:
    """Rows where both columns are non-null."""
    return F.count_if(col(x).isNotNull() & col(y).isNotNull())


def present(c: str | Column) -> Column:
    """Whether a text is there: neither null nor empty after trimming spaces."""
    return holds(F.trim(col(c)) != "")
