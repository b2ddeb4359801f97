"""Repeatable random draws for generated test tables.

Every draw is a hash of ``(seed, name, row id)``, so a generated row depends
only on its id and the parameters -- never on how Spark partitions the
``spark.range`` it starts from.  ``rand(seed)`` would not have that property.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = 9007199254740992  # 2**53: doubles represent every integer below it


def uniform(seed: int, name: str, row_id: str | Column = "id") -> Column:
    """A double in [0, 1) drawn independently per (seed, name, row)."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    h = F.xxhash64(F.lit(int(seed)), F.lit(name), rid)
    return F.pmod(h, F.lit(_TWO_53)).cast("double") / float(_TWO_53)


def between(seed: int, name: str, lo: float, hi: float, row_id="id") -> Column:
    """A double uniform in [lo, hi)."""
    return F.lit(float(lo)) + uniform(seed, name, row_id) * float(hi - lo)


def integer(seed: int, name: str, lo: int, hi: int, row_id="id") -> Column:
    """An integer uniform in [lo, hi], both ends included (``int`` when both
    ends fit in 32 bits, else ``bigint``)."""
    span = int(hi) - int(lo) + 1
    fits = -(2 ** 31) <= int(lo) and int(hi) < 2 ** 31
    return (F.lit(int(lo)) + F.floor(uniform(seed, name, row_id) * span)).cast("int" if fits else "bigint")


def choice(seed: int, name: str, values: Sequence, row_id="id") -> Column:
    """One of ``values`` with equal probability."""
    idx = integer(seed, name, 1, len(values), row_id)
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def uuid4(seed: int, name: str, row_id="id") -> Column:
    """A version-4 style UUID string from two 64-bit hashes."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    hi = F.lpad(F.lower(F.hex(F.xxhash64(F.lit(int(seed)), F.lit(name), F.lit("hi"), rid))), 16, "0")
    lo = F.lpad(F.lower(F.hex(F.xxhash64(F.lit(int(seed)), F.lit(name), F.lit("lo"), rid))), 16, "0")
    return F.concat_ws(
        "-",
        F.substring(hi, 1, 8),
        F.substring(hi, 9, 4),
        F.concat(F.lit("4"), F.substring(hi, 14, 3)),
        F.concat(F.element_at(F.array(*[F.lit(x) for x in "89ab"]),
                              (F.conv(F.substring(lo, 1, 1), 16, 10).cast("int") % 4) + 1),
                 F.substring(lo, 2, 3)),
        F.substring(lo, 5, 12),
    )
