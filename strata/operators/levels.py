"""Bounded running level: a per-key running sum clamped after every step.

``level_i = min(hi, max(lo, level_{i-1} + change_i))`` is sequential, and a
clamped window sum gives the wrong answer (from 120, changes -100 and +10
give 80 and 90, not 80 and 80).  But each step is a function of the form
``x -> clamp(x + a, l, h)`` and such functions compose into one of the same
form::

    clamp(clamp(x + a1, l1, h1) + a2, lo, hi)
        = clamp(x + a1 + a2, clamp(l1 + a2, lo, hi), clamp(h1 + a2, lo, hi))

so the work splits like a parallel prefix scan, and no key's full history is
ever held by one task:

1. rows are cut into time chunks per key; each chunk folds its steps into
   one ``(a, l, h)`` triple;
2. per key, the chunk triples (one row per chunk) are chained in time order
   to give each chunk's starting level;
3. each chunk replays its rows from that start to emit every row's level.

Steps 1 and 3 hash-partition rows by (key, chunk), sort within partitions,
and stream each partition through one Pandas function over Arrow batches
(``mapInPandas``), carrying the fold across batch boundaries; the per-row
fold is a plain loop.  Only step 2 sees one row per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _clamp(x: float, lo: float, hi: float) -> float:
    return hi if x > hi else (lo if x < lo else x)


def bounded_running_level(flows: DataFrame, key: str = "rig_name", time_col: str = "flow_time",
                          id_col: str = "flow_id", change_col: str = "change_feet",
                          start: float = 120.0, lo: float = 80.0, hi: float = 450.0,
                          chunk_hours: float = 24.0) -> DataFrame:
    """Level after every row, per ``key``, in ``(time_col, id_col)`` order.

    The level starts at ``start``; a null change leaves it unchanged.
    ``chunk_hours`` sets the time span that one task replays at a time.
    """
    chunk_us = int(chunk_hours * 3_600_000_000)
    rows = (flows.select(id_col, key, time_col, change_col)
            .withColumn("_chunk", F.floor(F.unix_micros(time_col) / F.lit(chunk_us)).cast("long")))
    ordered = [key, "_chunk", time_col, id_col]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = {key: [], "_chunk": [], "_a": [], "_l": [], "_h": []}
        cur = None
        a = l = h = 0.0
        for pdf in batches:
            for k, c, d in zip(pdf[key].tolist(), pdf["_chunk"].tolist(), pdf[change_col].tolist()):
                if (k, c) != cur:
                    if cur is not None:
                        for name, v in zip(out, (*cur, a, l, h)):
                            out[name].append(v)
                    cur, a, l, h = (k, c), 0.0, -math.inf, math.inf
                if d is not None and not math.isnan(d):
                    a += d
                    l = _clamp(l + d, lo, hi)
                    h = _clamp(h + d, lo, hi)
        if cur is not None:
            for name, v in zip(out, (*cur, a, l, h)):
                out[name].append(v)
        yield pd.DataFrame(out)

    summaries = (rows.repartition(key, "_chunk").sortWithinPartitions(*ordered)
                 .mapInPandas(summarize, f"{key} string, _chunk long, _a double, _l double, _h double"))

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = {key: [], "_chunk": [], "_start": []}
        cur, level = None, float(start)
        for pdf in batches:
            for k, c, a, l, h in zip(pdf[key].tolist(), pdf["_chunk"].tolist(), pdf["_a"].tolist(),
                                     pdf["_l"].tolist(), pdf["_h"].tolist()):
                if k != cur:
                    cur, level = k, float(start)
                out[key].append(k)
                out["_chunk"].append(c)
                out["_start"].append(level)
                level = _clamp(level + a, l, h)
        yield pd.DataFrame(out)

    starts = (summaries.repartition(key).sortWithinPartitions(key, "_chunk")
              .mapInPandas(chain, f"{key} string, _chunk long, _start double"))

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur, level = None, 0.0
        for pdf in batches:
            levels = []
            for k, c, s, d in zip(pdf[key].tolist(), pdf["_chunk"].tolist(), pdf["_start"].tolist(),
                                  pdf[change_col].tolist()):
                if (k, c) != cur:
                    cur, level = (k, c), s
                if d is not None and not math.isnan(d):
                    level = _clamp(level + d, lo, hi)
                levels.append(level)
            res = pdf[[id_col, key, time_col, change_col]].copy()
            res["level"] = levels
            yield res

    schema = f"{id_col} long, {key} string, {time_col} timestamp, {change_col} double, level double"
    return (rows.join(starts, [key, "_chunk"])
            .repartition(key, "_chunk").sortWithinPartitions(*ordered)
            .mapInPandas(replay, schema))
