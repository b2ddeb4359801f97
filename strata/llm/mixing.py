"""Mix sources to target weights by fitting word budgets with subset sums.

Each source gets a budget of words.  Whole passes over the source cover most
of it; for the rest, documents are counted by exact length, a proportional
share of every length is taken, and a bounded knapsack over the lengths left
closes the remaining gap.  Seeded hashes then pick the documents of each length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import WORD, body, stored

SLICES = 64
GAP = 1 << 16
RETRIES = 16


def word_targets(sizes: Sequence[int], weights: Sequence[float], repeat: float = 3.0) -> list[float]:
    """Share the sum of ``sizes`` by weight; no target passes ``repeat`` times its size.

    What a capped source gives up is shared by weight among the others.
    """
    left, open_weight = float(sum(sizes)), float(sum(weights))
    targets = [0.0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i]):
        targets[i] = min(repeat * sizes[i], left * weights[i] / open_weight if open_weight else 0.0)
        left -= targets[i]
        open_weight -= weights[i]
    return targets


def _set_bits(number: int) -> np.ndarray:
    """Places of the bits that are set."""
    data = np.frombuffer(number.to_bytes(number.bit_length() // 8 + 1, "little"), dtype=np.uint8)
    at = np.flatnonzero(data)
    place, bit = np.nonzero(np.unpackbits(data[at, None], axis=1, bitorder="little"))
    return at[place] * 8 + bit


def _fill(lengths: np.ndarray, counts: np.ndarray, gap: int) -> np.ndarray:
    """How many documents of each length come nearest to ``gap`` words from below.

    A bounded knapsack: bit n of ``reach`` tells whether some choice has n words,
    and ``step`` holds the step that first reached n.  Walking back from the best
    number gives the choice.
    """
    reach, used, mask = 1, [], (1 << (gap + 1)) - 1
    step = np.zeros(gap + 1, dtype=np.int32)
    for i in np.argsort(lengths, kind="stable"):
        length, chunk = int(lengths[i]), 1
        left = min(int(counts[i]), gap // length) if length else 0
        while left and not reach >> gap & 1:
            use = min(chunk, left)
            used.append((i, use))
            new = reach << (use * length) & mask & ~reach
            step[_set_bits(new)] = len(used)
            reach |= new
            left, chunk = left - use, chunk * 2
    taken, at = np.zeros_like(counts), reach.bit_length() - 1
    while at:
        i, use = used[step[at] - 1]
        taken[i] += use
        at -= use * int(lengths[i])
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that the words come nearest to ``budget``.

    Takes a proportional share of every length, fills greedily from the longest
    down to a gap of ``GAP`` words or twice the longest length, and closes the
    gap by a knapsack over the lengths left.  While words are missing, up to
    ``RETRIES`` documents are put back to give the knapsack more room.
    """
    total = int((lengths * counts).sum())
    if total <= budget or not len(lengths):
        return counts.copy()
    taken = np.floor(counts * (budget / total)).astype(np.int64)
    gap, window = budget - int((lengths * taken).sum()), max(GAP, 2 * int(lengths.max()))
    for i in np.argsort(-lengths, kind="stable"):
        if gap <= window:
            break
        more = min(int(counts[i] - taken[i]), max(0, (gap - window // 2) // int(lengths[i])))
        taken[i] += more
        gap -= more * int(lengths[i])
    best = None
    for _ in range(RETRIES):
        found = taken + _fill(lengths, counts - taken, gap)
        missing = budget - int((lengths * found).sum())
        if best is None or missing < best[0]:
            best = missing, found
        if not missing or not taken.any():
            break
        back = int(np.argmax(taken))
        taken[back] -= 1
        gap += int(lengths[back])
    return best[1]


def _fit_source(frame: pd.DataFrame) -> pd.DataFrame:
    """Extra documents to take from each length and hash slice of one source."""
    frame = frame.sort_values(["size", "slice"], ignore_index=True)
    lengths, first = np.unique(frame["size"].to_numpy(), return_index=True)
    counts = np.add.reduceat(frame["n"].to_numpy(), first)
    want = fit_budget(lengths, counts, int(frame["budget"].iloc[0]))
    start = frame.groupby("size")["n"].cumsum() - frame["n"]
    per_row = np.repeat(want, np.diff(np.append(first, len(frame))))
    frame["take"] = np.clip(per_row - start, 0, frame["n"]).astype("int64")
    return frame[["source", "size", "slice", "take"]]


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), repeat: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document a mix with the given source weights takes.

    Sources in code-point order, null last, weigh ``weights`` in turn.  Returns
    doc_id, size (words), source_size, target and taken; ``taken`` is the size
    times the passes that include the document, at most ``repeat``.  Documents
    without words, or with null text, have size 0 and give nothing.  Equal
    rows are separate documents; an empty table gives no rows.  One row per
    source is gathered to set the targets.
    """
    known = F.col("source").isNotNull()
    items = stored(docs.select(
        "doc_id", "source", F.regexp_count(body(), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    ).withColumn("slice", F.pmod("draw", F.lit(SLICES)).cast("int")), "mix-items")
    counts = stored(items.groupBy("source", "size", "slice").agg(F.count("*").alias("n")), "mix-counts")
    sources = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")).orderBy(~known, "source").collect()
    sizes = [r["source_size"] for r in sources]
    targets = word_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], repeat) if sizes else []
    plan = []
    for row, target in zip(sources, targets):
        passes = min(repeat, int(target // row["source_size"])) if row["source_size"] else 0
        budget = 0 if passes == repeat else round(target - passes * row["source_size"])
        plan.append((row["source"], row["source_size"], float(target), passes, budget))
    plan = F.broadcast(docs.sparkSession.createDataFrame(plan, "source string, source_size long, target double, passes int, budget long"))
    same = lambda left, right, *names: [left[n].eqNullSafe(right[n]) for n in names]
    budgets = counts.join(plan, same(counts, plan, "source")).where("budget > 0").select(counts["source"], "size", "slice", "n", "budget")
    extra = budgets.groupBy("source").applyInPandas(_fit_source, "source string, size long, slice int, take long").where("take > 0")
    order = Window.partitionBy("source", "size", "slice").orderBy("draw", "doc_id")
    ranked = items.withColumn("place", F.row_number().over(order))
    return ranked.join(extra, same(ranked, extra, "source", "size", "slice"), "left").join(plan, same(ranked, plan, "source")).select(
        "doc_id", ranked["size"], "source_size", "target",
        (ranked["size"] * (F.col("passes") + (F.col("place") <= F.coalesce("take", F.lit(0))).cast("int"))).cast("long").alias("taken"))
