"""Minimax contiguous partition of documents into shards of near-equal bytes.

Groups of equal texts are atomic.  They are ordered by the hash of their text,
and the ordered sequence is cut into at most ``shards`` runs so that the
largest run is as small as possible.  A capacity is feasible when greedy
filling needs no more than ``shards`` runs; a search over capacities finds the
smallest feasible one.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import body, stored

PARTS = 256
TRIALS = 15


def _next_cuts(ends: DataFrame, starts: list[int], capacities: list[int], total: int, largest: int) -> list[int]:
    """For each capacity, the last group end that one shard from ``start`` reaches.

    It lies less than one largest group before the limit, or before the last end.
    """
    end, wanted, reach = F.col("end_bytes"), [], F.lit(False)
    for i, (start, capacity) in enumerate(zip(starts, capacities)):
        limit = min(start + capacity, total)
        inside = (end <= limit) & (end > limit - largest)
        reach = reach | inside
        wanted.append(F.max(F.when(inside, end)).alias(f"c{i}"))
    found = ends.where(reach).agg(*wanted).first()
    return [start if cut is None else cut for start, cut in zip(starts, found)]


def smallest_capacity(ends: DataFrame, shards: int, total: int, largest: int) -> list[int]:
    """Cut positions (bytes) of the partition with the smallest feasible capacity.

    ``ends`` holds the running byte total at the end of each group.  Each step
    of the search checks ``TRIALS`` capacities at once, so that the table of
    group ends is read ``shards`` times for every factor of sixteen.
    """
    low = max(largest, -(-total // shards))
    high, best = -(-total // shards) + largest, None
    while best is None or low < high:
        span = high - low
        trials = sorted({low + span * i // (TRIALS + 1) for i in range(TRIALS + 1)} | ({high} if best is None else set()))
        cuts = [[0] for _ in trials]
        for _ in range(shards):
            for path, cut in zip(cuts, _next_cuts(ends, [p[-1] for p in cuts], trials, total, largest)):
                path.append(cut)
        fits = [i for i, path in enumerate(cuts) if path[-1] == total]
        if fits:
            first = fits[0]
            high, best = trials[first], cuts[first][1:-1]
            low = trials[first - 1] + 1 if first else high
        else:
            low = trials[-1] + 1
    return best


def minimax_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Assign every document a shard and a gapless slot in it.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, shard
    and slot.  Null text counts as empty; equal texts, null and empty among
    them, share a shard.  An empty table gives no rows; with fewer groups than
    shards the last shards stay empty.  Other columns of ``docs`` are ignored.
    Groups are counted in ``PARTS`` parts each, so that one very large group
    never meets in one task.
    """
    text = body()
    digest = F.sha2(text, 256)
    items = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        digest.alias("text_hash"), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"),
    ), "shard-items")
    slice_ = F.conv(F.substring("text_hash", 1, 3), 16, 10).cast("int")
    parts = items.groupBy("text_hash", "part").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).withColumn("slice", slice_)
    order = Window.partitionBy("slice").orderBy("text_hash", "part")
    running = parts.select(
        "*", F.sum("n").over(order).alias("rows_in"), F.sum("bytes").over(order).alias("bytes_in"),
        (F.lead("text_hash").over(order).eqNullSafe(F.col("text_hash"))).alias("continues"),
    )
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("slice").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes")).select(
        "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
    )
    placed = stored(running.join(F.broadcast(offsets), "slice").select(
        "text_hash", "part", "n", "continues", (F.col("rows_before") + F.col("rows_in")).alias("end_rows"),
        (F.col("bytes_before") + F.col("bytes_in")).alias("end_bytes"),
    ), "shard-groups")
    ends = placed.where(~F.col("continues")).select("end_bytes", "end_rows")
    total = placed.agg(F.max("end_bytes")).first()[0]
    cuts = []
    if total is not None:
        largest = parts.groupBy("text_hash").agg(F.sum("bytes").alias("bytes")).agg(F.max("bytes")).first()[0]
        cuts = sorted({c for c in smallest_capacity(ends, shards, total, largest) if c < total})
    starts = {r["end_bytes"]: r["end_rows"] for r in ends.where(F.col("end_bytes").isin(cuts)).collect()} if cuts else {}
    shard, first_row = F.lit(0), F.lit(0).cast("long")
    for cut in cuts:
        beyond = F.col("end_bytes") > cut
        shard = shard + beyond.cast("int")
        first_row = F.when(beyond, F.lit(starts[cut])).otherwise(first_row)
    begin = placed.select("text_hash", "part", shard.alias("shard"), (F.col("end_rows") - F.col("n") - first_row).alias("begin"))
    within = Window.partitionBy("text_hash", "part").orderBy("doc_id")
    return items.withColumn("place", F.row_number().over(within) - 1).join(begin, ["text_hash", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("place")).cast("long").alias("slot"))
