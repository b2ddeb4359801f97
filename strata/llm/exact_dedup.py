"""Exact duplicates through an extendible-hash index on shared files.

Texts are keyed by a 64-bit hash.  A directory over the leading bits of the
key doubles until no bucket is overfull, so buckets hold near-equal numbers of
keys however the keys fall.  Each bucket is a range of keys with one owner
task, which chains texts of equal key and compares their bytes.  The index is
written to the shared folder; documents then look up their text's entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import SPACE, body, filled_id, real_id, stored

MAX_DEPTH = 16
BUCKET_KEYS = 4_000


def normalised(column: str = "text") -> Column:
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(body(column), SPACE, " ")


def grow_directory(counts: np.ndarray, capacity: int = BUCKET_KEYS) -> np.ndarray:
    """Bucket of each leading-bit pattern, after splitting every overfull bucket.

    ``counts`` has the number of keys for each pattern of ``log2(len(counts))``
    leading bits.  The directory starts with one entry; an overfull bucket
    whose depth is the directory's doubles the directory, then splits in two.
    """
    most = len(counts).bit_length() - 1
    sums = np.concatenate([[0], np.cumsum(counts)])
    depth, directory, depths = 0, [0], [0]
    pending = [(0, 0)]
    while pending:
        bucket, start = pending.pop()
        local = depths[bucket]
        if local == most or sums[start + (1 << most - local)] - sums[start] <= capacity:
            continue
        if local == depth:
            directory, depth = [b for b in directory for _ in (0, 1)], depth + 1
        depths[bucket] = local + 1
        depths.append(local + 1)
        middle = start + (1 << most - local - 1)
        for entry in range(middle >> most - depth, start + (1 << most - local) >> most - depth):
            directory[entry] = len(depths) - 1
        pending += [(bucket, start), (len(depths) - 1, middle)]
    return np.repeat(np.array(directory, dtype=np.int32), 1 << most - depth)


def _gather(directory: np.ndarray):
    """Combine equal texts of each batch, so that copies travel once per batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.groupby(["key", "body"], sort=False)["doc_id"].agg(keep_id="min", copies="size").reset_index()
            prefix = texts["key"].to_numpy().view(np.uint64) >> np.uint64(64 - MAX_DEPTH)
            texts["bucket"] = directory[prefix.astype(np.int64)]
            yield texts[["bucket", "key", "body", "keep_id", "copies"]]
    return run


def _chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Entries of the index from texts sorted by key; only one key's chain is held."""
    key, chain = None, []
    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if row.key != key:
                done += chain
                key, chain = row.key, []
            for entry in chain:
                if entry[2] == row.body:
                    entry[3] = min(entry[3], row.keep_id)
                    entry[4] += row.copies
                    break
            else:
                chain.append([row.bucket, row.key, row.body, row.keep_id, row.copies])
        yield _entries(done)
    yield _entries(chain)


def _entries(rows: list[list]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["bucket", "key", "body", "keep_id", "group_size"])


def build_index(docs: DataFrame) -> DataFrame:
    """The index of all distinct texts: bucket, key, text_sha256, keep_id, group_size."""
    texts = docs.select(filled_id(), normalised().alias("body")).withColumn("key", F.xxhash64("body"))
    prefix = F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int").alias("prefix")
    counts = np.zeros(1 << MAX_DEPTH, dtype=np.int64)
    for row in texts.select("key").distinct().groupBy(prefix).count().collect():
        counts[row["prefix"]] = row["count"]
    # Beyond what the deepest directory spreads, buckets grow; their owners stream them from sorted files.
    directory = grow_directory(counts, max(BUCKET_KEYS, int(counts.sum()) >> MAX_DEPTH - 2))
    gathered = texts.mapInPandas(_gather(directory), "bucket int, key long, body string, keep_id long, copies long")
    owned = gathered.repartitionById(int(directory.max()) + 1, "bucket")
    entries = owned.sortWithinPartitions("key").mapInPandas(_chain, "bucket int, key long, body string, keep_id long, group_size long")
    return stored(entries.select("bucket", "key", F.sha2("body", 256).alias("text_sha256"), real_id("keep_id"), "group_size"), "text-index")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which document stays for every text, one row per input row.

    Texts are equal when they are identical after white space is normalised;
    null counts as empty.  The smallest doc_id of equal texts stays (null only
    where no other id exists), and rows that repeat its doc_id are kept with
    it.  Returns doc_id, keep_id, group_size, kept and text_sha256.  An empty
    table gives no rows; other columns of ``docs`` are ignored.
    """
    index = build_index(docs).drop("bucket")
    members = docs.select("doc_id", normalised().alias("body")).select("doc_id", F.xxhash64("body").alias("key"), F.sha2("body", 256).alias("text_sha256"))
    return members.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
