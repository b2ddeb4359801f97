"""Importance resampling: draw the documents that resemble a target collection.

Words fall into hashed buckets, and each bucket's gain tells how much more
often the target uses it.  A document's weight is the sum of gains over its
words.  It is computed bit by bit: the document's bucket counts and all gains are
held as planes of one bit per bucket, and the ones two planes share, times both
planes' powers of two, add up to the exact weight.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import body, stored

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SLICE = 256


def feature_buckets(data: bytes, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest`` words."""
    words = WORD.findall(data.translate(LOWER))
    runs = words
    for n in range(2, longest + 1):
        runs = runs + [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)]
    return len(words), np.fromiter(map(zlib.crc32, runs), dtype=np.int64, count=len(runs)) % buckets


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit b of all values as row b, packed into 64-bit numbers."""
    ones = (values >> np.arange(bits)[:, None]) & 1
    packed = np.packbits(ones.astype(bool), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Planes of the gains in two's complement, and what a one in each is worth."""
    bits = int(np.abs(gains).max(initial=0)).bit_length() + 1
    worth = 1 << np.arange(bits)
    worth[-1] = -worth[-1]
    return bit_planes(gains, bits), worth


def weigh(found: np.ndarray, planes: np.ndarray, worth: np.ndarray, buckets: int) -> int:
    """Sum of the gains of the buckets found, each as often as it occurs."""
    if not len(found):
        return 0
    counts = np.bincount(found, minlength=buckets)
    own = bit_planes(counts, int(counts.max()).bit_length())
    shared = np.bitwise_count(own[:, None, :] & planes).sum(axis=2, dtype=np.int64)
    return int((1 << np.arange(len(own))) @ shared @ worth)


def _texts(table: DataFrame, *columns: str) -> DataFrame:
    return table.select(*columns, body().cast("binary").alias("body"))


def bucket_counts(table: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                for data in batch["body"].slice(at, SLICE).to_pylist():
                    counts += np.bincount(feature_buckets(data, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": used.astype(np.int32), "n": counts[used]})
    counts = np.zeros(buckets, dtype=np.int64)
    for row in _texts(table).mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's share in the target to its share in the source, rounded down."""
    buckets, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (all_source + buckets) / ((s + 1.0) * (all_target + buckets))))
        for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""
    buckets = len(gains)
    planes, worth = gain_planes(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                rows, made = batch.slice(at, SLICE), []
                for data in rows["body"].to_pylist():
                    words, found = feature_buckets(data, longest, buckets)
                    made.append((words, len(found), weigh(found, planes, worth, buckets)))
                columns = np.array(made, dtype=np.int64).T
                yield pa.record_batch([rows["doc_id"], *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"])
    texts = _texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), "doc_id")
    return texts.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def number_rows(table: DataFrame, *order) -> DataFrame:
    """Add ``place``, each row's position (from 1) in the order, without one task that sees all rows.

    Rows are stored in ranges of the order; places count on from the sizes of earlier ranges.
    """
    ranges = stored(table.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "numbered-ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.withColumn("place", inside).join(before, "range").withColumn("place", F.col("place") + F.col("before")).drop("range", "before")


def resample(docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest: int = 1, least_words: int = 20,
             percent: int = 10, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents, likelier the more their words resemble the target's.

    Returns doc_id, n_features, weight, score and rank of every document.  The
    score adds Gumbel noise, drawn from the seed and doc_id, to the weight, so the highest
    scores are a draw without replacement by weight.  Documents with fewer than
    ``least_words`` words aren't drawn and have no rank.  Null text counts as
    empty (weight 0), as do null target texts.  Ties go to the smaller doc_id, rows without one last.
    Repeated rows are documents of their own; an empty table gives no rows.
    Only the counts of the ``buckets`` are gathered.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 2**32)))
    scored = stored(weigh_documents(docs, gains, longest).withColumn("score", F.col("weight") + noise)
                    .withColumn("eligible", F.col("n_words") >= least_words), "resampling-scores")
    drawn = scored.where("eligible").count() * percent // 100
    placed = number_rows(scored, F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id"))
    rank = F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place")).cast("long")
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
