"""Nearest neighbours by largest inner product along shifted Hilbert curves.

Vectors are projected to a few dimensions, shifted, and ordered along a Hilbert
curve; every curve uses its own projection and shift.  Each curve is cut into
ranges of near-equal numbers of vectors.  A query is compared with the vectors
of its own range and of the neighbouring ranges on every curve, and the nearest
found on any curve are ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored

CURVES, AXES, BITS = 4, 6, 10
RANGES = 64
BLOCK = 20_000
SAMPLE = 256
NEAREST = 20


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of points with integer coordinates below 2**bits."""
    x = cells.astype(np.int64).T.copy()
    q = 1 << bits - 1
    while q > 1:
        for i in range(len(x)):
            high = x[i] & q != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & q - 1)
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), 1 << bits - 1
    while q > 1:
        flip ^= np.where(x[-1] & q != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | axis >> bit & 1
    return keys


def curve_keys(vectors: np.ndarray, norm: float, curves: int = CURVES) -> np.ndarray:
    """Keys of the vectors on every curve, one column each.

    One more coordinate brings every vector to the same length, which turns
    the largest inner product into the smallest distance.
    """
    unit = vectors / norm
    full = np.column_stack([unit, np.sqrt(np.maximum(0, 1 - (unit * unit).sum(axis=1)))])
    spread, out = 3 / np.sqrt(full.shape[1]), []
    for curve in range(curves):
        draw = np.random.default_rng([29, curve])
        axes = np.linalg.qr(draw.normal(size=(full.shape[1], full.shape[1])))[0][:, :AXES]
        at = (full @ axes / spread + 1) / 2 * 0.75 + draw.uniform(0, 0.25, axes.shape[1])
        out.append(hilbert_keys(np.clip(at * (1 << BITS), 0, (1 << BITS) - 1)))
    return np.column_stack(out)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in column])


def _best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, nearest: int) -> pd.DataFrame:
    """The nearest rows of each query, itself left out; ties go to the smaller id."""
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids, found = rows[order], row_ids[order], []
    for at in range(0, len(queries), 512):
        score = queries[at:at + 512] @ rows.T
        ids = query_ids[at:at + 512]
        score[ids[:, None] == row_ids] = -np.inf
        take = min(nearest, len(rows))
        limit = np.partition(score, len(rows) - take, axis=1)[:, len(rows) - take]
        for i, low in enumerate(limit):
            near = np.flatnonzero((score[i] >= low) & (score[i] > -np.inf))
            near = near[np.argsort(-score[i][near], kind="stable")[:take]]
            found.append(pd.DataFrame({"query_id": ids[i], "vec_id": row_ids[near], "score": score[i][near]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows that take part: finite, not zero, and of the most common length."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", value.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    length = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(F.size("embedding") == (length["n"] if length else 0))


def _range_cuts(keyed: DataFrame) -> list[np.ndarray]:
    """Keys that cut every curve into ``RANGES`` ranges of near-equal numbers of vectors."""
    columns = [f"k{i}" for i in range(CURVES)]
    flat = keyed.select(*(F.col("keys")[i].cast("double").alias(c) for i, c in enumerate(columns)))
    return [np.unique(q) for q in flat.approxQuantile(columns, [i / RANGES for i in range(1, RANGES)], 0.002)]


def _ranges(keys: pd.Series, cuts: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(c, k) for c, k in zip(cuts, np.stack(list(keys)).T)])


def _reach(keyed: DataFrame, cuts: list[np.ndarray], nearest: int, recall: float) -> int:
    """How many neighbouring ranges to search so that ``recall`` of the nearest are met.

    Measured on at most ``SAMPLE`` vectors, compared with every row.
    """
    sample = keyed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    queries, ids = _matrix(sample["embedding"]), sample["vec_id"].to_numpy()
    own = dict(zip(ids, _ranges(sample["keys"], cuts)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = _best(queries, ids, _matrix(batch["embedding"]), batch["vec_id"].to_numpy(), nearest)
                at = dict(zip(batch["vec_id"], _ranges(batch["keys"], cuts)))
                found["apart"] = [int(np.abs(own[q] - at[v]).min()) for q, v in zip(found["query_id"], found["vec_id"])]
                yield found
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    apart = keyed.mapInPandas(run, "query_id long, vec_id long, score double, apart int").withColumn("rank", F.row_number().over(rank))
    counts = sorted(apart.where(F.col("rank") <= nearest).groupBy("apart").count().collect())
    total, met = sum(c for _, c in counts), 0
    for distance, count in counts:
        met += count
        if met >= recall * total:
            return distance
    return 0


def nearest_vectors(vectors: DataFrame, every: int = 20, nearest: int = NEAREST, recall: float = 0.97) -> DataFrame:
    """The ``nearest`` vectors for each row whose vec_id ``every`` divides.

    Returns query_id, rank from 1, vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id, and a query never finds
    rows of its own id.  Null vectors, zero vectors, vectors with null or
    non-finite parts, and those not of the most common length take no part.
    A table without usable vectors gives no rows.  Ranges with many rows or
    queries are dealt to several tasks, so equal vectors don't pile up.
    """
    usable = _usable(vectors)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    norm = usable.agg(F.max(length)).first()[0]
    schema = "query_id long, vec_id long, score double"
    if norm is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(keys=list(curve_keys(_matrix(batch["embedding"]), norm)))
    keyed = stored(usable.mapInPandas(key, "vec_id long, embedding array<double>, keys array<long>"), "curve-keys")
    cuts = _range_cuts(keyed)
    reach = _reach(keyed, cuts, nearest, recall)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch[["vec_id", "embedding"]].assign(ranges=list(_ranges(batch["keys"], cuts)))
    placed = keyed.mapInPandas(place, "vec_id long, embedding array<double>, ranges array<int>")
    rows = placed.select("vec_id", "embedding", F.posexplode("ranges").alias("curve", "range"))
    asked = rows.where(F.col("vec_id") % every == 0).withColumn("range", F.explode(F.sequence(F.col("range") - reach, F.col("range") + reach)))
    blocks = lambda frame, name: frame.groupBy("curve", "range").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = F.broadcast(blocks(rows, "row_blocks").join(blocks(asked, "query_blocks"), ["curve", "range"]))
    deal = lambda frame, own, other, mine, theirs: frame.join(sizes, ["curve", "range"]).withColumn(
        mine, F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")).withColumn(theirs, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
    cell = ["curve", "range", "x", "y"]
    left = deal(rows, "row_blocks", "query_blocks", "x", "y").select(*cell, "vec_id", "embedding", F.lit(False).alias("asks"))
    right = deal(asked, "query_blocks", "row_blocks", "y", "x").select(*cell, "vec_id", "embedding", F.lit(True).alias("asks"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        queries, rows = frame[frame["asks"]], frame[~frame["asks"]]
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(_matrix(queries["embedding"]), queries["vec_id"].to_numpy(), _matrix(rows["embedding"]), rows["vec_id"].to_numpy(), nearest)
    found = left.union(right).groupBy(*cell).applyInPandas(compare, schema)
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
