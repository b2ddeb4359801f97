"""Exact nearest neighbours in a few dimensions.

Space is cut into cells of about equally many points.  A search in a point's own
cell bounds how far its neighbours can be, and only cells within that
distance are searched; all others are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import measured

SAMPLE = 100_000
CELL_POINTS = 256
BLOCK = 2_000_000


def cut_space(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Halve the sample ``depth`` times at the median of its widest dimension.

    Returns each cut's dimension and value; the cuts of node i are nodes 2i + 1 and 2i + 2.
    """
    dims, cuts, groups = [], [], [sample]
    for _ in range(depth):
        halves = []
        for group in groups:
            dim = int(np.argmax(np.ptp(group, axis=0))) if len(group) else 0
            cut = float(np.median(group[:, dim])) if len(group) else 0.0
            dims.append(dim)
            cuts.append(cut)
            above = group[:, dim] > cut
            halves += [group[~above], group[above]]
        groups = halves
    return np.array(dims, dtype=int), np.array(cuts)


def find_cell(points: np.ndarray, dims: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The cell of each point."""
    node, rows = np.zeros(len(points), dtype=np.int64), np.arange(len(points))
    for _ in range((len(dims) + 1).bit_length() - 1):
        node = 2 * node + 1 + (points[rows, dims[node]] > cuts[node])
    return node - len(dims)


def distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of every query to every point, added up in a fixed order."""
    total = np.zeros((len(queries), len(points)))
    for dim in range(points.shape[1]):
        total += (queries[:, None, dim] - points[None, :, dim]) ** 2
    return np.sqrt(total)


def _blocks(queries: np.ndarray, points: int) -> Iterator[slice]:
    step = max(1, BLOCK // max(points, 1))
    return (slice(at, at + step) for at in range(0, len(queries), step))


def nearest(points: DataFrame, name: str, measures: Sequence[str], k: int) -> DataFrame:
    """The ``k`` nearest other points of every point, exactly.

    ``points`` has one row per ``name``, with non-null ``measures``.  Returns
    name, rank (from 1), other and distance; ties go to the smaller name.
    Points at the same place are searched for once, and no more of them than can be
    anyone's neighbours are compared.  The cuts come from a sample of at most ``SAMPLE``
    points, which shapes the cells but not the result.
    """
    measures, place = list(measures), Window.partitionBy(*measures).orderBy(name)
    points = measured(points.select(name, *measures), "neighbour-points")
    spots = points.withColumn("_place", F.row_number().over(place)).where(F.col("_place") <= k + 1)
    count = points.count()
    sample = points.orderBy(F.xxhash64(name)).limit(SAMPLE).toPandas()[measures].to_numpy(float)
    depth = max(0, min(int(np.ceil(np.log2(max(count, 1) / CELL_POINTS))), int(np.log2(SAMPLE / 16))))
    dims, cuts = cut_space(sample, depth)

    def place_points(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(cell=find_cell(frame[measures].to_numpy(float), dims, cuts))
    typed = ", ".join(f"`{m}` double" for m in measures)
    placed = measured(spots.withColumnRenamed(name, "other").mapInPandas(place_points, f"other string, {typed}, _place int, cell long"),
                      "neighbour-cells")
    boxes = placed.groupBy("cell").agg(*(F.min(m).alias(f"low{i}") for i, m in enumerate(measures)),
                                       *(F.max(m).alias(f"high{i}") for i, m in enumerate(measures))).toPandas()
    cells, low, high = boxes["cell"].to_numpy(), *(boxes.filter(like=side).to_numpy(float) for side in ("low", "high"))

    def reach(frame: pd.DataFrame) -> pd.DataFrame:
        """Each place with every cell that can hold one of its nearest points."""
        found, own = [], frame[measures].to_numpy(float)
        spots = frame[frame["_place"] == 1]
        queries = spots[measures].to_numpy(float)
        for part in _blocks(queries, max(len(own), len(cells) * len(measures))):
            bound = np.full(len(queries[part]), np.inf)
            if len(own) > k:
                bound = np.partition(distances(queries[part], own), k, axis=1)[:, k]
            gap = np.maximum(0, np.maximum(low[None] - queries[part][:, None], queries[part][:, None] - high[None]))
            near = np.sqrt((gap ** 2).sum(axis=2)) * (1 - 1e-9) <= bound[:, None]
            query, cell = np.nonzero(near)
            found.append(spots[measures].iloc[part].iloc[query].assign(cell=cells[cell]))
        return pd.concat(found) if found else frame.head(0)[[*measures, "cell"]]

    def search(queries: pd.DataFrame, frame: pd.DataFrame) -> pd.DataFrame:
        """The nearest points of one cell to each place that reaches it."""
        frame = frame.sort_values("other")
        own, others, at = frame[measures].to_numpy(float), frame["other"].to_numpy(), queries[measures].to_numpy(float)
        found = []
        for part in _blocks(at, len(own)):
            apart = distances(at[part], own)
            first = np.argsort(apart, axis=1, kind="stable")[:, :k + 1]
            rows = queries[measures].iloc[part]
            rows = rows.iloc[np.repeat(np.arange(len(rows)), first.shape[1])]
            found.append(rows.assign(other=others[first.ravel()], distance=np.take_along_axis(apart, first, 1).ravel()))
        return pd.concat(found) if found else pd.DataFrame(columns=[*measures, "other", "distance"])
    wanted = placed.groupBy("cell").applyInPandas(reach, f"{typed}, cell long")
    found = wanted.groupBy("cell").cogroup(placed.groupBy("cell")).applyInPandas(search, f"{typed}, other string, distance double")
    near = Window.partitionBy(*measures).orderBy("distance", "other")
    best = found.withColumn("_near", F.row_number().over(near)).where(F.col("_near") <= k + 1).drop("_near")
    ranked = F.row_number().over(Window.partitionBy(name).orderBy("distance", "other"))
    return (points.join(best, measures).where(F.col("other") != F.col(name)).withColumn("rank", ranked)
            .where(F.col("rank") <= k).select(name, "rank", "other", "distance"))
