"""Similarity join on word shingles with signature trees.

Documents with equal shingle sets are one class.  Bands of minimum hashes put
classes that may be similar into one candidate group; inside a group, a tree
over the classes in order of size holds, for each node, the range of set sizes
and the bitmaps of tokens that some or all of its members have.  A traversal of
node pairs drops every pair whose largest possible overlap is too small, and
the pairs left are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import body, filled_id, real_id, stored
from strata.llm.components import connected_components
from strata.llm.text_arrays import chunks, mix, shingle_sets

BANDS, ROWS = 32, 3
BLOCK = 2048
FAN = 8
_DRAWS = np.random.default_rng(7)
_FACTORS = _DRAWS.integers(1, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _DRAWS.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def band_keys(tokens: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of minimum hashes of a set of 32-bit tokens."""
    low = np.full(BANDS * ROWS, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(tokens), 4096):
        np.minimum(low, (tokens[at:at + 4096] * _FACTORS[:, None] + _OFFSETS[:, None]).min(axis=1), out=low)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in low.astype(np.uint64).reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document's shingle set: its size, two hashes of the whole set, band keys and tokens."""
    for batch in batches:
        at = 0
        for run in chunks(batch["body"]):
            rows = []
            for found in shingle_sets(run):
                tokens = (found >> np.uint64(32)).astype("<u4")
                whole = np.array([found.sum(dtype=np.uint64), mix(found ^ np.uint64(5)).sum(dtype=np.uint64)]).view(np.int64)
                rows.append((len(found), *whole.tolist(), band_keys(tokens) if len(found) else [], tokens.tobytes()))
            out = pd.DataFrame(rows, columns=["n_shingles", "sum", "mix", "keys", "tokens"])
            out.insert(0, "doc_id", batch["doc_id"].iloc[at:at + len(run)].to_numpy())
            at += len(run)
            yield out


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Hashed token bitmaps with about two bits for each token of the largest set."""
    width = 1 << min(16, max(6, int(2 * max(map(len, sets)) - 1).bit_length()))
    bits = np.zeros((len(sets), width // 8), dtype=np.uint8)
    for row, tokens in zip(bits, sets):
        marks = np.zeros(width, dtype=np.uint8)
        marks[tokens & np.uint32(width - 1)] = 1
        row[:] = np.packbits(marks)
    return bits.view(np.uint64)


def _possible(sizes_a, sizes_b, all_a, some_a, all_b, some_b, percent: int) -> np.ndarray:
    """Node pairs whose largest possible overlap can still reach the similarity."""
    keep = np.zeros(len(sizes_a), dtype=bool)
    step = max(1, 4_000_000 // all_a.shape[1])
    for at in range(0, len(keep), step):
        part = slice(at, at + step)
        (low_a, high_a), (low_b, high_b) = sizes_a[part].T, sizes_b[part].T
        most = np.minimum(high_a - np.bitwise_count(all_a[part] & ~some_b[part]).sum(axis=1, dtype=np.int64),
                          high_b - np.bitwise_count(all_b[part] & ~some_a[part]).sum(axis=1, dtype=np.int64))
        keep[part] = (100 + percent) * most >= percent * (low_a + low_b)
    return keep


def similar_pairs(sets: list[np.ndarray], percent: int = 75) -> list[tuple[int, int]]:
    """Links that connect all sets reachable over pairs of the given similarity.

    A pair is skipped only when earlier links already connect it.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    sizes = np.array([[len(s)] * 2 for s in sets])
    bits = _bitmaps(sets)
    levels = [(sizes, bits, bits)]
    while len(levels[-1][0]) > 1:
        sizes, every, some = levels[-1]
        first = np.arange(0, len(sizes), FAN)
        levels.append((np.stack([np.minimum.reduceat(sizes[:, 0], first), np.maximum.reduceat(sizes[:, 1], first)], axis=1),
                       np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(some, first)))
    a = b = np.zeros(1, dtype=np.int64)
    for sizes, every, some in levels[-2::-1]:
        children = np.arange(FAN)
        a = (a[:, None, None] * FAN + children[:, None] + 0 * children).ravel()
        b = (b[:, None, None] * FAN + children + 0 * children[:, None]).ravel()
        real = (a <= b) & (b < len(sizes))
        a, b = a[real], b[real]
        keep = np.concatenate([_possible(sizes[x], sizes[y], every[x], some[x], every[y], some[y], percent)
                               for x, y in ((a[i:i + 100_000], b[i:i + 100_000]) for i in range(0, len(a), 100_000))])
        a, b = a[keep], b[keep]
    group, links = np.arange(len(sets)), []
    apart = a < b
    a, b = a[apart], b[apart]
    by = np.argsort(a, kind="stable")
    a, b = a[by], b[by]
    for i, at in zip(*np.unique(a, return_index=True)):
        for j in b[at:np.searchsorted(a, i, side="right")]:
            if group[i] == group[j]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                group[group == group[j]] = group[i]
                links.append((int(order[i]), int(order[j])))
    return links


def _join(percent: int):
    """Compare the sets of each candidate group; rows of a group arrive together."""
    def links(frames: list[pd.DataFrame]) -> pd.DataFrame:
        frame = pd.concat(frames)
        sets = [np.unique(np.frombuffer(t, dtype="<u4")) for t in frame["tokens"]]
        nodes = frame["node"].to_numpy()
        pairs = similar_pairs(sets, percent) if len(sets) > 1 else []
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in pairs], columns=["a", "b"], dtype="int64")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, held = None, []
        for batch in batches:
            done = []
            for key, part in batch.groupby(["component", "x", "y"], sort=False):
                if key != group and held:
                    done.append(links(held))
                    held = []
                group = key
                held.append(part)
            if done:
                yield pd.concat(done)
        if held:
            yield links(held)
    return run


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their shingles.

    Shingles are five lower-case words; two documents link at ``percent`` per
    cent or more.  Returns doc_id, n_shingles and component_id, the smallest
    doc_id reachable over links.  Documents without words, or with null text,
    link with nothing, nor do rows without a doc_id; rows that share a doc_id
    count as linked.  An empty table gives no rows.  Candidate groups of more
    than ``BLOCK`` classes are compared slice by slice, so that none has to fit
    into one task.  A link at exactly 75 % escapes all bands once in 40 million.
    """
    sets = stored(docs.select(filled_id(), body().alias("body")).mapInPandas(
        _describe, "doc_id long, n_shingles long, sum long, mix long, keys array<long>, tokens binary").withColumn("doc_id", real_id()), "shingle-sets")
    same = ["n_shingles", "sum", "mix"]
    classes = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"))
    members = stored(sets.select("doc_id", *same, "keys").join(classes, same, "left").select(
        "doc_id", "n_shingles", "node", F.when(F.col("doc_id") == F.col("node"), F.col("keys")).alias("keys")), "shingle-classes")
    keys = members.select("node", F.explode("keys").alias("key"))
    firsts = keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b <> last").select("key", "b")
    groups = connected_components(keys.join(firsts, "key").select(F.col("node").alias("a"), "b"))
    slices = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("slices"))
    own, other = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int"), F.col("other")
    dealt = groups.join(slices, "component").withColumn("other", F.explode(F.expr("sequence(0, slices - 1)"))).select(
        "node", "component", F.least(own, other).alias("x"), F.greatest(own, other).alias("y"))
    tokens = sets.select(F.col("doc_id").alias("node"), "tokens").join(dealt.hint("merge"), "node")
    place = ["component", "x", "y"]
    links = tokens.repartition(*place).sortWithinPartitions(*place).mapInPandas(_join(percent), "a long, b long")
    found = connected_components(links)
    return members.join(found, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
