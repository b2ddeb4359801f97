"""Remove passages that documents repeat from earlier documents.

Each window of ``WINDOW`` bytes has an anchor, the sequence of ``GRAM`` bytes in
it with the smallest hash, so equal windows have equal anchors.  Only anchors
found in several documents matter.  The text around them is lined up at the
anchor and sorted column by column from the right: every round puts one more
byte before each string and updates the order of all strings and the common
prefixes of neighbours.  Windows whose common prefix is long enough are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import body, stored
from strata.llm.text_arrays import byte_hashes, chunks, mix

WINDOW, GRAM = 50, 16
REACH = WINDOW - GRAM  # starts of windows before their anchor
OWNERS, OWNED_BYTES = 256, 1 << 27
PART = 40  # bits for places in one text; texts that share a doc_id follow one another
_PLACE = np.uint64(2**30 - 1)


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows inside the texts.

    Returns the joined bytes, and for each anchor its text, hash, place, and
    the first and last start of the windows it stands for, all within the
    joined bytes.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    lengths = np.array([len(t) for t in texts])
    none = np.zeros(0, dtype=np.int64)
    if len(data) < WINDOW:
        return data, none, none.astype(np.uint64), none, none, none
    hashes, step = byte_hashes(data), 1
    while step < GRAM:
        hashes = mix(hashes[:-step] * np.uint64(2 * step + 0x9E3779B97F4A7C15) + hashes[step:])
        step *= 2
    low, span = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * span <= REACH + 1:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = REACH + 1 - span
    low = np.minimum(low[:len(low) - rest], low[rest:])
    text = np.repeat(np.arange(len(texts)), lengths)
    start = np.flatnonzero(text[:len(low)] == text[WINDOW - 1:WINDOW - 1 + len(low)])
    if not len(start):
        return data, none, none.astype(np.uint64), none, none, none
    place = (low[start] & _PLACE).astype(np.int64)
    new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(text[start], prepend=-1) != 0))
    last = np.append(new[1:], len(start)) - 1
    return data, text[start[new]], hashes[place[new]], place[new], start[new], start[last]


def _deal(owners: int):
    """Anchor hashes and their documents, packed for the task that owns each part of the hashes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for texts in chunks(batch["body"]):
                ids = batch["doc_id"].to_numpy()[at:at + len(texts)]
                at += len(texts)
                _, text, found, *_ = anchors(texts)
                owner = ((found >> np.uint64(32)) % np.uint64(owners)).astype(np.int64)
                order = np.argsort(owner, kind="stable")
                parts, first = np.unique(owner[order], return_index=True)
                split = lambda values: [v.tobytes() for v in np.split(values[order], first[1:])]
                if len(parts):
                    yield pd.DataFrame({"owner": parts, "hashes": split(found), "docs": split(ids[text].astype("<i8"))})
    return run


def _shared(frame: pd.DataFrame) -> pd.DataFrame:
    """For every document, the anchors that another document has too."""
    hashes, docs = (np.concatenate([np.frombuffer(x, t) for x in frame[c]]) for c, t in (("hashes", "<u8"), ("docs", "<i8")))
    order = np.argsort(hashes, kind="stable")
    hashes, docs = hashes[order], docs[order]
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
    several = np.minimum.reduceat(docs, first) < np.maximum.reduceat(docs, first)
    keep = np.repeat(several, np.diff(np.append(first, len(hashes))))
    hashes, docs = hashes[keep], docs[keep]
    order = np.argsort(docs, kind="stable")
    ids, first = np.unique(docs[order], return_index=True)
    return pd.DataFrame({"doc_id": ids, "anchors": [h.tobytes() for h in np.split(hashes[order], first[1:])] if len(ids) else []})


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of all windows of each shared anchor."""
    for batch in batches:
        at = 0
        for run in chunks(batch["body"]):
            rows = batch.iloc[at:at + len(run)]
            at += len(run)
            data, text, found, place, first, last = anchors(run)
            raw, ids, part = data.tobytes(), rows["doc_id"].to_numpy(), rows["part"].to_numpy()
            begin = np.concatenate([[0], np.cumsum([len(t) for t in run])])
            wanted = [np.unique(np.frombuffer(b"".join(a), "<u8")) for a in rows["anchors"]]
            bounds = np.searchsorted(text, np.arange(len(run) + 1))
            keep = np.concatenate([np.isin(found[a:b], w) for a, b, w in zip(bounds, bounds[1:], wanted)])
            text, found, place, first, last = (x[keep] for x in (text, found, place, first, last))
            yield pd.DataFrame({"hash": found.view(np.int64), "doc_id": ids[text], "start": first - begin[text] + (part[text] << PART), "before": place - first,
                                "context": [raw[a:b + WINDOW] for a, b in zip(first, last)]})


def _range_minimum(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Minimum of values[left:right + 1] for many ranges."""
    out, level, size = np.empty(len(left), dtype=values.dtype), values, 1
    width = right - left + 1
    while True:
        here = (width >= size) & (width < 2 * size)
        out[here] = np.minimum(level[left[here]], level[right[here] - size + 1])
        if 2 * size > width.max(initial=0):
            return out
        level = np.minimum(level[:-size], level[size:])
        size *= 2


def repeated_windows(strings: list[bytes], before: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows also start in a document with a smaller id.

    ``before`` is the number of bytes in front of each string's anchor.  The
    result has a column for each start, from ``REACH`` bytes before the anchor.
    """
    lengths = np.array([len(s) for s in strings])
    column = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(REACH - before, lengths)
    table = np.zeros((REACH + WINDOW, len(strings)), dtype=np.uint8)
    table[column, np.repeat(np.arange(len(strings)), lengths)] = np.frombuffer(b"".join(strings), dtype=np.uint8)
    begin, end = REACH - before, REACH - before + lengths
    order, common = np.arange(len(strings)), np.full(len(strings), WINDOW, dtype=np.int16)
    found = np.zeros((REACH + 1, len(strings)), dtype=bool)
    for at in range(REACH + WINDOW - 1, -1, -1):
        symbol = table[at][order]
        moved = np.argsort(symbol, kind="stable")
        longer = np.zeros(len(order), dtype=np.int16)
        same = np.flatnonzero(np.diff(symbol[moved]) == 0) + 1
        longer[same] = np.minimum(WINDOW, _range_minimum(common, moved[same - 1] + 1, moved[same]) + 1)
        order, common = order[moved], longer
        if at <= REACH:
            real = ((begin <= at) & (at + WINDOW <= end))[order]
            first = np.flatnonzero((common < WINDOW) | (np.arange(len(order)) == 0))
            least = np.minimum.reduceat(np.where(real, docs[order], np.iinfo(np.int64).max), first)
            found[at, order] = real & (np.repeat(least, np.diff(np.append(first, len(order)))) < docs[order])
    return found.T


def _cover(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parts of documents to remove; rows arrive sorted by anchor, and an anchor's rows stay together."""
    def parts(frame: pd.DataFrame) -> pd.DataFrame:
        found = repeated_windows(frame["context"].to_list(), frame["before"].to_numpy(), frame["doc_id"].to_numpy())
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, first), (_, stop) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        shift = (frame["start"] + frame["before"]).to_numpy()[row] - REACH
        return pd.DataFrame({"doc_id": frame["doc_id"].to_numpy()[row], "first": first + shift, "stop": stop - 1 + shift + WINDOW})
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        whole = held["hash"].to_numpy() != held["hash"].iloc[-1] if len(held) else np.zeros(0, dtype=bool)
        if whole.any():
            yield parts(held[whole])
            held = held[~whole]
    if held is not None and len(held):
        yield parts(held)


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, part, firsts, stops in zip(batch["body"], batch["part"], batch["firsts"], batch["stops"]):
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            own = firsts >> PART == part
            firsts, stops = firsts[own] - (part << PART), stops[own] - (part << PART)
            depth = np.bincount(firsts, minlength=len(data) + 1) - np.bincount(stops, minlength=len(data) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            rows.append((int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), hashlib.sha256(data[~gone].tobytes()).hexdigest()))
        out = pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_sha256"])
        yield pd.concat([batch[["doc_id", "hash"]], out], axis=1)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take out every byte in a 50-byte string that also starts in an earlier document.

    Earlier means a smaller doc_id.  Strings are judged on the input, may
    overlap, and never cross documents.  Returns doc_id, n_bytes, n_removed,
    n_spans and kept_sha256 (of the bytes left).  Null text counts as empty.
    Rows without a doc_id stay whole and take nothing from others; rows that
    repeat a doc_id and its text give equal rows.  Different texts under one
    doc_id are judged apart, and neither is earlier than the other.  An empty
    table gives no rows.
    """
    data = body().cast("binary")
    key = ["hash", "n_bytes", "sha"]
    texts = stored(docs.select("doc_id", F.xxhash64(body()).alias("hash"), F.octet_length(body()).cast("long").alias("n_bytes"), F.sha2(data, 256).alias("sha")), "text-digests")
    firsts = texts.where("doc_id is not null").groupBy(*key).agg(F.min("doc_id").alias("first"))
    marked = stored(texts.join(firsts, key, "left").select("doc_id", "hash", "n_bytes", "sha", (F.col("doc_id") > F.col("first")).alias("copy")), "text-copies")
    usable = docs.where("doc_id is not null").select("doc_id", body().alias("body"))
    owners = max(OWNERS, (texts.agg(F.sum("n_bytes")).first()[0] or 0) // OWNED_BYTES)
    dealt = usable.mapInPandas(_deal(owners), "owner int, hashes binary, docs binary")
    shared = dealt.groupBy("owner").applyInPandas(_shared, "doc_id long, anchors binary").groupBy("doc_id").agg(F.collect_list("anchors").alias("anchors"))
    originals = marked.where("doc_id is not null and not copy").groupBy("doc_id").agg(F.sort_array(F.collect_set("hash")).alias("own"))
    part = F.array_position("own", F.xxhash64("body")) - 1
    suspects = stored(usable.join(shared.join(originals, "doc_id").hint("merge"), "doc_id").select(
        "doc_id", "body", "anchors", part.alias("part")).where("part >= 0"), "repeat-suspects")
    contexts = suspects.mapInPandas(_contexts, "hash long, doc_id long, start long, before long, context binary")
    covered = contexts.repartition("hash").sortWithinPartitions("hash").mapInPandas(_cover, "doc_id long, first long, stop long")
    spans = covered.groupBy("doc_id").agg(F.collect_list("first").alias("firsts"), F.collect_list("stop").alias("stops"))
    removed = suspects.select("doc_id", F.xxhash64("body").alias("hash"), "body", "part").join(spans, "doc_id").mapInPandas(
        _remove, "doc_id long, hash long, n_removed long, n_spans long, kept_sha256 string").distinct()
    whole = F.col("copy") & (F.col("n_bytes") >= WINDOW)
    return marked.join(removed, ["doc_id", "hash"], "left").select(
        "doc_id", "n_bytes", F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"))
