"""Pack token ids into full sequences in which every source keeps its share.

Each source is a queue of documents.  A sequence owes every source its share of
tokens; sources are served in turn, and what one is owed or has had too much is
carried into the next sequence.  The queues are dealt to many blocks in
proportion, so that blocks can be packed side by side, and each block starts
with what the ones before it left owing.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.byte_pair import PATTERN
from strata.llm.common import body, ship_file, stored

SLICE = 256
BLOCK = 1 << 20


@lru_cache(maxsize=1)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_chunks(docs: DataFrame, ranks_path: str, end_id: int, length: int) -> DataFrame:
    """Every document's ids and the end id, in chunks of at most ``length``.

    ``part`` and ``before`` give a chunk's place in the queue of its source:
    the task that wrote it, and the source's tokens earlier in that task.
    """
    name = ship_file(docs, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, queued = _encoding(SparkFiles.get(name)), TaskContext.get().partitionId(), defaultdict(int)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                rows, made = batch.slice(at, SLICE), []
                for doc_id, source, text in zip(*(rows[c].to_pylist() for c in ("doc_id", "source", "body"))):
                    ids = np.append(encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4"), end)
                    for start in range(0, len(ids), length):
                        chunk = ids[start:start + length]
                        made.append((doc_id, source, start, len(chunk), len(ids), chunk.tobytes(), part, queued[source]))
                        queued[source] += len(chunk)
                yield pa.record_batch(list(map(pa.array, zip(*made), types)), names=names)
    names = ["doc_id", "source", "start", "length", "doc_tokens", "ids", "part", "before"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), body().alias("body"))
    return texts.mapInArrow(run, "doc_id long, source string, start long, length long, doc_tokens long, ids binary, part int, before long")


def sequence_sizes(tokens: int, window: int) -> list[int]:
    """Full windows, then the rest as falling powers of two, which need no padding."""
    rest = tokens % window
    return [window] * (tokens // window) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def serve(sizes: list[int], left: np.ndarray, shares: np.ndarray, deficit: np.ndarray, least: int) -> np.ndarray:
    """Deficit round-robin: rows of (queue, tokens, sequence, offset) that fill every sequence.

    ``left`` holds the tokens in each queue, ``deficit`` what each is owed at the
    start.  A queue's turn comes when it is owed ``least`` tokens, or all it has left.
    """
    left, deficit, turn, served = left.copy(), deficit.astype(float), 0, []
    for sequence, size in enumerate(sizes):
        room = size
        open_shares = np.where(left > 0, shares, 0.0)
        deficit += size * open_shares / open_shares.sum()
        while room:
            waiting = left > 0
            ready = np.flatnonzero(waiting & (deficit >= np.minimum(least, left)))
            if not len(ready):
                ready = [int(np.argmax(np.where(waiting, deficit, -np.inf)))]
            else:
                ready = np.roll(ready, -int(np.searchsorted(ready, turn)))
            for queue in ready:
                tokens = min(room, int(left[queue]), max(int(deficit[queue]), least))
                served.append((queue, tokens, sequence, size - room))
                left[queue] -= tokens
                deficit[queue] -= tokens
                room -= tokens
                turn = queue + 1
                if not room:
                    break
    return np.array(served, dtype=np.int64).reshape(-1, 4)


def pack_block(chunks: pa.Table, window: int, least: int) -> pa.Table:
    """Pack one block's chunks; a piece is what one turn takes of one chunk."""
    queue = chunks["queue"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.lexsort([chunks["position"].to_numpy(), queue])
    chunks, queue = chunks.take(order), queue[order]
    lengths, position, start = (chunks[name].to_numpy() for name in ("length", "position", "start"))
    chunk_at = np.cumsum(lengths) - lengths
    heads = np.flatnonzero(np.diff(queue, prepend=-1))
    # The blocks before this one have served each queue up to its first chunk here.
    deficit = chunks["due"].to_numpy()[heads] - position[heads]
    served = serve(sequence_sizes(int(lengths.sum()), window), np.add.reduceat(lengths, heads),
                   chunks["source_tokens"].to_numpy()[heads], deficit, least)
    served = served[np.argsort(served[:, 0], kind="stable")]
    turn_at = np.cumsum(served[:, 1]) - served[:, 1]
    at = np.union1d(chunk_at, turn_at)
    size = np.diff(at, append=lengths.sum())
    chunk, turn = np.searchsorted(chunk_at, at, "right") - 1, np.searchsorted(turn_at, at, "right") - 1
    within, ids = at - chunk_at[chunk], chunks["ids"].to_pylist()
    return pa.table({
        "doc_id": chunks["doc_id"].take(chunk), "source": chunks["source"].take(chunk), "start": start[chunk] + within,
        "length": size, "doc_tokens": chunks["doc_tokens"].take(chunk),
        "sequence_id": (chunks["block"][0].as_py() << 32) + served[turn, 2], "offset": served[turn, 3] + at - turn_at[turn],
        "ids": pa.array([ids[c][4 * w:4 * (w + n)] for c, w, n in zip(chunk, within, size)], pa.binary()),
    })


def pack_documents(docs: DataFrame, ranks_path: str, window: int = 2048, least: int = 256, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens, each source at its share of all tokens.

    Returns one row per piece of a document: doc_id, source, start (its
    document's tokens before it), length, doc_tokens, sequence_id, offset in the
    sequence, and ids as little-endian 32-bit numbers.  Every document ends with
    ``end_id``, so null and empty texts give that one token.  No sequence needs
    padding: each block of about a million tokens ends in a few shorter sequences whose
    lengths are powers of two.  ``least`` bounds how finely documents are cut;
    a source strays from its share by little more than that.
    For other shares, mix the sources first.  A null source is a source of its
    own, repeated rows are documents of their own, and an empty table gives no rows.
    """
    chunks = stored(token_chunks(docs, ranks_path, end_id, window), "packing-chunks")
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    parts = chunks.groupBy(source.alias("queue"), "part").agg(F.sum("length").alias("tokens"))
    earlier = Window.partitionBy("queue").orderBy("part")
    queues = stored(parts.select(
        "queue", "part", (F.sum("tokens").over(earlier) - F.col("tokens")).alias("offset"),
        F.sum("tokens").over(Window.partitionBy("queue")).alias("source_tokens"), "tokens"), "packing-queues")
    blocks = max(1, -(-(queues.agg(F.sum("tokens")).first()[0] or 0) // BLOCK))
    # A queue's chunks go to blocks by how far into it they start, from a block that its name decides.
    slot = F.expr(f"cast(position as decimal(18, 0)) * cast({blocks} as decimal(18, 0)) div source_tokens")
    placed = chunks.withColumn("queue", source).join(queues.drop("tokens"), ["queue", "part"]).withColumn(
        "position", F.col("offset") + F.col("before")).withColumn("slot", slot).select(
        "queue", "doc_id", "source", "start", "length", "doc_tokens", "ids", "source_tokens", "position",
        F.pmod(F.col("slot") + F.pmod(F.xxhash64("queue"), F.lit(blocks)), F.lit(blocks)).cast("long").alias("block"),
        (F.col("source_tokens").cast("double") * F.col("slot") / blocks).alias("due"))
    schema = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return placed.groupBy("block").applyInArrow(lambda rows: pack_block(rows, window, least), schema)
