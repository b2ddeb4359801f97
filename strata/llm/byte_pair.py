"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

The BPE encoding of every prefix of a piece ends in exactly one token that can
follow the encoding of what stands before it.  Storing that last token for
each prefix is enough to read off the encoding of any prefix, to append bytes
exactly, and to encode anew from the first changed byte after an edit.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import body, ship_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 300_000
SLICE = 256


class Vocabulary:
    """Token ranks, and which two tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        self.halves: dict[int, tuple[int, int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merged(self, piece: bytes, below: int | None = None) -> list[bytes]:
        """The encoding by repeated merges, lowest rank first, using only ranks less than ``below``."""
        below = len(self.tokens) if below is None else below
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def split(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one."""
        if token not in self.halves:
            left, right = self.merged(self.tokens[token], below=token)
            self.halves[token] = self.ranks[left], self.ranks[right]
        return self.halves[token]

    def _keeps(self, left: int, right: int) -> bool:
        """Undo the merges beside the border, latest first.

        The border breaks if two parts that meet there would have merged before
        the merge undone last.  Of equal merges the left one comes first.
        """
        ranks, tokens, before = self.ranks, self.tokens, len(self.tokens)
        while ranks.get(tokens[left] + tokens[right], before) >= before:
            whole_left, whole_right = len(tokens[left]) == 1, len(tokens[right]) == 1
            if whole_left and whole_right:
                return True
            if whole_right or not whole_left and left > right:
                before, left = left, self.split(left)[1]
            else:
                before, right = right + 1, self.split(right)[0]
        return False

    def adjoin(self, left: int, right: int) -> bool:
        """Whether BPE keeps the border between these two tokens."""
        known = self.pairs.get((left, right))
        if known is None:
            known = self._keeps(left, right)
            if len(self.pairs) < CACHED_PIECES:
                self.pairs[left, right] = known
        return known


class PrefixEncoding:
    """The last token of every prefix of a piece of text."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.piece, self.last = vocabulary, b"", [-1]
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Extend the piece; what is stored for its prefixes stays.

        Only one token can come last, so short ones, the likelier, are tried first.
        """
        self.piece += more
        piece, last, vocabulary = self.piece, self.last, self.vocabulary
        rank, known, adjoin = vocabulary.ranks.get, vocabulary.pairs.get, vocabulary.adjoin
        for end in range(len(last), len(piece) + 1):
            for start in range(end - 1, max(0, end - vocabulary.longest) - 1, -1):
                token = rank(piece[start:end])
                if token is None:
                    continue
                if start:
                    keeps = known((last[start], token))
                    if not (adjoin(last[start], token) if keeps is None else keeps):
                        continue
                last.append(token)
                break
            else:
                raise ValueError("the vocabulary lacks a single byte of the text")

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Replace piece[start:end]; prefixes that end before the edit keep their token."""
        rest = new + self.piece[end:]
        self.piece = self.piece[:start]
        del self.last[start + 1:]
        self.append(rest)

    def tokens(self) -> list[int]:
        out, at = [], len(self.piece)
        while at:
            out.append(self.last[at])
            at -= len(self.vocabulary.tokens[self.last[at]])
        return out[::-1]


class _Pieces(dict):
    """Encoded pieces as little-endian 32-bit ids; the first ones seen, the most frequent among them, are kept."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        rank = self.vocabulary.ranks.get(data)
        ids = np.array(PrefixEncoding(self.vocabulary, data).tokens() if rank is None else [rank], dtype="<u4").tobytes()
        if len(self) < CACHED_PIECES and len(piece) <= 64:
            self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> tuple[Vocabulary, _Pieces]:
    """Ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    vocabulary = Vocabulary(ranks)
    return vocabulary, _Pieces(vocabulary)


def encode(text: str, path: str) -> bytes:
    """The ids of a text as little-endian unsigned 32-bit integers."""
    pieces = load_vocabulary(path)[1]
    return b"".join(map(pieces.__getitem__, regex.findall(PATTERN, text)))


def decode(ids: bytes, path: str) -> bytes:
    """The bytes that ids stand for."""
    return b"".join(map(load_vocabulary(path)[0].tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of a few rows at a time, so that few texts are in memory twice."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            rows = batch.slice(at, SLICE)
            yield rows["doc_id"], rows["body"].to_pylist()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), body().alias("body"))


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Every document's token ids: doc_id and ids, an array of integers.

    Null text counts as empty and gives no ids.  Other columns are ignored.
    """
    name = ship_file(docs, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SparkFiles.get(name)
        for doc_ids, texts in _slices(batches):
            ids = [encode(text, path) for text in texts]
            bounds = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            yield pa.record_batch({"doc_id": doc_ids, "ids": pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(ids), dtype="<i4"))})
    return _texts(docs).mapInArrow(run, "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every document; returns doc_id, n_tokens and both digests.

    ``ids_sha256`` is of the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` of the decoded bytes.  Null text counts as empty.
    """
    name = ship_file(docs, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SparkFiles.get(name)
        for doc_ids, texts in _slices(batches):
            counts, encoded, decoded = [], [], []
            for text in texts:
                ids = encode(text, path)
                counts.append(len(ids) // 4)
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(decode(ids, path)).hexdigest())
            yield pa.record_batch({"doc_id": doc_ids, "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": encoded, "decoded_sha256": decoded})
    return _texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
