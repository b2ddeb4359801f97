"""Words of many texts as arrays, so that work per byte stays inside numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

CHUNK_BYTES = 1_000_000

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20260109)
_BYTE_KEYS = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of a run of texts: where each stands, which text has it, and its hash."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray  # words of text i are bounds[i] to bounds[i + 1]
    hashes: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_hashes(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte."""
    return _BYTE_KEYS[data]


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def chunks(texts: Iterable[str]) -> Iterator[list[bytes]]:
    """Runs of whole texts of about ``CHUNK_BYTES`` each."""
    run, size = [], 0
    for text in texts:
        data = text.encode()
        run.append(data)
        size += len(data) + 1
        if size >= CHUNK_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hashes of the given runs of bytes, with A-Z in lower case."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
    terms = _BYTE_KEYS[_LOWER[data[np.repeat(starts, lengths) + place]]] * powers[place]
    return mix(np.add.reduceat(terms, first))


def split_words(texts: list[bytes], part: np.ndarray = NOT_SPACE) -> Words:
    """Runs of bytes that ``part`` marks, hashed with A-Z in lower case.

    By default words are what stands between white space (bytes 9 to 13 and 32).
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    inside = part[data]
    edge = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0))
    starts, stops = edge[::2], edge[1::2]
    lengths = stops - starts
    bounds = np.concatenate([[0], np.searchsorted(starts, ends)])
    return Words(data, starts, lengths, bounds, hash_words(data, starts, lengths))


def shingle_sets(texts: list[bytes], words: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles.

    A text with fewer words gives its whole sequence as one shingle, a text
    without words an empty set.
    """
    found = split_words(texts)
    hashes, n = found.hashes, len(found.hashes)
    joined = np.zeros(max(n - words + 1, 0), dtype=np.uint64)
    for i in range(words):
        joined = joined * _STEP + hashes[i:i + len(joined)]
    joined = mix(joined)
    for start, stop in zip(found.bounds, found.bounds[1:]):
        if stop - start >= words:
            yield np.unique(joined[start:stop - words + 1])
        elif stop > start:
            whole = np.array([stop - start], dtype=np.uint64)
            for value in hashes[start:stop]:
                whole = mix(whole * _STEP + value)
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)
