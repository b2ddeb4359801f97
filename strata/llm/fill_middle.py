"""Fill-in-the-middle: move the middle of a text behind its suffix.

Texts are cut between units, each a word with the white space before it; white
space at the end is one more unit.  Units are found eight bytes at a time: a
text's UTF-8 bytes are read as 64-bit numbers, arithmetic marks the bytes that
end a unit, and counting marks leads to the number that holds a wanted one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import body

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SLICE = 256


def _each_byte(value: int) -> np.uint64:
    return np.uint64(int.from_bytes(bytes([value]) * 8, "little"))


HIGH, LOW = _each_byte(0x80), _each_byte(0x7F)


def unit_ends(data: bytes) -> np.ndarray:
    """The text as 64-bit numbers, with only the top bit set of each byte that ends a unit."""
    if not data:
        return np.zeros(0, dtype="<u8")
    size = len(data)
    words = np.frombuffer(data.ljust(-(-size // 8) * 8), dtype="<u8")
    low = words & LOW
    # A top bit appears where a sum passes 127, which never carries into the next byte.
    control = (low + _each_byte(128 - 9)) & ~(low + _each_byte(128 - 14))
    other_than_blank = (low ^ _each_byte(32)) + LOW
    space = (control | ~other_than_blank) & ~words & HIGH
    after = (space >> np.uint64(8)) | (np.append(space[1:], HIGH) << np.uint64(56))
    ends = after & ~space & HIGH
    if data[-1] in b"\t\n\v\f\r ":
        ends[-1] |= np.uint64(0x80 << 8 * ((size - 1) % 8))
    return ends


def end_of_unit(ends: np.ndarray, totals: np.ndarray, unit: int) -> int:
    """How many bytes the first ``unit`` units take; ``totals`` counts marks up to each number."""
    if not unit:
        return 0
    word = int(np.searchsorted(totals, unit))
    rank = unit - (int(totals[word - 1]) if word else 0)
    # The product holds, in each byte, the marks up to that byte.
    upto = ((int(ends[word]) >> 7) * 0x0101010101010101).to_bytes(16, "little")[:8]
    return 8 * word + next(i for i, marks in enumerate(upto) if marks >= rank) + 1


def rearrange(data: bytes, draws: tuple[int, int, int, int], rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, code points of prefix and middle, and the new text."""
    ends = unit_ends(data)
    totals = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
    n = int(totals[-1]) if data else 0
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    if not data or draws[2] % 100 >= rate or any(mark in data for mark in marks):
        return n, "plain", None, None, data
    first, second = sorted(end_of_unit(ends, totals, draw % (n + 1)) for draw in draws[:2])
    prefix, middle, suffix = data[:first], data[first:second], data[second:]
    chars = [len(part.decode(errors="replace")) for part in (prefix, middle)]
    if draws[3] % 100 < suffix_first:
        return n, "spm", *chars, b"".join([marks[1], suffix, marks[0], prefix, marks[2], middle])
    return n, "psm", *chars, b"".join([marks[0], prefix, marks[1], suffix, marks[2], middle])


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``rate`` percent of the texts for learning to fill in a middle.

    Returns doc_id, n (units), form, prefix_chars, middle_chars and output.
    Of the rearranged texts ``suffix_first`` percent start with the suffix
    (``spm``), the rest with the prefix (``psm``).  Null text counts as empty;
    empty texts, and texts that hold one of the marks, stay as they are
    (``plain``, both lengths null).  A document's draws follow from the seed and its
    doc_id (null: none written), so repeated rows give equal results.
    An empty table gives no rows; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["n", "form", "prefix_chars", "middle_chars", "output"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                rows = batch.slice(at, SLICE)
                made = []
                for doc_id, data in zip(rows["doc_id"].to_pylist(), rows["body"].to_pylist()):
                    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
                    draws = tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))
                    made.append(rearrange(data, draws, rate, suffix_first))
                yield pa.record_batch([rows["doc_id"], *map(pa.array, zip(*made), types)], names=["doc_id", *names])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), body().cast("binary").alias("body"))
    made = texts.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
    return made.withColumn("output", F.col("output").cast("string"))


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` started from, rebuilt from its output and form."""
    text = F.col(output)
    middle = F.substring_index(text, MIDDLE, -1)
    before = F.substring_index(text, MIDDLE, 1)
    prefix_first = F.concat(F.substring_index(F.substring_index(before, SUFFIX, 1), PREFIX, -1), middle, F.substring_index(before, SUFFIX, -1))
    suffix_first = F.concat(F.substring_index(before, PREFIX, -1), middle, F.substring_index(F.substring_index(before, PREFIX, 1), SUFFIX, -1))
    return F.when(F.col(form) == "psm", prefix_first).when(F.col(form) == "spm", suffix_first).otherwise(text)
