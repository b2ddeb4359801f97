"""Fill-in-the-middle, importance resampling and packing against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.fill_middle import end_of_unit, fill_in_middle, original_text, unit_ends
from strata.llm.importance import resample
from strata.llm.packing import pack_documents, sequence_sizes, serve

DRAW = np.random.default_rng(5)
LETTERS = list("ab Zé\t\n\x0b漢🙂\x1c\x85 ")
TEXTS = ["", " ", "one", " one", "one ", "eight888", "eight88 ", "  \t\n ", "x" * 5000, "a <P> b", "a <M> b", "<S>", "don't  stop\r\n12 ",
         *("".join(DRAW.choice(LETTERS, int(DRAW.integers(1, 60)))) for _ in range(200))]
LONG = " ".join("".join(DRAW.choice(list("abcdefgh"), 4)) for _ in range(20_000))
ROWS = [(None, "no id", "a"), (2**60 + 1, "big id", None), (7, None, "b"), (8, LONG, "a"), (9, "same", "c"), (9, "same", "c"),
        *((100 + i, text, "aaab"[i % 4]) for i, text in enumerate(TEXTS)),
        *((1000 + i, LONG[i:i + 900], "abc"[i % 3]) for i in range(90))]
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*row, "other", 0) for row in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string, weight int").repartition(5).cache()


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_units_end_where_the_pattern_says():
    for text in TEXTS:
        ends = unit_ends(text.encode())
        totals = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
        units = UNIT.findall(text)
        assert (int(totals[-1]) if text else 0) == len(units)
        for k in range(len(units) + 1):
            assert end_of_unit(ends, totals, k) == len("".join(units[:k]).encode())


def test_middles_match_a_plain_version_and_restore(docs):
    made = fill_in_middle(docs).withColumn("restored", original_text()).collect()
    wanted = Counter()
    for doc_id, text, _ in ROWS:
        text, units = text or "", UNIT.findall(text or "")
        digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            row = ("plain", None, None, text)
        elif h[3] % 100 < 80:
            row = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            row = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        wanted[doc_id, len(units), *row, text] += 1
    assert Counter(tuple(row) for row in made) == wanted
    assert {row["form"] for row in made} == {"plain", "spm", "psm"}


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_matches_a_plain_version(docs, spark, longest):
    target = [LONG[:3000], None, "", "Don't STOP é漢"]

    def features(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(found), [zlib.crc32(" ".join(found[i:i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
    s = Counter(b for _, text, _ in ROWS for b in features(text)[1])
    t = Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    wanted = []
    for doc_id, text, _ in ROWS:
        words, found = features(text)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        wanted.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= 20))
    able = sorted((row for row in wanted if row[4]), key=lambda row: (-row[3], row[0] is None, row[0]))
    drawn = {row[0]: i + 1 for i, row in enumerate(able[:len(able) // 10])}
    rows = resample(docs, spark.createDataFrame([(text,) for text in target], "text string"), longest=longest).collect()
    assert len(drawn) > 5
    assert Counter(map(tuple, rows)) == Counter((*row[:4], drawn.get(row[0])) for row in wanted)


def test_every_token_is_packed_once(docs, ranks):
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(ranks), "byte_bpe_50k.json"))
    rows = pack_documents(docs, ranks, window=512, least=64).collect()
    wanted = Counter((doc_id, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids + [1])) for doc_id, text, _ in ROWS)
    found, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row["ids"], dtype="<u4").tolist()
        assert len(ids) == row["length"] > 0
        found[row["doc_id"]].append((row["start"], ids, row["doc_tokens"]))
        sequences[row["sequence_id"]].append((row["offset"], row["length"], row["source"]))
    for (doc_id, ids), copies in wanted.items():
        assert sum((part for _, part, _ in sorted(found[doc_id])), []) == list(ids) or copies > 1
        assert sum(len(part) for _, part, _ in found[doc_id]) == copies * len(ids)
        assert {total for _, _, total in found[doc_id]} == {len(ids)}
    for pieces in sequences.values():
        at = 0
        for offset, length, _ in sorted(pieces, key=lambda piece: piece[0]):
            assert offset == at
            at += length
        assert at == 512 or at < 512 and at & at - 1 == 0
    assert sum(sum(p[1] for p in pieces) != 512 for pieces in sequences.values()) <= 9


def test_sources_keep_their_share_in_every_sequence():
    left = np.array([60_000, 30_000, 9_000, 1_000])
    sizes = sequence_sizes(int(left.sum()), 1024)
    served = serve(sizes, left, left.astype(float), np.array([0.0, -200.0, 0.0, 50.0]), 128)
    assert served[:, 1].sum() == left.sum() == sum(sizes)
    had, done = np.zeros(4), 0
    for sequence, size in enumerate(sizes):
        for queue, tokens, _, _ in served[served[:, 2] == sequence]:
            had[queue] += tokens
        done += size
        assert abs(had - done * left / left.sum()).max() < 500
    assert (np.bincount(served[:, 0], served[:, 1]) == left).all()


def test_empty_tables(docs, ranks, spark):
    none = docs.where("false")
    assert fill_in_middle(none).count() == pack_documents(none, ranks).count() == resample(none, none).count() == 0
    assert resample(docs.where("doc_id = 8"), none).select("rank").first()[0] is None
