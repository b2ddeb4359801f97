"""The corpus operators against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from corpus_pipeline import drop_exact_copies, drop_near_copies, encode, mix
from strata.llm.byte_pair import PATTERN, PrefixEncoding, encode_documents, load_vocabulary, round_trip
from strata.llm.exact_dedup import exact_duplicates, grow_directory
from strata.llm.language_model import ORDER, code_lengths
from strata.llm.mixing import fit_budget, mix_sources, word_targets
from strata.llm.near_dedup import near_duplicates
from strata.llm.quality import AttentionModel, fit_quality, score_quality
from strata.llm.repeats import remove_repeats
from strata.llm.sharding import minimax_shards
from strata.llm.toxicity import fit_ordinal, fit_toxicity, score_toxicity
from strata.llm.vectors import nearest_vectors

DRAW = np.random.default_rng(3)
VOCABULARY = ["".join(DRAW.choice(list("abcdeéß"), 5)) for _ in range(300)]


def words(n: int) -> list[str]:
    return list(DRAW.choice(VOCABULARY, n))


LONG = words(3000)
BASE = words(90)
ROWS = [  # doc_id, text, source: null, empty, blank, short, long, equal, near and repeated rows
    (1, " ".join(BASE), "a"), (2, " ".join(BASE[:-2] + ["x", "y"]), "a"), (3, "  ".join(BASE), "b"), (4, None, None), (5, "", "b"),
    (6, " \t\n", "b"), (7, "One two", "a"), (8, "one TWO", "c"), (9, " ".join(LONG), "c"), (10, " ".join(LONG[40:90] + words(30)), None),
    (11, "Zwölf Boxkämpfer 1234 don't!!", "c"), (11, "Zwölf Boxkämpfer 1234 don't!!", "c"), (None, "no id", "a"),
    *((i, " ".join(words(int(DRAW.integers(1, 60)))), "abc"[i % 3]) for i in range(20, 60)),
]
SCHEMA = "doc_id long, text string, source string, kept boolean, size string, key int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, None, "other", 0) for row in ROWS], SCHEMA).repartition(3).cache()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_empty_table(spark, docs):
    none = docs.where("false")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for run in (minimax_shards, exact_duplicates, mix_sources, near_duplicates, remove_repeats, lambda d: code_lengths(d, F.lit(True)),
                lambda d: round_trip(d, ranks), lambda d: encode_documents(d, ranks), lambda d: score_quality(d, None), lambda d: score_toxicity(d, None)):
        assert run(none).count() == 0


def test_shards_are_minimal_and_gapless(docs):
    rows = minimax_shards(docs, 4).collect()
    assert len(rows) == len(ROWS)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    groups: dict[str, int] = Counter()
    for _, text, _ in ROWS:
        groups[hashlib.sha256((text or "").encode()).hexdigest()] += len((text or "").encode()) + 1
    ordered = [groups[k] for k in sorted(groups)]

    def fits(capacity: int) -> bool:
        used, total = 1, 0
        for size in ordered:
            used, total = (used, total + size) if total + size <= capacity else (used + 1, size)
        return used <= 4
    best = next(c for c in range(max(ordered), sum(ordered) + 1) if fits(c))
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) == best


@pytest.mark.parametrize("groups, shards, best", [(9, 8, 20), (10, 4, 30), (3, 8, 10)])
def test_shards_of_equal_sizes(spark, groups, shards, best):
    frame = spark.createDataFrame([(i, f"chunk {i:03}") for i in range(groups)], "doc_id long, text string")
    sizes = Counter()
    for r in minimax_shards(frame, shards).collect():
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) == best
    assert sum(sizes.values()) == 10 * groups


def test_exact_duplicates(docs):
    groups: dict[str, list] = {}
    for i, text, _ in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = sorted((i or 0, min(x for x in g if x) if any(g) else None, len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    got = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["text_sha256"]) for r in exact_duplicates(docs).collect())
    assert got == want


def test_directory_splits_only_overfull_buckets():
    counts = np.array([9, 0, 0, 0, 1, 1, 1, 1])
    directory = grow_directory(counts, capacity=4)
    assert len(set(directory[4:])) == 1 and (np.bincount(directory, weights=counts) <= 9).all() and directory[0] != directory[1]


def test_tokens_match_the_public_encoder(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = load_vocabulary(ranks)[0]
    encoder = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    got = {r["doc_id"]: r["ids"] for r in encode_documents(docs, ranks).collect()}
    assert got == {i: encoder.encode_ordinary(text or "") for i, text, _ in ROWS}
    digests = {r["doc_id"]: r["decoded_sha256"] for r in round_trip(docs, ranks).collect()}
    assert digests == {i: hashlib.sha256((text or "").encode()).hexdigest() for i, text, _ in ROWS}
    for left, right in DRAW.integers(0, 50_256, (3000, 2)).tolist() + [(i, i) for i in range(0, 50_256, 40)]:
        parts = [vocabulary.tokens[left], vocabulary.tokens[right]]
        assert vocabulary.adjoin(left, right) == (vocabulary.merged(b"".join(parts)) == parts)
    piece = PrefixEncoding(vocabulary, b"thenreonanation")
    piece.append(b"ally")
    piece.replace(2, 5, "äx".encode())
    assert piece.tokens() == PrefixEncoding(vocabulary, b"th" + "äx".encode() + b"eonanationally").tokens()


def test_mix_meets_its_targets(docs):
    rows = mix_sources(docs).toPandas()
    assert len(rows) == len(ROWS) and (rows["taken"] <= 3 * rows["size"]).all()
    assert rows["size"].sum() == sum(len(split(t)) for _, t, _ in ROWS)
    totals = rows.groupby("target").agg(taken=("taken", "sum"))
    assert (abs(totals["taken"] - totals.index) <= 3000).all()
    assert word_targets([10, 100, 1000], [5, 2, 1]) == pytest.approx([30, 300, 780])
    taken = fit_budget(np.array([3, 5, 7]), np.array([4, 4, 4]), 31)
    assert (taken * [3, 5, 7]).sum() == 31


def test_near_duplicates(docs):
    sets = {}
    for i, text, _ in ROWS:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in split(text)]
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    ids = sorted(i for i in sets if i)
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect() if r["doc_id"]}
    assert got == {i: (len(sets[i]), group[i]) for i in ids}


def test_different_texts_may_share_an_id(spark):
    texts = [" ".join(VOCABULARY[i:i + 40]) for i in (0, 50, 100)]
    frame = spark.createDataFrame([(1, texts[0], "a"), (1, texts[1], "a"), (2, texts[2], "a")], "doc_id long, text string, source string")
    kept = drop_near_copies(spark, frame, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts)
    taken = {r["key"]: r["taken"] // r["size"] for r in mix_sources(frame.withColumn("doc_id", F.xxhash64("doc_id", "text"))).withColumnRenamed("doc_id", "key").collect()}
    assert mix(spark, frame, "").count() == sum(taken.values())


def test_pipeline_keeps_one_row_of_each_text_and_encodes_it(spark, docs):
    kept = drop_exact_copies(spark, docs, "")
    plain = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    assert kept.columns == docs.columns
    assert sorted(plain(r["text"]) for r in kept.collect()) == sorted({plain(text) for _, text, _ in ROWS})
    assert encode(spark, docs, "").count() == len(ROWS)
    assert drop_exact_copies(spark, docs.where("false"), "").count() == 0


def test_repeated_passages(docs):
    texts = {i: (t or "").encode() for i, t, _ in ROWS if i}
    first: dict[bytes, int] = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 49):
            first.setdefault(texts[i][k:k + 50], i)
    want = {}
    for i, text in texts.items():
        gone = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - 49):
            if first[text[k:k + 50]] < i:
                gone[k:k + 50] = True
        want[i] = (int(gone.sum()), hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest())
    got = {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in remove_repeats(docs).collect() if r["doc_id"]}
    assert got == want and want[10][0] > 200


def test_repeats_of_different_texts_under_one_id(spark):
    shared, other = " ".join(BASE[:20]), " ".join(BASE[40:60])
    texts = [(1, f"{shared} one"), (1, f"{other} and more of it"), (2, f"two {other} {shared}"), (3, "x" * 10), (3, f"three, {shared}"), (3, f"{shared} one")]
    rows = remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    left = {(1, texts[0][1]), (1, texts[1][1]), (2, "two "), (3, texts[3][1]), (3, "three,"), (3, "")}
    assert {(r["doc_id"], r["kept_sha256"]) for r in rows} == {(i, hashlib.sha256(t.encode()).hexdigest()) for i, t in left}


def test_code_lengths(docs):
    rows = code_lengths(docs, F.col("doc_id") % 4 != 0).collect()
    tokens = [(i, [x.translate({c: c + 32 for c in range(65, 91)}) for x in split(t)] + [None]) for i, t, _ in ROWS]
    counts = Counter(w for i, x in tokens if i and i % 4 for w in x)
    n, v = sum(counts.values()), len(counts)
    want = sorted((i or 0, round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in x), 6)) for i, x in tokens)
    assert sorted((r["doc_id"] or 0, round(r["base_score"], 6)) for r in rows) == want
    assert all(r["score"] < 0 and r["train_tokens"] == n for r in rows)


def test_code_lengths_follow_the_running_text(spark):
    learn, other = ["the cat sat", "The  cat ran", "a cat", "the é hat"], ["the cat", "cat the", "a zebra", "", "é\nhat sat"]
    grams = Counter()
    plain = [b"\n" * ORDER + " ".join(split(t.lower())).encode() + b"\n" for t in learn + other]
    for text in plain[:len(learn)]:
        grams.update((text[i - k:i], text[i]) for i in range(ORDER, len(text)) for k in range(ORDER + 1))

    def chance(context: bytes, byte: int) -> float:
        found, out = 1.0, set()
        for k in range(ORDER, -1, -1):
            after = {b: n for (c, b), n in grams.items() if c == context[ORDER - k:] and b not in out}
            if byte in after:
                return found * (after[byte] - 0.5) / sum(after.values())
            if after:
                found *= 0.5 * len(after) / sum(after.values())
            out |= set(after)
        return found / (256 - len(out))
    want = [sum(math.log10(chance(t[i - ORDER:i], t[i])) for i in range(ORDER, len(t))) for t in plain]
    frame = spark.createDataFrame(list(enumerate(learn + other)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["score"] for r in code_lengths(frame, F.col("doc_id") < len(learn)).collect()}
    assert [got[i] for i in range(len(want))] == pytest.approx(want)
    assert got[len(learn)] > got[len(learn) + 1]


def test_rare_contexts_count_in_large_tables(spark):
    other = list(range(33, 65)) + list(range(91, 113))
    noise = np.random.default_rng(5).choice(np.array(other, dtype=np.uint8), (40, 50_000))
    texts = ["qrstuvwxyz", "qrstuvwxyz", *("!" + row.tobytes().decode() for row in noise)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in code_lengths(frame, F.col("doc_id") > 0).collect()}
    assert got[0] == pytest.approx(math.log10(0.5 / 41 * 0.5 ** 10))


def test_quality_and_toxicity_on_held_out_documents(spark):
    good = [" ".join(words(80)) for _ in range(120)]
    poor = [" ".join(w.upper() + "!!" for w in words(80)) for _ in range(120)]
    foul = [" ".join(words(40) + ["scoundrel", "villain"] + words(40)) for _ in range(120)]
    texts = [(i, t, i // 120) for i, t in enumerate(good + poor + foul)]
    frame = spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(k != 1), int(k == 2)) for i, _, k in texts], "doc_id long, quality int, toxic int")
    known = labels.where("doc_id % 3 > 0")
    quality = {r["doc_id"]: r["predicted"] for r in score_quality(frame, fit_quality(frame, known)).collect()}
    toxic = {r["doc_id"]: r["toxic"] for r in score_toxicity(frame, fit_toxicity(frame, known)).collect()}
    held = [(i, k) for i, _, k in texts if i % 3 == 0]
    assert np.mean([quality[i] == (k != 1) for i, k in held]) > 0.95
    assert np.mean([toxic[i] == (k == 2) for i, k in held]) > 0.95


def test_severity_learns_every_grade_of_the_labels():
    # Each text is a set of features made up for the test; its grade is the number of foul ones.
    draw = np.random.default_rng(8)
    foul = [draw.choice(4, int(draw.integers(0, 4)), replace=False) for _ in range(600)]
    rows = [np.unique(np.concatenate([f, draw.integers(10, 40, 8)])).astype(np.uint64) for f in foul]
    grades = np.array([len(f) for f in foul])
    model = fit_ordinal(rows[:400], grades[:400])
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    weight = dict(zip(model.features.tolist(), model.weights))
    for found, grade in zip(rows[400:], grades[400:]):
        total = sum(weight.get(f, 0.0) for f in found.tolist())
        chances = [1 / (1 + math.exp(t - total)) for t in model.thresholds]
        assert model.expected(found) == pytest.approx(sum(chances))
    assert np.mean([round(model.expected(found)) == grade for found, grade in zip(rows[400:], grades[400:])]) > 0.95


def test_budget_is_met_as_closely_as_any_choice_of_documents():
    draw = np.random.default_rng(4)
    for _ in range(200):
        lengths = np.unique(draw.integers(1, 30, int(draw.integers(1, 5))))
        counts = draw.integers(0, 4, len(lengths))
        budget = int(draw.integers(0, 120))
        sums = {sum(n * int(x) for n, x in zip(choice, lengths)) for choice in itertools.product(*(range(c + 1) for c in counts))}
        taken = fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and (taken * lengths).sum() == max(s for s in sums if s <= budget)


def test_attention_score_follows_its_definition():
    model = AttentionModel(DRAW.normal(size=(9, 14)))
    model.parts = [DRAW.normal(size=part.shape) for part in model.parts]
    encode, shift, view, gate, weigh, score, base = model.parts
    bags = [DRAW.normal(size=(n, 14)) for n in (1, 2, 6)]
    for bag, got in zip(bags, model.forward(np.concatenate(bags), np.array([1, 2, 6]))[0]):
        hidden = [np.tanh((p - model.mean) / model.scale @ encode + shift) for p in bag]
        pulls = [math.exp(sum(np.tanh(h @ view) / (1 + np.exp(-(h @ gate))) * weigh)) for h in hidden]
        mean = sum(p * h for p, h in zip(pulls, hidden)) / sum(pulls)
        assert got == pytest.approx(1 / (1 + math.exp(-(mean @ score + base[0]))))


def test_attention_gradient():
    features, passages, labels = DRAW.normal(size=(9, 14)), np.array([2, 3, 4]), np.array([0.0, 1.0, 1.0])
    model = AttentionModel(features)

    def loss() -> float:
        p = model.forward(features, passages)[0]
        return float(-(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean())
    for part, slope in zip(model.parts, model.gradient(features, passages, labels)):
        at = (0,) * part.ndim
        part[at] += 1e-5
        high = loss()
        part[at] -= 2e-5
        assert (high - loss()) / 2e-5 == pytest.approx(slope[at], abs=1e-5)
        part[at] += 1e-5


def test_nearest_vectors(spark):
    vectors = DRAW.normal(size=(400, 8)).tolist()
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [None] + [1.0] * 7), (904, [1.0]), (905, [])]
    frame = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    found = nearest_vectors(frame).toPandas()
    scores = np.array(vectors) @ np.array(vectors).T
    np.fill_diagonal(scores, -np.inf)
    hits = sum(len(set(np.argsort(-scores[q])[:20]) & set(g["vec_id"])) for q, g in found.groupby("query_id"))
    assert found["query_id"].nunique() == 20 and hits >= 0.9 * 400 and found["vec_id"].max() < 400
    assert nearest_vectors(frame.where("vec_id > 899 and vec_id < 904")).count() == 0


def test_large_ids_stay_exact_beside_a_missing_one(spark):
    ids = [2**60 + 1, 2**60 + 3, None]
    rows = [(i, f"word{n} " + " ".join(BASE), "a") for n, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    for run in (exact_duplicates, near_duplicates, lambda d: score_toxicity(d, None), lambda d: code_lengths(d, F.lit(True))):
        assert {r["doc_id"] for r in run(docs).collect()} == set(ids)
    assert all(r["kept"] and r["keep_id"] == r["doc_id"] for r in exact_duplicates(docs).collect())
    assert {r["component_id"] for r in near_duplicates(docs).collect()} == {2**60 + 1, None}
