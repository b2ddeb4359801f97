"""Document quality by attention over passages.

A document is a bag of passages and only the document has a label.  Each
passage is encoded, gated attention weighs the passages, and the weighted mean
of their encodings gives the score; encoder, attention and score are learned
together from the document labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import body
from strata.llm.text_arrays import chunks, split_words

PASSAGE_WORDS = 48
FIT_ROWS = 6000
THRESHOLD = 0.3
HIDDEN, GATE = 16, 8

#: Kinds of bytes whose share of a passage is a feature.
KINDS = [range(65, 91), range(97, 123), range(48, 58), b"!", b"|", b"#$%&*@^~=+<>{}[]\\/_", b".,;:?'\"()-", range(128, 256)]
_KIND = np.full(256, len(KINDS), dtype=np.uint8)
for _i, _bytes in enumerate(KINDS):
    _KIND[list(_bytes)] = _i
FEATURES = len(KINDS) + 6


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of ``PASSAGE_WORDS`` words, and passages per text.

    A text without words has one passage, with all features zero.
    """
    words = split_words(texts)
    counts = np.diff(words.bounds)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    out = np.zeros((int(passages.sum()), FEATURES), dtype=np.float32)
    if not len(words.starts):
        return out, passages
    text = np.repeat(np.arange(len(texts)), counts)
    first = np.cumsum(passages) - passages
    place = first[text] + (np.arange(len(text)) - words.bounds[text]) // PASSAGE_WORDS
    heads = np.flatnonzero(np.diff(place, prepend=-1))
    filled, n = place[heads], np.diff(np.append(heads, len(place)))
    start, stop = words.starts[heads], (words.starts + words.lengths)[np.append(heads[1:], len(place)) - 1]
    size = np.add.reduceat(words.lengths, heads)
    kind = _KIND[words.data]
    for i in range(len(KINDS)):
        sums = np.cumsum(kind == i, dtype=np.int32)
        out[filled, i] = (sums[stop - 1] - sums[start] + (kind[start] == i)) / size
    again = (np.diff(words.hashes, prepend=np.uint64(0)) == 0) & (np.diff(place, prepend=-1) == 0)
    order = np.lexsort((words.hashes, place))
    new = (np.diff(words.hashes[order], prepend=np.uint64(0)) != 0) | (np.diff(place[order], prepend=-1) != 0)
    out[filled, len(KINDS):] = np.stack([
        np.add.reduceat(again.astype(np.int64), heads) / n, np.add.reduceat(new.astype(np.int64), heads) / n, size / n / 10,
        np.sqrt(np.add.reduceat(words.lengths.astype(np.float64) ** 2, heads) / n) / 10, n / PASSAGE_WORDS, (stop - start - size) / n,
    ], axis=1)
    return out, passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and score; ``parts`` holds the weights."""

    def __init__(self, features: np.ndarray, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        d = features.shape[1]
        self.parts = [draw.normal(0, s, shape) for s, shape in (
            (d ** -0.5, (d, HIDDEN)), (0, HIDDEN), (HIDDEN ** -0.5, (HIDDEN, GATE)), (HIDDEN ** -0.5, (HIDDEN, GATE)),
            (GATE ** -0.5, GATE), (HIDDEN ** -0.5, HIDDEN), (0, 1))]

    def forward(self, features: np.ndarray, passages: np.ndarray) -> tuple:
        """Scores of the bags, and the values that the gradient needs."""
        encode, shift, view, gate, weigh, score, base = self.parts
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        first, bag = np.cumsum(passages) - passages, np.repeat(np.arange(len(passages)), passages)
        h = np.tanh(x @ encode + shift)
        t, s = np.tanh(h @ view), _sigmoid(h @ gate)
        pull = np.exp(np.clip((t * s) @ weigh, -30, 30))
        share = pull / np.add.reduceat(pull, first)[bag]
        z = np.add.reduceat(share[:, None] * h, first)
        return _sigmoid(z @ score + base), (x, first, bag, h, t, s, share, z)

    def gradient(self, features: np.ndarray, passages: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean log loss for each of ``parts``."""
        encode, shift, view, gate, weigh, score, base = self.parts
        p, (x, first, bag, h, t, s, share, z) = self.forward(features, passages)
        error = (p - labels) / len(labels)
        to_h = np.outer(error, score)[bag]
        pull = share * (h * to_h).sum(axis=1)
        pull -= share * np.add.reduceat(pull, first)[bag]
        to_t, to_s = np.outer(pull, weigh) * s * (1 - t * t), np.outer(pull, weigh) * t * s * (1 - s)
        to_x = (share[:, None] * to_h + to_t @ view.T + to_s @ gate.T) * (1 - h * h)
        return [x.T @ to_x, to_x.sum(axis=0), h.T @ to_t, h.T @ to_s, (t * s).T @ pull, z.T @ error, error.sum(keepdims=True)]

    def fit(self, features: np.ndarray, passages: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.02) -> AttentionModel:
        first, second = [np.zeros_like(p) for p in self.parts], [np.zeros_like(p) for p in self.parts]
        for step in range(1, steps + 1):
            for i, g in enumerate(self.gradient(features, passages, labels)):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.99 * second[i] + 0.01 * g * g
                self.parts[i] = self.parts[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
        return self


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents, drawn by a hash of their id: body and label."""
    drawn = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", body().alias("body")).join(F.broadcast(drawn), "doc_id").select("body", "label")


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> AttentionModel | None:
    """Learn from at most ``rows`` labelled documents; None if there are none."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for texts in chunks(batch["body"]):
                features, passages = passage_features(texts)
                parts = np.split(features, np.cumsum(passages)[:-1])
                yield pd.DataFrame({"label": batch["label"].iloc[at:at + len(texts)].to_numpy(), "features": [p.ravel() for p in parts]})
                at += len(texts)
    found = labelled_sample(docs, labels, "quality", rows).mapInPandas(run, "label int, features array<float>").toPandas()
    if found.empty:
        return None
    passages = found["features"].map(len).to_numpy() // FEATURES
    features = np.concatenate(found["features"].to_list()).reshape(-1, FEATURES)
    return AttentionModel(features).fit(features, passages, found["label"].to_numpy(dtype=float))


def quality_score(model: AttentionModel | None, text: Column) -> Column:
    """The score of each whole text, from 0 to 1; 0.5 without a model."""
    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        found = [model.forward(*passage_features(texts))[0] if model else np.full(len(texts), 0.5) for texts in chunks(column)]
        return pd.Series(np.concatenate(found) if found else [], dtype=float)
    return score(text)


def score_quality(docs: DataFrame, model: AttentionModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text: doc_id, score from 0 to 1, and predicted.

    ``predicted`` is 1 at ``threshold`` or more.  Null text counts as empty and
    empty texts have a score too.  Labels, language, source and id have no part
    in a score.  An empty table gives no rows.
    """
    scored = docs.select("doc_id", quality_score(model, body()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
