"""Severity of toxic text by cumulative-link ordinal regression.

One weight per sparse text feature is shared by all grades; ordered thresholds
divide the weighted sum into grades.  The score is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from strata.llm.common import body, filled_id, real_id
from strata.llm.quality import labelled_sample
from strata.llm.text_arrays import LETTERS, chunks, hash_words, split_words

FIT_ROWS = 12_000
FEATURES = 4096
CLEAR = 3.0
STEM = 4


def text_features(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Hashes of each text's distinct words and of the first letters of its longer words."""
    words = split_words(texts, LETTERS)
    longer = np.flatnonzero(words.lengths > STEM)
    stems = hash_words(words.data, words.starts[longer], np.full(len(longer), STEM)) ^ np.uint64(1)
    bounds = np.searchsorted(longer, words.bounds)
    for i in range(len(texts)):
        yield np.unique(np.concatenate([words.hashes[words.bounds[i]:words.bounds[i + 1]], stems[bounds[i]:bounds[i + 1]]]))


def _link(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """Weights of the features, in order of their hashes, and the ordered thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, found: np.ndarray) -> float:
        """Expected grade: the sum over thresholds of the chance to pass each."""
        at = np.searchsorted(self.features, found)
        at = at[self.features[np.minimum(at, len(self.features) - 1)] == found] if len(self.features) else at[:0]
        return float(_link(self.weights[at].sum() - self.thresholds).sum())


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> OrdinalModel:
    """Fit weights and thresholds to graded feature sets by gradient descent.

    The ``FEATURES`` features whose presence tells most about a grade above
    zero take part, if it is ``CLEAR`` standard deviations from chance; the
    others have no weight.
    """
    levels = int(grades.max(initial=1))
    doc, found = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
    names, place = np.unique(found, return_inverse=True)
    toxic = grades > 0
    both, hits = np.bincount(place, minlength=len(names)), np.bincount(place, weights=toxic[doc], minlength=len(names))
    usual = toxic.mean()
    strength = np.abs(hits - usual * both) / np.sqrt(usual * (1 - usual) * both + 1)
    strength[both < 5] = 0
    chosen = np.zeros(len(names), dtype=bool)
    chosen[np.argsort(-strength)[:FEATURES]] = True
    chosen &= strength >= CLEAR
    used = chosen[place]
    doc, place = doc[used], (np.cumsum(chosen) - 1)[place[used]]
    weights, gaps = np.zeros(int(chosen.sum())), np.ones(levels)
    passed = grades[:, None] > np.arange(levels)
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros(levels), np.zeros(levels)]
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        total = np.bincount(doc, weights=weights[place], minlength=len(rows))
        error = (_link(total[:, None] - thresholds) - passed) / len(rows)
        to_gaps = -np.cumsum(error.sum(axis=0)[::-1])[::-1] * np.concatenate([[1.0], np.exp(gaps[1:])])
        to_weights = np.bincount(place, weights=error.sum(axis=1)[doc], minlength=len(weights)) + decay * weights / len(weights)
        for value, slope, first, second in ((weights, to_weights, *moments[:2]), (gaps, to_gaps, *moments[2:])):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            value -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return OrdinalModel(names[chosen], weights, np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])])))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> OrdinalModel | None:
    """Learn from at most ``rows`` labelled documents; None without labelled words.

    ``labels.toxic`` holds the grades, from 0 for clean text.  The model has a
    threshold for each grade above 0 that the labels hold, so labels that only say
    toxic or not give one, and the severity is then the chance that a text is toxic.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for texts in chunks(batch["body"]):
                found = [f.tobytes() for f in text_features(texts)]
                yield pd.DataFrame({"label": batch["label"].iloc[at:at + len(texts)].to_numpy(), "features": found})
                at += len(texts)
    found = labelled_sample(docs, labels, "toxic", rows).mapInPandas(run, "label int, features binary").toPandas()
    sets = [np.frombuffer(f, dtype=np.uint64) for f in found["features"]]
    if not sum(map(len, sets)):
        return None
    return fit_ordinal(sets, found["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """Expected severity of every whole text: doc_id, severity, grade and toxic.

    ``grade`` is the severity rounded, ``toxic`` whether it is 0.5 or more.
    Null text counts as empty; without a model every severity is 0.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [model.expected(found) if model else 0.0 for texts in chunks(batch["body"]) for found in text_features(texts)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "severity": np.array(scores, dtype=float)})
    scored = docs.select(filled_id(), body().alias("body")).mapInPandas(run, "doc_id long, severity double")
    return scored.withColumn("doc_id", real_id()).selectExpr("doc_id", "severity", "cast(round(severity) as int) as grade", "severity >= 0.5 as toxic")
