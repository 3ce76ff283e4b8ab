"""Scoring documents by quality with a model learnt from preferences.

A Bradley-Terry model gives each document a strength, linear in simple measures of its
text. It is learnt from pairs of a good and a bad document: the chance that the good one is
preferred is the logistic function of the difference of their strengths. The strength
that separates accepted from rejected documents is the quantile at the share of bad ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.labelled import fit_logistic, sample_labelled, sigmoid
from quoteflow.llm.words import Words, find_words, slices, word_hashes

#: Pairs that the model is learnt from.
PAIRS = 40_000

_SETS = [range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1), range(ord("0"), ord("9") + 1), b".,;:'\"()-", b"!?", b"|", b"*#$%&@^~+=<>_{}[]\\/", b"\n"]
#: The kind of each byte: one of the sets above, or none.
_KIND = np.full(256, len(_SETS), dtype=np.uint8)
for _number, _members in enumerate(_SETS):
    _KIND[list(_members)] = _number


def _measures(words: Words) -> np.ndarray:
    """One row of measures per text: shares of kinds of characters, word lengths, repetition."""
    texts, n_words = len(words.first) - 1, words.counts()
    size = np.diff(words.offsets)
    text_of = np.repeat(np.arange(texts), size)
    kinds = np.bincount(text_of * (len(_SETS) + 1) + _KIND[words.data], minlength=texts * (len(_SETS) + 1)).reshape(texts, -1)
    hashes, first = word_hashes(words), words.first
    distinct, most = np.zeros(texts), np.zeros(texts)
    for t in np.flatnonzero(n_words):
        _, counts = np.unique(hashes[first[t] : first[t + 1]], return_counts=True)
        distinct[t], most[t] = len(counts), counts.max()
    some_words, some_bytes = np.maximum(n_words, 1), np.maximum(size, 1)[:, None]
    shares = kinds[:, :-1] / some_bytes
    # Long texts repeat words by nature, so distinct words are measured against a power.
    repetition = [distinct / some_words, np.log1p(distinct) / np.log1p(some_words), most / some_words]
    lengths = np.bincount(words.text_of(), weights=words.end - words.start, minlength=texts) / some_words
    return np.column_stack([np.sqrt(shares), *repetition, np.log1p(lengths), np.log1p(n_words), np.minimum(n_words, 20) / 20])


def text_measures(texts: pa.Array) -> np.ndarray:
    return np.concatenate([_measures(find_words(texts[a:b], fold_case=False)) for a, b in slices(texts)] or [np.zeros((0, 14))])


class QualityModel(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, measures: np.ndarray) -> np.ndarray:
        """From 0 to 1; 0.5 is the threshold."""
        return sigmoid((measures - self.mean) / self.spread @ self.weights - self.threshold)


def learn_preferences(measures: np.ndarray, good: np.ndarray, pairs: int = PAIRS) -> QualityModel:
    """Fit strengths to random pairs of a good and a bad document. With labels of one kind
    only, there is nothing to prefer: every document scores on the labelled side."""
    mean, spread = (measures.mean(axis=0), measures.std(axis=0) + 1e-6) if len(measures) else (0.0, 1.0)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return QualityModel(np.zeros(14), np.ones(14), np.zeros(14), 1.0 if len(worse) else -1.0)
    scaled = (measures - mean) / spread
    draw = np.random.default_rng(7)
    a, b = draw.choice(better, pairs), draw.choice(worse, pairs)
    side = draw.random(pairs) < 0.5  # half of the pairs the other way round
    weights = fit_logistic(np.where(side[:, None], scaled[a] - scaled[b], scaled[b] - scaled[a]), side.astype(float), penalty=1.0)
    strength = np.sort(scaled @ weights)
    return QualityModel(mean, spread, weights, float((strength[len(worse) - 1] + strength[len(worse)]) / 2))


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality: 1 good, 0 bad), at most
    ``labelled.MOST_LABELLED`` of them. Rows without a label don't count."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_measures(texts)), pa.list_(pa.float64()))

    rows = sample_labelled(documents, labels.filter("quality is not null").select("doc_id", "quality")).select(measure("text"), "quality").collect()
    return learn_preferences(np.array([r[0] for r in rows]).reshape(-1, 14), np.array([r[1] == 1 for r in rows], dtype=bool))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Quality from 0 to 1; the model accepts from 0.5. Null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_measures(texts)), pa.float64())

    return score(text)


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model accepts, with all their columns."""
    return documents.filter(quality_score(F.col("text"), fit_quality(documents, labels)) >= 0.5)
