"""Toxicity by a chain of classifiers.

The categories are predicted one after the other. Each has a linear model of the words and
beginnings of words that tell it best, and of the probabilities of all earlier categories. In training, those
probabilities are out-of-fold: they come from models that haven't seen the document, as
it will be for new documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.llm.labelled import fit_logistic, sample_labelled, sigmoid
from quoteflow.llm.words import ALPHANUMERIC, Words, find_words, slices, word_hashes

#: Words that each category's model looks at, and the documents a word has to occur in.
WORDS_PER_CATEGORY = 200
LEAST_DOCUMENTS = 5
#: Besides whole words, their first bytes count: they catch inflected and compound forms.
BEGINNINGS = (4, 5, 6, 7)
FOLDS = 5


class ToxicityChain(NamedTuple):
    """``weights``: for each category those of the words, of earlier categories, and a constant."""

    categories: list[str]
    vocabulary: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, present: np.ndarray) -> np.ndarray:
        """One column per category, for rows that say which words are present."""
        inputs = present
        for weights in self.weights:
            inputs = np.column_stack([inputs, sigmoid(np.column_stack([inputs, np.ones(len(inputs))]) @ weights)])
        return inputs[:, present.shape[1] :]


def _parts(words: Words) -> np.ndarray:
    """Hashes of each word and of its beginnings, a row per word."""
    return np.stack([word_hashes(words), *(word_hashes(words, n) for n in BEGINNINGS)], axis=1)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _distinct_words(texts: pa.Array) -> pa.Array:
    found = []
    for a, b in slices(texts):
        words = find_words(texts[a:b], ALPHANUMERIC)
        hashes = _parts(words).view(np.int64)
        found += [np.unique(hashes[x:y]) for x, y in zip(words.first, words.first[1:], strict=False)]
    return pa.array(found, pa.list_(pa.int64()))


def presence(texts: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """Which words of the sorted ``vocabulary`` each text has."""
    present = np.zeros((len(texts), len(vocabulary)), dtype=np.float32)
    for a, b in slices(texts) if len(vocabulary) else ():
        words = find_words(texts[a:b], ALPHANUMERIC)
        hashes = _parts(words)
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[at] == hashes
        present[a + words.text_of()[np.nonzero(known)[0]], at[known]] = 1
    return present


def _telling_words(labelled: DataFrame, categories: list[str]) -> np.ndarray:
    """The words whose presence differs most between documents in and out of a category."""
    words = labelled.select(*categories, F.explode(_distinct_words("text")).alias("word"))
    with_word = words.groupBy("word").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).filter(F.col("n") >= LEAST_DOCUMENTS)
    total = labelled.agg(F.count("*"), *(F.sum(c) for c in categories)).first()
    chosen = set()
    for category, inside in zip(categories, total[1:], strict=True):
        if inside and inside < total[0]:
            k, n = F.col(category), F.col("n")
            odds = F.log((k + 0.5) / (inside - k + 0.5)) - F.log((n - k + 0.5) / (total[0] - inside - n + k + 0.5))
            error = F.sqrt(1 / (k + 0.5) + 1 / (n - k + 0.5))
            chosen |= {r[0] for r in with_word.orderBy(F.desc(F.abs(odds / error)), "word").select("word").limit(WORDS_PER_CATEGORY).collect()}
    return np.sort(np.array(sorted(chosen), dtype=np.int64).view(np.uint64))


def learn_chain(present: np.ndarray, targets: np.ndarray, categories: list[str], vocabulary: np.ndarray) -> ToxicityChain:
    """Fit the models in order; ``targets`` has a column of 0 and 1 per category."""
    inputs, weights = present.astype(float), []
    fold = np.arange(len(present)) % FOLDS
    for target in targets.T:
        features = np.column_stack([inputs, np.ones(len(inputs))])
        weights.append(fit_logistic(features, target, penalty=1.0))
        unseen = np.zeros(len(target))
        for k in range(FOLDS):
            unseen[fold == k] = sigmoid(features[fold == k] @ fit_logistic(features[fold != k], target[fold != k], penalty=1.0))
        inputs = np.column_stack([inputs, unseen])
    return ToxicityChain(categories, vocabulary, weights)


def fit_toxicity(documents: DataFrame, labels: DataFrame, categories: list[str]) -> ToxicityChain:
    """Learn from ``labels``: ``doc_id`` and a column of 0 and 1 per category, in chain order.

    Rows with a missing label don't count; at most ``labelled.MOST_LABELLED`` are used.
    """
    labelled = sample_labelled(documents, labels.select("doc_id", *categories).dropna())
    vocabulary = _telling_words(labelled, categories)

    @F.arrow_udf("array<int>")
    def words_present(texts: pa.Array) -> pa.Array:
        return pa.array([np.flatnonzero(x).astype(np.int32) for x in presence(texts, vocabulary)], pa.list_(pa.int32()))

    rows = labelled.select("doc_id", words_present("text"), *categories).collect()
    rows.sort(key=lambda r: r[0])
    present = np.zeros((len(rows), len(vocabulary)))
    for i, row in enumerate(rows):
        present[i, row[1]] = 1
    return learn_chain(present, np.array([r[2:] for r in rows], dtype=float).reshape(-1, len(categories)), categories, vocabulary)


def toxicity(text: Column, chain: ToxicityChain) -> Column:
    """A struct with the probability of each category. Null and empty texts have no words."""

    @F.arrow_udf("struct<" + ", ".join(f"`{c}`: double" for c in chain.categories) + ">")
    def predict(texts: pa.Array) -> pa.Array:
        found = chain.probabilities(presence(texts, chain.vocabulary))
        return pa.StructArray.from_arrays([pa.array(x, pa.float64()) for x in found.T], chain.categories)

    return predict(text)
