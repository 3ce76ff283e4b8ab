"""Labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A classifier is fitted on at most so many labelled documents, chosen by a hash of their id.
MOST_LABELLED = 10_000


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed assignment of documents to folds."""
    return F.crc32(doc_id.cast("string")) % folds


def sample_labelled(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """At most ``most`` documents with their labels. Only ids are shuffled to choose them."""
    chosen = labels.filter("doc_id is not null").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(features: np.ndarray, target: np.ndarray, penalty: float, steps: int = 8) -> np.ndarray:
    """Weights of a logistic regression with squared penalty, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = sigmoid(features @ weights)
        slope = features.T @ (p - target) + penalty * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights
