"""Labelled samples and the logistic model that turns document measures into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from 0, by the checksum of its id; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_documents: int) -> DataFrame:
    """``text`` and ``label`` of about ``max_documents`` labelled documents, all if there are fewer.

    A document enters by a hash of its id, so a rerun takes the same ones."""
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    share = max_documents / max(1, known.count())
    chosen = known.filter((F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(3)), 11) / F.lit(float(2**53))) < share)
    return docs.join(chosen, "doc_id").select("doc_id", "text", "label")


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights, the constant last, by Newton's method. Without both labels the weights are 0 but for the constant."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    if len(y) == 0:
        return w
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += change
        if np.abs(change).max() < 1e-8:
            break
    return w


def probability(measures: list[Column], weights: np.ndarray) -> Column:
    """The fitted probability as an expression."""
    total = F.lit(float(weights[-1]))
    for measure, weight in zip(measures, weights):
        total = total + measure * F.lit(float(weight))
    return 1 / (1 + F.exp(-total))
