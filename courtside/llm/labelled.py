"""Bounded samples of labelled texts, and a small logistic calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    per_class: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    learn: Column | None = None,
) -> DataFrame:
    """(text, label) of at most per_class documents with label 0 and as many with 1.

    learn restricts the rows of labels to learn from. The sample is the same on
    every run: it takes the lowest hashes of the ids. A document whose labels
    disagree counts with the highest. As the sample of ids is bounded, it is
    broadcast and the texts are read where they lie.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    known = known if learn is None else known.where(learn)
    known = known.groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("label"))
    order = F.xxhash64("_id", F.lit(5))
    parts = [known.where(F.col("label") == value).orderBy(order, "_id").limit(per_class) for value in (0, 1)]
    sample = F.broadcast(parts[0].unionByName(parts[1]))
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text"))
    return texts.join(sample, F.col("_doc") == F.col("_id")).select("text", "label")


class Logistic:
    """Regularised logistic regression on standardised features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, penalty: float = 0.01):
        self.mean, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-9
        x = self._prepared(features)
        self.weights = np.zeros(x.shape[1])
        loss = self._loss(x, labels, penalty, self.weights)
        for _ in range(100):
            p = self._sigmoid(x @ self.weights)
            curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(self.weights))
            step = np.linalg.solve(curve, x.T @ (labels - p) - penalty * self.weights)
            while (lower := self._loss(x, labels, penalty, self.weights + step)) > loss and np.abs(step).max() > 1e-9:
                step /= 2
            if loss - lower < 1e-9:
                break
            self.weights, loss = self.weights + step, lower

    def _prepared(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack((np.ones(len(features)), (features - self.mean) / self.spread))

    @staticmethod
    def _loss(x: np.ndarray, labels: np.ndarray, penalty: float, weights: np.ndarray) -> float:
        odds = x @ weights
        return float((np.logaddexp(0, odds) - labels * odds).sum() + penalty / 2 * weights @ weights)

    @staticmethod
    def _sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -500, 500)))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return self._sigmoid(self._prepared(features) @ self.weights)
