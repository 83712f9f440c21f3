"""Labelled rows for fitting classifiers, with a third of all documents held out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """Whether a document belongs to the third whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_labels(labels: DataFrame, column: str, bound: int) -> DataFrame:
    """``doc_id, label`` of about ``bound`` rows at most outside the held-out third.

    Which rows are taken depends on a hash of the id alone.  Null labels and ids are left
    out, and of several rows for one id the smallest label counts.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1) & ~held_out())
    share = min(1.0, bound / max(1, rows.count()))
    taken = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    return taken.groupBy("doc_id").agg(F.min(column).cast("int").alias("label"))


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 30, prior: np.ndarray | None = None) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the constant.

    Weights are drawn towards ``prior`` (zero unless given) where the rows say little.
    """
    x = np.column_stack([x, np.ones(len(x))])
    start = np.zeros(x.shape[1]) if prior is None else np.asarray(prior, float)
    w = start.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + ridge * (w - start))
    return w
