"""Labelled training samples and the small linear model shared by the text scorers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most labelled documents a model is fitted on; scoring always covers all rows.
MAX_TRAINING_ROWS = 12_000
# Training rows that are worked on at once, to bound the driver's memory.
ROWS_AT_ONCE = 1024


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids that no model may learn from (null ids too)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(True))


def training_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int = MAX_TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Texts and 0/1 labels (columns ``text`` and ``label``) of labelled rows that
    are not held out: all of them, or ``max_rows`` picked by a hash of their id.

    At most ``max_rows`` ids are broadcast to the scan of the documents.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & ~held_out(F.col(id_col)))
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_rows)
    )
    texts = documents.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "_id").select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, target: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Logistic regression on soft targets by Newton steps; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x), dtype=x.dtype)])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        slope, curve = penalty * weights, np.diag(penalty)
        for first in range(0, len(x), ROWS_AT_ONCE):
            part = x[first : first + ROWS_AT_ONCE].astype(float)
            p = sigmoid(part @ weights)
            slope += part.T @ (p - target[first : first + ROWS_AT_ONCE])
            curve = curve + (part * (p * (1 - p) + 1e-6)[:, None]).T @ part
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights
