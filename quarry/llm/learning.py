"""Shared parts of the text classifiers: a bounded labelled sample and a logistic fit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a feature table that are computed with at a time; the table itself may hold small integers.
ROWS_AT_A_TIME = 1000


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, learning: Column, rows: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """At most ``rows`` labelled texts to learn from, as ``_key``, ``_text`` and ``_label``.

    The sample is chosen among the labels, by a hash of the key, before any
    text is read, so only it meets the documents.  ``learning`` is a condition
    on the key.  Labels other than 0 and 1 and null keys are left out; of
    several labels for a key the highest counts, of several texts the first in
    order.
    """
    chosen = (
        labels.where(learning & F.col(label).isin(0, 1))
        .groupBy(F.col(key).alias("_key"))
        .agg(F.max(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(rows)
    )
    texts = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    # The sample has ``rows`` rows of two numbers, whatever the tables' size.
    found = texts.join(F.broadcast(chosen), "_key")
    return found.groupBy("_key", "_label").agg(F.min("_text").alias("_text"))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    balanced: bool = False,
    penalty: np.ndarray | None = None,
    rounds: int = 40,
) -> np.ndarray:
    """Weights of a logistic regression by Newton steps, the constant last.

    ``penalty`` is a matrix P whose quadratic form w' P w is added to the mean
    loss.  ``balanced`` gives both labels the same total weight.
    """
    share = labels.mean()
    each = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)) if balanced else np.ones(len(labels))
    quadratic = np.diag(np.r_[np.full(features.shape[1], ridge), 1e-9])
    if penalty is not None:
        quadratic[:-1, :-1] += 2 * penalty
    weights = np.zeros(features.shape[1] + 1)

    def loss(w: np.ndarray) -> float:
        margin = margins(features, w)
        return float((each * (np.logaddexp(0, margin) - labels * margin)).mean() + w @ quadratic @ w / 2)

    now = loss(weights)
    for _ in range(rounds):
        p = sigmoid(margins(features, weights))
        slope, curve = np.zeros(len(weights)), np.zeros(quadratic.shape)
        for at, x in _blocks(features):
            slope += x.T @ (each * (p - labels))[at]
            curve += (x * (each * p * (1 - p))[at, None].astype(x.dtype)).T @ x
        slope, curve = slope / len(features) + quadratic @ weights, curve / len(features) + quadratic
        step = np.linalg.solve(curve + 1e-9 * np.eye(len(weights)), slope)
        size = 1.0
        while (new := loss(weights - size * step)) > now and size > 1e-4:
            size /= 2
        weights, gain, now = weights - size * step, now - new, min(now, new)
        if gain < 1e-9:
            break
    return weights


def _blocks(features: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """A few rows at a time as floating-point numbers, with a column of ones for the constant."""
    kind = np.result_type(features.dtype, np.float32)
    for start in range(0, len(features), ROWS_AT_A_TIME):
        part = features[start : start + ROWS_AT_A_TIME]
        yield slice(start, start + len(part)), np.c_[part, np.ones(len(part), kind)]


def margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of each row's features and the constant, which is the last weight."""
    return np.concatenate([np.empty(0), *[x @ weights for _, x in _blocks(features)]])


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
