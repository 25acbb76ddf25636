"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import compress
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    lit,
    octet_length,
    xxhash64,
)

from fundspark.sources.folders import materialize

Model = TypeVar("Model")

_NUM_FOLDS = 3
_NEWTON_STEPS = 50
_L2_PENALTY = 0.01


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic 20% holdout set; null if its ID is null."""
    return crc32(doc_id.cast("string")) % 5 == 0


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of labelled rows and total text bytes in a training sample."""

    rows: int = 20_000
    text_bytes: int = 32_000_000


@dataclass(frozen=True)
class Examples:
    """A feature array and a binary label (0 or 1) for each sampled text."""

    features: list[np.ndarray]
    labels: np.ndarray

    def where(self, mask: np.ndarray) -> "Examples":
        return Examples(list(compress(self.features, mask)), self.labels[mask])


def sample_examples(
    documents: DataFrame, labels: DataFrame, features: Column, limits: SampleLimit
) -> Examples:
    """Sample labelled texts and collect their `features`. `labels` has columns `(doc_id, label)`.

    Sampling is hash-based, so it is independent of partitioning, and the corpus is not shuffled.
    Texts are never truncated. Labels other than 0 and 1 are ignored. Identical texts are
    deduplicated, keeping the highest label, and null text is treated as empty.
    """
    valid_labels = labels.select("doc_id", col("label").try_cast("double")).filter(
        "label IN (0, 1)"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), desc("label")).limit(
        limits.rows
    )
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    deduplicated = labelled.groupBy("text").agg(F.max("label").alias("label"))
    candidates = materialize(
        deduplicated.withColumns(
            {"draw": xxhash64("text"), "size": octet_length("text")}
        )
    )

    sizes = candidates.select("draw", "size").filter(col("size") <= limits.text_bytes)
    cumulative_bytes = F.sum("size").over(Window.orderBy("draw"))
    totals = (
        sizes.orderBy("draw").limit(limits.rows).withColumn("so_far", cumulative_bytes)
    )
    selected_hashes = totals.filter(col("so_far") <= limits.text_bytes).select("draw")
    selected = candidates.join(broadcast(selected_hashes), "draw")
    sample = selected.select("draw", "label", features.alias("features")).toArrow()

    order = np.argsort(sample["draw"].to_numpy())
    arrays = [row.values.to_numpy() for row in sample["features"]]
    return Examples(
        [arrays[i] for i in order], sample["label"].to_numpy()[order].astype(int)
    )


def predict_out_of_fold(
    examples: Examples,
    fit: Callable[[Examples], Model],
    predict: Callable[[Model, list[np.ndarray]], np.ndarray],
) -> np.ndarray:
    """Return each example's `predict` output from a model fitted on the other folds."""
    fold_ids = np.arange(len(examples.labels)) % _NUM_FOLDS
    predictions = [
        predict(
            fit(examples.where(fold_ids != fold)),
            examples.where(fold_ids == fold).features,
        )
        for fold in range(_NUM_FOLDS)
    ]
    return np.concatenate(predictions)[np.argsort(np.argsort(fold_ids, kind="stable"))]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps text features to a probability, with its training loss."""

    slopes: np.ndarray
    intercept: float
    loss: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(features @ self.slopes + self.intercept)


def calibrate(features: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit a probability calibration using Platt scaling.

    Smoothed targets prevent overconfidence on small or single-class samples. With no examples,
    every probability is 0.5.
    """
    num_pos = np.count_nonzero(labels)
    num_neg = np.count_nonzero(labels == 0)
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    inputs = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(inputs.shape[1])

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = inputs @ weights
        cross_entropy = np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
        return cross_entropy + _L2_PENALTY * weights @ weights / 2

    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (predicted - targets) + _L2_PENALTY * weights
        hessian = inputs.T * (predicted * (1 - predicted)) @ inputs
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        if np.abs(step).max() < 1e-6:
            break
        weights = min(
            (weights - step * step_size for step_size in (1, 0.25, 0.05)),
            key=compute_loss,
        )
    return Calibration(weights[:-1], float(weights[-1]), float(compute_loss(weights)))
