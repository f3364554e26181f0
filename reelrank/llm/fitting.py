"""Corpus classifier helpers: majority-vote labels, deterministic bounded sampling and local logistic regression."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.draws import random_bits
from reelrank.runtime import materialize_narrow

_CALIBRATION_PENALTY = 0.1
_DOCUMENTS_PER_TASK = 500


def majority_labels(labels: DataFrame) -> DataFrame:
    """Reduce (id, 0 or 1) rows to ``id, label`` by majority vote. Null votes are ignored and tied ids are dropped."""
    votes = (
        labels.toDF("id", "vote")
        .groupBy("id")
        .agg(F.avg(F.col("vote").cast("double")).alias("vote"))
    )
    return votes.filter(F.col("vote") != 0.5).select(
        "id", (F.col("vote") > 0.5).alias("label")
    )


def sample_bottom_k(
    df: DataFrame, k: int, n_rows: int, random_key: Column
) -> DataFrame:
    """Return the ``k`` rows with the lowest ``random_key``. Rows very unlikely to qualify are filtered out map-side."""
    fraction = (2 * k + 100) / max(n_rows, 1)
    df = df.withColumn("draw", random_key)
    return df.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction).orderBy("draw").limit(k)


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to half of ``max_rows`` from each class of the labelled ``id, text`` rows, with one text per id.

    Returns ``id, label, stands_for, text``, where ``stands_for`` is the sample weight: the number of
    labelled rows of the same class that the row represents. Only the sampled ids are broadcast and
    only their texts are shuffled.
    """
    labelled_ids = materialize_narrow(
        majority_labels(labels).join(texts.select("id").distinct(), "id")
    )
    random_key = random_bits(seed, "labelled texts", "id")
    max_per_class = max_rows // 2
    class_samples = [labelled_ids.limit(0).withColumn("stands_for", F.lit(1.0))]
    n_sampled = 0
    for label, n_rows in labelled_ids.groupBy("label").count().collect():
        ids = sample_bottom_k(
            labelled_ids.filter(F.col("label") == label),
            max_per_class,
            n_rows,
            random_key,
        ).drop("draw")
        class_samples.append(
            ids.withColumn("stands_for", F.lit(max(n_rows / max_per_class, 1.0)))
        )
        n_sampled += min(max_per_class, n_rows)
    sampled_texts = texts.join(
        F.broadcast(reduce(DataFrame.union, class_samples)), "id"
    )
    sample = sampled_texts.groupBy("id", "label", "stands_for").agg(
        F.min("text").alias("text")
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    return sample.repartition(min(parallelism, 1 + n_sampled // _DOCUMENTS_PER_TASK))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    penalty: float,
    initial: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Minimize the L2-penalized log loss with damped Newton steps. The last coefficient is the intercept."""
    design = np.hstack([features, np.ones((len(features), 1))])
    beta = np.zeros(design.shape[1]) + initial

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + penalty / 2 * coefficients @ coefficients
        )

    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(design @ beta / 2)
        grad = design.T @ (weights * (probs - labels)) + penalty * beta
        scaled = design * np.sqrt(weights * probs * (1 - probs))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + penalty * np.eye(len(beta)), grad)
        current_loss = loss(beta)
        if grad @ step < 1e-3:
            break
        while loss(beta - step) > current_loss:
            step /= 2
        beta = beta - step
    return beta


def fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Fit Platt scaling, using smoothed targets to avoid overconfidence when there are few labels."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    return fit_logistic(
        scores,
        targets,
        np.ones(len(labels)) if weights is None else weights,
        _CALIBRATION_PENALTY,
    )
