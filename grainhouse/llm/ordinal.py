"""Quality scoring with ordinal regression on graded ratings.

In the cumulative-link model (McCullagh, "Regression models for ordinal data", 1980), a text's score is
the sum of its hashed feature weights, and ordered thresholds map scores to grades::

    P(grade > k) = sigmoid(score - threshold[k])
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, inline, lit, xxhash64

from grainhouse.llm.batches import (
    Columns,
    apply_batch_udf,
    build_list_array,
    map_batches,
)
from grainhouse.llm.corpus import TEXT, unwrap_documents, wrap_documents
from grainhouse.llm.features import extract_text_features
from grainhouse.llm.vectors import lengths_to_segment_ids, concat_ranges

_BATCH_ROWS = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        max_rows: Maximum number of rated documents to train on, sampled by a hash of their ids.
        hash_bits: The model has ``2 ** hash_bits`` float32 weights, which also bounds the feature count per text.
        epochs: Number of passes over the sample. Increased for small samples to reach ``min_steps`` updates.
        learning_rate: Initial step size for each weight. Decays as gradients accumulate.
        sparsity: L1 penalty on the summed loss. Keeps most weights at 0, which limits noise on long texts.
    """

    max_rows: int = 20_000
    hash_bits: int = 22
    epochs: int = 5
    min_steps: int = 1500
    learning_rate: float = 3.0
    sparsity: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights shared by all grades, and the ascending thresholds between grades 0, 1, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade >= k), with one row per text and one column per k = 1, 2, ..."""
        text_idx, feature_idx = extract_text_features(
            texts, len(self.weights).bit_length() - 1
        )
        return _sigmoid(
            np.bincount(text_idx, self.weights[feature_idx], len(texts))[:, None]
            - self.thresholds
        )


def fit_grades(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    config: TrainingConfig = TrainingConfig(),
) -> OrdinalModel:
    """Fit the model on ``ratings``, which map each ``doc_id`` to a ``grade`` from 0 to ``n_grades - 1``.

    Ratings with a null id or an invalid grade are ignored. Rows are deduplicated by id, keeping the minimum
    grade and the lexicographically greatest text. With no ratings, the model predicts a uniform distribution.
    """
    if n_grades < 2:
        raise ValueError("there must be two grades at least")
    valid_ratings = (
        ratings.filter(col("grade").between(0, n_grades - 1))
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    matched_ratings = valid_ratings.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_ratings = matched_ratings.orderBy(
        xxhash64("doc_id", lit(config.seed)), "doc_id"
    ).limit(config.max_rows)
    sample = docs.select("doc_id", "text").join(broadcast(sampled_ratings), "doc_id")
    sample = sample.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    featurize = partial(_featurize_batch, hash_bits=config.hash_bits)
    examples = (
        map_batches(sample, featurize, "doc_id bigint, grade int, features array<int>")
        .toArrow()
        .sort_by("doc_id")
    )
    return _fit(
        examples["features"].combine_chunks(),
        examples["grade"].to_numpy(),
        n_grades,
        config,
    )


def score_grades(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add the columns ``expected_grade``, ``tail_probability`` (of at least ``min_grade``) and ``kept``.

    ``kept`` is true if the tail probability is at least ``min_probability``. Null text is scored as empty
    text, and ``kept`` is always false for both.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be between 1 and {len(model.thresholds)}")
    spark = docs.sparkSession
    score_batch = partial(
        _score_batch, model=spark.sparkContext.broadcast(model), min_grade=min_grade
    )
    scores = apply_batch_udf(
        spark,
        score_batch,
        "expected_grade double, tail_probability double",
        text=col(TEXT),
    )
    has_text = coalesce(col(TEXT) != "", lit(False)).alias("has_text")
    scored = wrap_documents(docs).select("document", has_text, inline(array(scores)))
    should_keep = col("has_text") & (col("tail_probability") >= min_probability)
    return unwrap_documents(
        scored, "expected_grade", "tail_probability", kept=should_keep
    )


def loss_gradients(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to each score and each threshold."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = cutpoints[grades]
    upper = cutpoints[grades + 1]
    p_below = _sigmoid(lower - scores)
    p_above = _sigmoid(scores - upper)
    gap_term = 1 / np.expm1(upper - lower)
    cutpoint_grad = np.bincount(
        grades, p_below + gap_term, len(cutpoints)
    ) - np.bincount(grades + 1, p_above + gap_term, len(cutpoints))
    return p_above - p_below, cutpoint_grad[1:-1]


def _fit(
    features: pa.ListArray, grades: np.ndarray, n_grades: int, config: TrainingConfig
) -> OrdinalModel:
    """Train in mini-batches, using FTRL-Proximal (McMahan, 2013) for the weights and AdaGrad for the thresholds."""
    offsets = features.offsets.to_numpy()
    indices = features.values.to_numpy()
    weights, ftrl_z, grad_sq_sum = np.zeros((3, 1 << config.hash_bits), np.float32)

    # Parameterise as the first threshold and the log of each gap, so the thresholds stay ordered.
    prior_cdf = np.cumsum(np.bincount(grades, minlength=n_grades) + 1)[:-1] / (
        len(grades) + n_grades
    )
    thresholds = np.log(prior_cdf / (1 - prior_cdf))
    threshold_params = np.append(thresholds[0], np.log(np.diff(thresholds)))
    param_grad_sq_sum = np.ones(n_grades - 1)

    for epoch, batch in _iter_minibatches(len(grades), config):
        lengths = offsets[batch + 1] - offsets[batch]
        row_idx = lengths_to_segment_ids(lengths)
        feature_idx = indices[concat_ranges(offsets[batch], lengths)]
        score_grad, threshold_grad = loss_gradients(
            np.bincount(row_idx, weights[feature_idx], len(batch)),
            grades[batch],
            thresholds,
        )

        active_idx, inverse = np.unique(feature_idx, return_inverse=True)
        weight_grad = np.bincount(inverse, score_grad[row_idx])
        old_norm = np.sqrt(grad_sq_sum[active_idx])
        grad_sq_sum[active_idx] += weight_grad**2
        new_norm = np.sqrt(grad_sq_sum[active_idx])
        ftrl_z[active_idx] += (
            weight_grad
            - (new_norm - old_norm) / config.learning_rate * weights[active_idx]
        )
        shrunk_z = ftrl_z[active_idx] - np.clip(
            ftrl_z[active_idx], -epoch * config.sparsity, epoch * config.sparsity
        )
        weights[active_idx] = -shrunk_z * config.learning_rate / (1 + new_norm)

        param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        param_grad_sq_sum += param_grad**2
        threshold_params -= (
            0.1 * config.learning_rate * param_grad / np.sqrt(param_grad_sq_sum)
        )
        thresholds = np.cumsum(
            np.append(threshold_params[0], np.exp(threshold_params[1:]))
        )
    return OrdinalModel(weights.copy(), thresholds)


def _iter_minibatches(
    n_rows: int, config: TrainingConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the 1-based epoch number and the row indices of each mini-batch."""
    steps_per_epoch = math.ceil(n_rows / _BATCH_ROWS)
    rng = np.random.default_rng(config.seed)
    epochs = (
        max(config.epochs, math.ceil(config.min_steps / steps_per_epoch))
        if n_rows
        else 0
    )
    for epoch in range(1, epochs + 1):
        for batch in np.array_split(rng.permutation(n_rows), steps_per_epoch):
            yield epoch, batch


def _featurize_batch(piece: pa.RecordBatch, hash_bits: int) -> Columns:
    text_idx, feature_idx = extract_text_features(piece["text"], hash_bits)
    return {
        "doc_id": piece["doc_id"],
        "grade": piece["grade"],
        "features": build_list_array(feature_idx, text_idx, len(piece)),
    }


def _score_batch(piece: pa.RecordBatch, model: Broadcast, min_grade: int) -> Columns:
    tail_probs = model.value.tail_probabilities(piece["text"])
    return {
        "expected_grade": tail_probs.sum(axis=1),
        "tail_probability": tail_probs[:, min_grade - 1],
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
