"""Training-set sampling and logistic regression shared by the quality and toxicity classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm import documents
from broadsheet.operators.ordering import top_k_per_group, take_ordered

_MAX_STEPS = 1000
_FEATURES_PER_ROUND = 20
_TOLERANCE = 5e-7


def assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold using the CRC-32 of its id as a string, modulo `n_folds`."""
    return F.crc32(documents.doc_id().cast("string").cast("binary")) % n_folds


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample up to `max_examples` documents by id hash, returning `doc_id`, `text` and `label`.

    Null ids and labels other than 0 and 1 are ignored. Conflicting labels for an id resolve to 1.
    If an id has several texts, the first in code point order is used.
    """
    valid_labels = labels.select(documents.doc_id(), F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_labels = labels_by_id.join(
        docs.select(documents.doc_id()).distinct(), "doc_id"
    )
    sampled_labels = take_ordered(
        matched_labels, max_examples, [f"xxhash64({seed}, doc_id)", "doc_id"]
    )
    examples = docs.select(documents.doc_id(), documents.text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return top_k_per_group(examples, "doc_id", 1, ["text"]).drop("rank")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Apply Platt's label smoothing (the rule of succession) to keep fitted weights finite."""
    n_positives = labels.sum()
    return np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray | None = None,
    lasso: float = 0.0,
) -> tuple[float, np.ndarray]:
    """Fit an L1-regularised logistic regression and return its intercept and weights.

    Minimises mean log-loss plus `lasso` times the L1 norm of the weights. `counts` gives the number
    of examples each row represents. Features enter the active set in small batches, largest
    absolute gradient first, until no inactive feature could lower the objective. Empty input gives
    all-zero weights.
    """
    if not len(targets):
        return 0.0, np.zeros(features.shape[1])
    sample_weights = (
        np.full(len(targets), 1 / len(targets))
        if counts is None
        else counts / counts.sum()
    )
    means = np.einsum("r,rf->f", sample_weights, features)
    design = np.vstack([np.ones(len(targets)), features.T - means[:, None]])
    weights = np.zeros(len(design))
    active = np.array([0])
    while True:
        weights[active] = _proximal_gradient_descent(
            design[active], targets, sample_weights, weights[active], lasso
        )
        kkt_violations = (
            np.abs(_log_loss_gradient(design, targets, sample_weights, weights)) - lasso
        )
        kkt_violations[active] = 0
        candidates = np.argsort(-kkt_violations, kind="stable")[:_FEATURES_PER_ROUND]
        if kkt_violations[candidates[0]] <= _TOLERANCE:
            return float(weights[0] - means @ weights[1:]), weights[1:]
        active = np.r_[active, candidates[kkt_violations[candidates] > _TOLERANCE]]


def _log_loss_gradient(
    design: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    # Use einsum instead of `@`: on a busy machine, BLAS thread contention dominates the runtime.
    errors = sigmoid(np.einsum("f,fr->r", weights, design)) - targets
    return np.einsum("fr,r->f", design, sample_weights * errors)


def _proximal_gradient_descent(
    design: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    weights: np.ndarray,
    lasso: float,
) -> np.ndarray:
    """Run accelerated proximal gradient descent with restarts, adapting the step size to curvature."""
    penalties = np.r_[0, np.full(len(weights) - 1, lasso)]
    lookahead = weights
    step_size = 1.0
    momentum_steps = 0
    for _ in range(_MAX_STEPS):
        gradient = _log_loss_gradient(design, targets, sample_weights, lookahead)
        updated = lookahead - step_size * gradient
        updated = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * penalties, 0
        )
        delta = updated - lookahead
        if np.abs(delta).max() < step_size * _TOLERANCE:
            return updated
        if (
            step_size
            * (_log_loss_gradient(design, targets, sample_weights, updated) - gradient)
            @ delta
            > delta @ delta
        ):
            step_size /= 2
            continue
        momentum_steps = 0 if delta @ (updated - weights) < 0 else momentum_steps + 1
        weights, lookahead, step_size = (
            updated,
            updated + momentum_steps / (momentum_steps + 3) * (updated - weights),
            step_size * 1.1,
        )
    return weights
