"""A sparse ensemble of conjunctive rules, fitted on a bounded sample and run as Spark expressions.

Based on Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.llm.learning import fit_logistic, smooth_labels


class Condition(NamedTuple):
    """A predicate of the form `feature > threshold` or `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a mapping from feature names to arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Features = dict[str, np.ndarray]


@dataclass(frozen=True)
class RuleOptions:
    """Hyperparameters for candidate rule generation and L1 regularisation."""

    trees: int = 60
    depth: int = 3
    rows_per_tree: int = 4096
    min_leaf_rows: int = 3
    learning_rate: float = 0.2
    lasso: float = 3e-4
    seed: int = 0


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Build a Spark expression for the probability of label 1 from a struct of features."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: Features, labels: np.ndarray, options: RuleOptions = RuleOptions()
) -> RuleEnsemble:
    """Extract a rule from the path to each boosted tree node, then fit rule weights with the lasso.

    With only one class, the model predicts a constant near that class. With no rows, it predicts 0.5.
    """
    # Deduplicate rules that match the same examples, keeping the shortest.
    rules_by_pattern: dict[bytes, Rule] = {}
    for rule in sorted(_generate_candidate_rules(features, labels, options), key=len):
        rules_by_pattern.setdefault(_evaluate_rule(rule, features).tobytes(), rule)
    activations = (
        np.frombuffer(b"".join(rules_by_pattern), bool)
        .reshape(len(rules_by_pattern), len(labels))
        .T
    )
    # Collapse examples with identical rule activations into one weighted row.
    rows_by_pattern: dict[bytes, int] = {}
    row_ids = [
        rows_by_pattern.setdefault(row.tobytes(), i)
        for i, row in enumerate(activations)
    ]
    unique_rows, inverse, counts = np.unique(
        np.array(row_ids, int), return_inverse=True, return_counts=True
    )
    targets = np.bincount(inverse, smooth_labels(labels)) / counts
    intercept, weights = fit_logistic(
        activations[unique_rows], targets, counts, options.lasso
    )
    weighted_rules = zip(rules_by_pattern.values(), weights.tolist())
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in weighted_rules if weight}
    )


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced binary tree to keep the expression shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _generate_candidate_rules(
    features: Features, labels: np.ndarray, options: RuleOptions
) -> Iterator[Rule]:
    """Yield rules from boosted least-squares trees, each using random rows and half the features."""
    if len(np.unique(labels)) < 2:
        return
    rng = np.random.default_rng(options.seed)
    residuals = labels - labels.mean()
    for _ in range(options.trees):
        sampled_rows = rng.permutation(len(labels))[: options.rows_per_tree]
        sampled_features = rng.permutation(sorted(features))[
            : (len(features) + 1) // 2
        ].tolist()
        nodes, leaves = [((), sampled_rows)], []
        while nodes:
            path, node_rows = nodes.pop()
            split = len(path) < options.depth and _find_best_split(
                {name: features[name][node_rows] for name in sampled_features},
                residuals[node_rows],
                options,
            )
            for condition in split or ():
                child_path = _add_condition(path, condition)
                nodes.append(
                    (child_path, node_rows[condition.holds(features)[node_rows]])
                )
                yield child_path
            if path and not split:
                leaves.append((path, residuals[node_rows].mean()))
        for path, leaf_value in leaves:
            residuals[_evaluate_rule(path, features)] -= (
                options.learning_rate * leaf_value
            )


def _add_condition(path: Rule, condition: Condition) -> Rule:
    """Add a condition, replacing any existing one with the same feature and direction."""
    return tuple(
        sorted(
            [
                *(existing for existing in path if existing[:2] != condition[:2]),
                condition,
            ]
        )
    )


def _find_best_split(
    features: Features, residuals: np.ndarray, options: RuleOptions
) -> tuple[Condition, Condition] | None:
    """Return the left and right conditions of the split that most reduces squared error, if any.

    The threshold is the midpoint between two adjacent feature values.
    """
    n_rows = len(residuals)
    best_split = None
    best_gain = 1e-12
    n_left = np.arange(1, n_rows)
    is_valid = np.minimum(n_left, n_rows - n_left) >= options.min_leaf_rows
    for name, values in features.items() if is_valid.any() else ():
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
        gains = (
            left_sums**2
            / (n_left * (n_rows - n_left))
            * (is_valid & (sorted_values[:-1] < sorted_values[1:]))
        )
        if gains[idx := gains.argmax()] > best_gain:
            best_split = (name, float(sorted_values[idx : idx + 2].mean()))
            best_gain = gains[idx]
    return best_split and (
        Condition(best_split[0], False, best_split[1]),
        Condition(best_split[0], True, best_split[1]),
    )
