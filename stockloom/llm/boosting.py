"""Gradient-boosted trees that are fitted on a bounded sample and scored as Spark expressions."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockloom.llm.conditions import Condition, Conjunction, find_best_split
from stockloom.llm.expressions import balanced_sum

LEARNING_RATE = 0.3
LEAF_L2_PENALTY = 1.0
MIN_LEAF_ROWS = 2
ROW_SAMPLE_FRACTION = 0.7
FEATURE_SAMPLE_FRACTION = 0.7


@dataclass(frozen=True)
class Tree:
    """A decision tree node: a leaf value, or a split with ``met`` and ``unmet`` subtrees."""

    value: float
    split: Condition | None = None
    met: "Tree | None" = None
    unmet: "Tree | None" = None

    def predict(self, feature_names: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of the feature matrix."""
        if self.split is None:
            return np.full(len(matrix), self.value)
        mask = self.split.test(matrix[:, feature_names.index(self.split.feature)])
        return np.where(
            mask,
            self.met.predict(feature_names, matrix),
            self.unmet.predict(feature_names, matrix),
        )

    def column(self, features: Column) -> Column:
        """Build a nested conditional expression that evaluates to each row's leaf value."""
        if self.split is None:
            return F.lit(self.value)
        predicate = self.split.test(features[self.split.feature])
        return F.when(predicate, self.met.column(features)).otherwise(
            self.unmet.column(features)
        )

    def paths(self, prefix: Conjunction) -> Iterator[Conjunction]:
        """Yield the decision path to each descendant, where ``prefix`` is the path to this node."""
        if self.split is not None:
            negated = replace(self.split, above=not self.split.above)
            for condition, child in ((self.split, self.met), (negated, self.unmet)):
                path = prefix.narrowed(condition)
                yield path.simplified()
                yield from child.paths(path)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble that predicts the log-odds of label 1 as a prior plus one leaf value per tree."""

    prior: float
    trees: tuple[Tree, ...]

    def log_odds(self, features: Column) -> Column:
        """Return the predicted log-odds as a Spark expression over a struct of features."""
        return balanced_sum(
            [F.lit(self.prior), *(tree.column(features) for tree in self.trees)]
        )


def stable_sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of label 1, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def _fit_tree(
    feature_names: Sequence[str], matrix: np.ndarray, grad_stats: np.ndarray, depth: int
) -> Tree:
    """Fit a tree as one Newton step. Each row of ``grad_stats`` is (residual, Hessian, 1)."""

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[..., 0] ** 2 / (sums[..., 1] + LEAF_L2_PENALTY)

    def split_gain(left: np.ndarray) -> np.ndarray:
        right = total - left
        has_min_rows = np.minimum(left[:, 2], right[:, 2]) >= MIN_LEAF_ROWS
        return np.where(
            has_min_rows, leaf_score(left) + leaf_score(right) - leaf_score(total), 0
        )

    total = grad_stats.sum(axis=0)
    value = float(LEARNING_RATE * total[0] / (total[1] + LEAF_L2_PENALTY))
    split = (
        find_best_split(feature_names, matrix, grad_stats, split_gain)
        if depth
        else None
    )
    if split is None:
        return Tree(value)
    mask = split.test(matrix[:, feature_names.index(split.feature)])
    children = (
        _fit_tree(feature_names, matrix[side], grad_stats[side], depth - 1)
        for side in (mask, ~mask)
    )
    return Tree(value, split, *children)


def fit_boosted_trees(
    feature_names: Sequence[str],
    matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
) -> BoostedTrees:
    """Fit boosted trees on logistic loss, with seeded row and feature subsampling per tree."""
    rng = np.random.default_rng(0)
    prior = prior_log_odds(labels)
    log_odds = np.full(len(labels), prior)
    trees = []
    for _ in range(n_trees):
        probs = stable_sigmoid(log_odds)
        grad_stats = np.column_stack(
            [labels - probs, probs * (1 - probs), np.ones(len(labels))]
        )
        row_mask = rng.random(len(labels)) < ROW_SAMPLE_FRACTION
        feature_idx = np.flatnonzero(
            rng.random(len(feature_names)) < FEATURE_SAMPLE_FRACTION
        )
        tree = _fit_tree(
            [feature_names[i] for i in feature_idx],
            matrix[row_mask][:, feature_idx],
            grad_stats[row_mask],
            depth,
        )
        log_odds += tree.predict(feature_names, matrix)
        trees.append(tree)
    return BoostedTrees(prior, tuple(trees))
