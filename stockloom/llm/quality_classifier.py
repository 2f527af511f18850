"""Score document quality with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Boosted trees generate candidate rules over text statistics, a lasso selects a sparse subset, and
the resulting column expression scores the corpus in a single scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.llm.boosting import fit_boosted_trees, prior_log_odds, stable_sigmoid
from stockloom.llm.conditions import Conjunction
from stockloom.llm.expressions import (
    balanced_sum,
    bind_once,
    with_cached_expression,
    sigmoid,
    text_or_empty,
)
from stockloom.llm.labelled import collect_examples, sample_labelled_texts
from stockloom.llm.text_statistics import text_counts, text_features

MAX_LASSO_STEPS = 200_000
LASSO_TOLERANCE = 0.01


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    weighted_rules: tuple[tuple[float, Conjunction], ...]

    def log_odds(self, features: Column) -> Column:
        """Return the log-odds as a Spark expression over a struct of features."""
        terms = (
            F.when(rule.column(features), weight).otherwise(0.0)
            for weight, rule in self.weighted_rules
        )
        return balanced_sum([F.lit(self.intercept), *terms])

    def __str__(self) -> str:
        lines = (f"{weight:+.3f} if {rule}" for weight, rule in self.weighted_rules)
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_lasso_logistic(
    matches: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L1-regularised logistic regression and return the intercept followed by the weights.

    ``matches`` is a boolean matrix. The objective is mean log-loss plus ``penalty`` times the L1
    norm of the weights. Accelerated proximal gradient descent runs until the optimality conditions
    hold to within 1% of the penalty.
    """
    packed = np.packbits(np.column_stack([matches, labels == 1]), axis=1)
    _, unique_indices, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    freqs = counts / len(labels)
    y = labels[unique_indices]
    means = freqs @ matches[unique_indices]
    design = np.column_stack(
        [np.ones(len(unique_indices)), matches[unique_indices] - means]
    )
    step = 4 / np.linalg.norm(design * np.sqrt(freqs)[:, None], 2) ** 2
    shrinkage = step * penalty * (np.arange(design.shape[1]) > 0)

    weights = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    for _ in range(MAX_LASSO_STEPS):
        proposal = lookahead - step * design.T @ (
            freqs * (stable_sigmoid(design @ lookahead) - y)
        )
        updated = np.sign(proposal) * np.maximum(np.abs(proposal) - shrinkage, 0)
        if np.abs(updated - lookahead).max() < LASSO_TOLERANCE * step * penalty:
            return np.r_[updated[0] - means @ updated[1:], updated[1:]]
        should_restart = (lookahead - updated) @ (updated - weights) > 0
        momentum_steps = 0 if should_restart else momentum_steps + 1
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)
    raise RuntimeError(f"the lasso did not converge in {MAX_LASSO_STEPS} steps")


def fit_rule_ensemble(
    feature_names: Sequence[str],
    matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 30,
    depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit lasso weights to boosted tree paths, keeping the simplest path per distinct row split."""

    def complexity(path: Conjunction) -> tuple[int, float]:
        return len(path.conditions), -sum(
            condition.margin for condition in path.conditions
        )

    trees = fit_boosted_trees(feature_names, matrix, labels, n_trees, depth).trees
    path_by_split = {}
    for path in sorted(
        (p for tree in trees for p in tree.paths(Conjunction())), key=complexity
    ):
        covered = path.covers(feature_names, matrix)
        path_by_split.setdefault((covered == covered[0]).tobytes(), path)
    rules = list(path_by_split.values())
    if not rules:
        return RuleEnsemble(prior_log_odds(labels), ())

    matches = np.column_stack([rule.covers(feature_names, matrix) for rule in rules])
    intercept, *weights = fit_lasso_logistic(matches, labels, penalty).tolist()
    selected = [(weight, rule) for weight, rule in zip(weights, rules) if weight]
    return RuleEnsemble(
        intercept, tuple(sorted(selected, key=lambda pair: -abs(pair[0])))
    )


def _with_features(docs: DataFrame) -> tuple[DataFrame, str]:
    return with_cached_expression(
        docs, bind_once(text_counts(text_or_empty()), text_features)
    )


def train_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Train on at most ``max_labelled`` documents from ``labels(doc_id, label)``, where 1 is good.

    If either class is missing, the model predicts the smoothed prior of label 1 for every text.
    """
    sample, features_col = _with_features(
        sample_labelled_texts(docs, labels, max_labelled)
    )
    examples = collect_examples(
        sample.withColumnRenamed(features_col, "features"), "doc_id"
    )
    return fit_rule_ensemble(*examples, penalty=penalty)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the predicted probability of good quality.

    Empty and null texts are scored with all statistics set to 0. Each row is scored independently
    on its full text, regardless of id. Other columns pass through, and empty input gives empty
    output.
    """
    df, features_col = _with_features(docs)
    return df.withColumn("score", sigmoid(model.log_odds(F.col(features_col)))).drop(
        features_col
    )
