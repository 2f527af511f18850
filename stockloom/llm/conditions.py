"""Threshold conditions and their conjunctions, used by all learned rules in this package."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, order=True)
class Condition:
    """A predicate: ``feature > threshold`` if ``above``, else ``feature <= threshold``.

    ``margin`` is the gap between the nearest examples on either side, in standard deviations.
    """

    feature: str
    above: bool
    threshold: float
    margin: float = field(default=0.0, compare=False)

    def test(self, value: Column | np.ndarray) -> Column | np.ndarray:
        """Return whether each feature value satisfies the condition."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Conjunction:
    """A logical AND of conditions. An empty conjunction matches every row."""

    conditions: tuple[Condition, ...] = ()

    def narrowed(self, condition: Condition) -> "Conjunction":
        """Return a copy of this conjunction with ``condition`` appended."""
        return Conjunction((*self.conditions, condition))

    def simplified(self) -> "Conjunction":
        """Return an equivalent, sorted conjunction with only the tightest bounds per feature."""
        loosest_first = sorted(
            self.conditions, key=lambda c: c.threshold * (1 if c.above else -1)
        )
        tightest_bounds = {(c.feature, c.above): c for c in loosest_first}
        return Conjunction(tuple(sorted(tightest_bounds.values())))

    def covers(self, feature_names: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the feature matrix rows that satisfy every condition."""
        masks = (
            c.test(matrix[:, feature_names.index(c.feature)]) for c in self.conditions
        )
        return reduce(operator.and_, masks, np.ones(len(matrix), bool))

    def column(self, features: Column) -> Column:
        """Return the conjunction as a Spark predicate over a struct of features."""
        predicates = (c.test(features[c.feature]) for c in self.conditions)
        return reduce(operator.and_, predicates, F.lit(True))

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions)) or "always"


def find_best_split(
    feature_names: Sequence[str],
    matrix: np.ndarray,
    weights: np.ndarray,
    gain_fn: Callable[[np.ndarray], np.ndarray],
) -> Condition | None:
    """Return the condition with the highest positive gain, if any, breaking ties by widest margin.

    ``gain_fn`` receives one row per candidate: the weight columns summed over the rows it matches.
    """
    best_gain, best_split = 1e-6, None
    for feature_idx, name in enumerate(feature_names):
        order = np.argsort(matrix[:, feature_idx], kind="stable")
        values = matrix[order, feature_idx]
        split_indices = np.flatnonzero(values[:-1] < values[1:])
        if not len(split_indices):
            continue
        thresholds = (values[split_indices] + values[split_indices + 1]) / 2
        margins = (values[split_indices + 1] - values[split_indices]) / values.std()
        sums_below = np.cumsum(weights[order], axis=0)[split_indices]
        for above, matched_sums in (
            (True, weights.sum(axis=0) - sums_below),
            (False, sums_below),
        ):
            gains = gain_fn(matched_sums) * (1 + 1e-6 * margins)
            best_idx = gains.argmax()
            if gains[best_idx] > best_gain:
                best_gain = gains[best_idx]
                best_split = Condition(
                    name, above, float(thresholds[best_idx]), float(margins[best_idx])
                )
    return best_split
