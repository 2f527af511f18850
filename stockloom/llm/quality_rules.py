"""Interpretable quality rules: two fixed base rules, then a decision list learned from labels.

Only the statistics of a bounded sample are collected to the driver. The corpus is evaluated in a
single scan, using built-in functions and no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.llm.conditions import Conjunction, find_best_split
from stockloom.llm.expressions import with_cached_expression, text_or_empty
from stockloom.llm.labelled import collect_examples, sample_labelled_texts
from stockloom.llm.text_statistics import text_counts, text_features

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_SUPPORT_PER_CONDITION = 2
MIN_RULE_PRECISION = 0.8
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. A document that matches none is kept."""

    rejections: tuple[Conjunction, ...]

    def first_match(self, features: Column) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rejections:
            case_expr = case_expr.when(rule.column(features), str(rule))
        return case_expr


def _grow_rule(
    feature_names: Sequence[str], matrix: np.ndarray, is_bad: np.ndarray
) -> Conjunction:
    """Greedily add conditions by FOIL gain until no good row is covered or there is no gain."""

    def foil_gain(counts: np.ndarray) -> np.ndarray:
        n_bad, n_covered = counts.T
        return n_bad * np.log(np.maximum(n_bad, 1) / n_covered / is_bad.mean())

    rule = Conjunction()
    while is_bad.any() and not is_bad.all():
        best = find_best_split(
            feature_names,
            matrix,
            np.column_stack([is_bad, np.ones(len(is_bad))]),
            foil_gain,
        )
        if best is None:
            break
        rule = rule.narrowed(best)
        covered = rule.covers(feature_names, matrix)
        matrix, is_bad = matrix[covered], is_bad[covered]
    return rule


def _prune_rule(
    rule: Conjunction,
    feature_names: Sequence[str],
    matrix: np.ndarray,
    is_bad: np.ndarray,
) -> Conjunction:
    """Return the shortest prefix of the rule that minimises errors on the held-out rows."""
    prefixes = [
        Conjunction(rule.conditions[: n + 1]) for n in range(len(rule.conditions))
    ]
    return min(
        prefixes,
        key=lambda p: (p.covers(feature_names, matrix) != is_bad).sum(),
        default=rule,
    )


def fit_sequential_covering(
    feature_names: Sequence[str], matrix: np.ndarray, is_bad: np.ndarray
) -> DecisionList:
    """Learn a decision list by sequential covering.

    Each rule is grown on two of three folds and pruned on the other, then the rows it covers are
    removed. Training stops when no fold yields a rule with enough support that meets the minimum
    precision both on the pruning fold and overall.
    """

    def learn_next_rule() -> Conjunction | None:
        for fold in range(3):
            held_out = np.arange(len(is_bad)) % 3 == fold
            unpruned = _grow_rule(feature_names, matrix[~held_out], is_bad[~held_out])
            rule = _prune_rule(
                unpruned, feature_names, matrix[held_out], is_bad[held_out]
            )
            covered = rule.covers(feature_names, matrix)
            is_precise = all(
                is_bad[mask].sum() >= MIN_RULE_PRECISION * mask.sum()
                for mask in (covered, covered & held_out)
            )
            if (
                is_precise
                and 0
                < MIN_SUPPORT_PER_CONDITION * len(rule.conditions)
                <= is_bad[covered].sum()
            ):
                return rule.simplified()
        return None

    rules = []
    while (rule := learn_next_rule()) is not None:
        rules.append(rule)
        uncovered = ~rule.covers(feature_names, matrix)
        matrix, is_bad = matrix[uncovered], is_bad[uncovered]
    return DecisionList(tuple(rules))


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    return (counts.n_words < MIN_WORDS) | is_repetitive


def train_decision_list(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> DecisionList:
    """Learn rejection rules from ``labels(doc_id, label)``, where 0 marks a document to reject.

    Training uses at most ``max_labelled`` labelled documents, excluding those that already fail the
    base rules. If either class is missing, the list is empty.
    """
    sample, counts_col = with_cached_expression(
        sample_labelled_texts(docs, labels, max_labelled), text_counts(text_or_empty())
    )
    base_passed = sample.filter(~_fails_base_rules(F.col(counts_col)))
    examples = base_passed.withColumn("features", text_features(F.col(counts_col)))
    feature_names, matrix, targets = collect_examples(examples, "doc_id")
    return fit_sequential_covering(feature_names, matrix, targets == 0)


def _build_verdict_columns(counts: Column, rules: DecisionList) -> dict[str, Column]:
    base_failed = _fails_base_rules(counts)
    rule = F.when(~base_failed, rules.first_match(text_features(counts)))
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & rule.isNull(),
        "rejected_by": rule,
    }


def evaluate_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``REPORTED_COUNTS``, ``base_failed``, ``kept`` and ``rejected_by`` (the learned rule).

    The base rules reject texts with fewer than 20 words, including empty and null ones, and texts
    with over 30% of their words in repeated windows. Each row is evaluated independently on its
    full text, regardless of id. Other columns pass through, and empty input gives empty output.
    """
    with_counts, counts_col = with_cached_expression(docs, text_counts(text_or_empty()))
    counts = F.col(counts_col)
    metrics = {field: counts[field] for field in REPORTED_COUNTS}
    return with_counts.withColumns(
        metrics | _build_verdict_columns(counts, rules)
    ).drop(counts_col)


def drop_rejected(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that ``evaluate_quality_rules`` marks as kept, with columns unchanged."""
    with_counts, counts_col = with_cached_expression(docs, text_counts(text_or_empty()))
    return with_counts.filter(
        _build_verdict_columns(F.col(counts_col), rules)["kept"]
    ).drop(counts_col)
