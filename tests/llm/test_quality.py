import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from stockloom.llm import queries
from stockloom.llm.boosting import fit_boosted_trees, stable_sigmoid
from stockloom.llm.labelled import sample_labels
from stockloom.llm.quality_classifier import (
    fit_rule_ensemble,
    fit_lasso_logistic,
    train_rule_ensemble,
    score_quality,
)
from stockloom.llm.quality_rules import (
    REPORTED_COUNTS,
    DecisionList,
    fit_sequential_covering,
    drop_rejected,
    evaluate_quality_rules,
    train_decision_list,
)
from tests.helpers import assert_same_rows, values
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    make_df,
    make_document_rows,
    prose,
    with_clashing_columns,
)

FEATURE_NAMES = ["x", "y", "z"]


def compute_expected_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_two_box_dataset(seed, n_rows, noise=0.0):
    rng = np.random.default_rng(seed)
    features = rng.random((n_rows, 3))
    in_box = (features[:, 0] > 0.8) | ((features[:, 1] < 0.3) & (features[:, 2] > 0.5))
    return features, in_box ^ (rng.random(n_rows) < noise)


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels. Every third text is uppercased or symbol-heavy (label 0)."""
    corruptions = [str.upper, lambda text: text.replace(" ", " ## ")]
    texts = [
        corruptions[n % 2](prose(n)) if n % 3 == 0 else prose(n) for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(60)] + [
        (None, 1),
        (61, None),
        (9001, 0),
    ]
    return make_df(spark, make_document_rows(texts) + EDGE_CASE_ROWS), make_df(
        spark, labels, LABELS_SCHEMA
    )


def test_counts_match_reference_implementation(spark):
    rng = Random(1)
    fragments = ["a ", "b ", "a b\n", "\n", " \n", "#<é>\t", "😀 ", "\r\n"]
    texts = ["".join(rng.choices(fragments[: 2 + n % 7], k=n)) for n in range(120)]
    texts += ["a " * 8, "a " * 9, f"{prose(1, 9)} {prose(2, 42)} {prose(1, 9)}"]
    rows = make_document_rows(texts) + EDGE_CASE_ROWS
    evaluated_df = evaluate_quality_rules(make_df(spark, rows), DecisionList(()))
    expected = [(doc_id, *compute_expected_counts(text)) for doc_id, text, _ in rows]
    assert_same_rows(
        evaluated_df.select("doc_id", *REPORTED_COUNTS, "base_failed"), expected
    )


def test_sequential_covering_finds_few_short_rules_despite_noise():
    rules = fit_sequential_covering(
        FEATURE_NAMES, *make_two_box_dataset(0, 3000, noise=0.03)
    ).rejections
    x_test, y_test = make_two_box_dataset(1, 3000)
    rejected = np.any([rule.covers(FEATURE_NAMES, x_test) for rule in rules], axis=0)
    assert (rejected == y_test).mean() > 0.98
    assert len(rules) <= 5 and max(len(rule.conditions) for rule in rules) <= 4


def test_decision_list_rejects_unlabelled_low_quality_docs_and_reports_rule(labelled):
    docs, labels = labelled
    docs = with_clashing_columns(docs)
    rules = train_decision_list(docs, labels)
    evaluated_df = evaluate_quality_rules(docs, rules)
    verdicts = values(
        evaluated_df.filter("doc_id BETWEEN 0 AND 89"), "doc_id", "kept", "rejected_by"
    )
    assert all(
        is_kept == (doc_id % 3 > 0) == (rule is None)
        for doc_id, is_kept, rule in verdicts
    )
    assert_columns_untouched(evaluated_df, docs, replaced=["kept"])

    filtered_df = drop_rejected(docs, rules)
    assert filtered_df.columns == docs.columns
    assert filtered_df.count() == evaluated_df.filter("kept").count()
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python", plan)


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(2)
    features = rng.random((2000, 12)) < 0.4
    labels = (
        rng.random(2000) < stable_sigmoid(3 * features[:, 0] - 2.0 * features[:, 1])
    ).astype(float)
    intercept, *weights = fit_lasso_logistic(features, labels, penalty=0.02)
    residuals = stable_sigmoid(intercept + features @ weights) - labels
    gradient = residuals @ features / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([-0.02, 0.02], abs=1e-3)
    assert abs(residuals.mean()) < 1e-3 and np.abs(gradient[2:]).max() < 0.02


def test_compiled_models_match_fitted_models_and_generalise(spark):
    x_train, y_train = make_two_box_dataset(3, 2000, noise=0.03)
    trees = fit_boosted_trees(
        FEATURE_NAMES, x_train, y_train.astype(float), n_trees=30, depth=3
    )
    ensemble = fit_rule_ensemble(
        FEATURE_NAMES, x_train, y_train.astype(float), penalty=0.003
    )
    x_test, y_test = make_two_box_dataset(4, 500)
    test_df = spark.createDataFrame(x_test.tolist(), FEATURE_NAMES).selectExpr(
        "struct(*) AS features"
    )
    log_odds_df = test_df.select(
        trees.log_odds(test_df.features), ensemble.log_odds(test_df.features)
    )
    tree_log_odds, rule_log_odds = np.array(values(log_odds_df)).T

    leaf_sums = sum(tree.predict(FEATURE_NAMES, x_test) for tree in trees.trees)
    assert tree_log_odds == pytest.approx(trees.prior + leaf_sums)
    rule_sums = sum(
        weight * rule.covers(FEATURE_NAMES, x_test)
        for weight, rule in ensemble.weighted_rules
    )
    assert rule_log_odds == pytest.approx(ensemble.intercept + rule_sums)
    assert ((rule_log_odds > 0) == y_test).mean() > 0.98
    assert len(ensemble.weighted_rules) < 40


def test_scores_all_rows_including_edge_cases(labelled):
    docs, labels = labelled
    docs = with_clashing_columns(docs)
    model = train_rule_ensemble(docs, labels)
    scored_df = score_quality(docs, model)
    scores = values(scored_df, "doc_id", "score")
    assert len(scores) == 90 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    misclassified_ids = [
        n for n, score in scores if n in range(90) and (score >= 0.5) != (n % 3 > 0)
    ]
    assert not misclassified_ids, str(model)
    assert_columns_untouched(scored_df, docs, replaced=["score"])


def test_learns_no_rules_without_both_classes(spark):
    docs = make_df(spark, make_document_rows([prose(0), prose(1)]))
    empty_df = make_df(spark, [])
    for label_rows, expected_score in (([], 0.5), ([(0, 1), (1, 1)], 2.5 / 3)):
        labels = make_df(spark, label_rows, LABELS_SCHEMA)
        model = train_rule_ensemble(docs, labels)
        assert (
            values(score_quality(docs, model), "score")
            == [(pytest.approx(expected_score),)] * 2
        )
    rules = train_decision_list(empty_df, labels)
    assert rules.rejections == ()
    assert (
        evaluate_quality_rules(empty_df, rules).isEmpty()
        and score_quality(empty_df, model).isEmpty()
    )


def test_label_sample_is_bounded_deterministic_and_conflict_free(spark):
    labels = make_df(
        spark, [(n, n % 2) for n in range(500)] * 2 + [(7, 0), (600, 2)], LABELS_SCHEMA
    )
    sample_df = sample_labels(labels, "doc_id", 20)
    assert sample_df.count() == 20
    assert_same_rows(sample_df, sample_labels(labels.repartition(3), "doc_id", 20))
    assert sample_labels(labels, "doc_id", 1000).count() == 499


def test_quality_queries_match_sample_labels(spark, sample_dir):
    labels = queries.read_labels(spark, sample_dir, "quality")
    scores = queries.quality_scores(spark, sample_dir).join(labels, "doc_id").collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scores
    )
    assert np.mean([r.predicted == r.label for r in scores if r.held_out]) > 0.95
    verdicts = (
        queries.quality_verdicts(spark, sample_dir).join(labels, "doc_id").collect()
    )
    assert np.mean([r.kept == r.label for r in verdicts if not r.base_failed]) > 0.97
