from collections import Counter

import pytest

from stockloom.llm import queries
from stockloom.llm.mixing import assign_round_robin_weights, plan_mix
from tests.helpers import assert_same_rows, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    make_df,
    prose,
    with_clashing_columns,
)


def compute_expected_targets(sizes, weights):
    targets, remaining_weights = {}, dict(weights)
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_targets = {
            s: 3 * sizes[s]
            for s in remaining_weights
            if budget_per_weight * remaining_weights[s] > 3 * sizes[s]
        }
        if not capped_targets:
            return targets | {
                source: budget_per_weight * weight
                for source, weight in remaining_weights.items()
            }
        targets |= capped_targets
        remaining_weights = {
            source: weight
            for source, weight in remaining_weights.items()
            if source not in capped_targets
        }


def test_mix_interleaves_by_weight_and_redistributes_unused_budget(spark):
    sources = (
        ["big"] * 300 + ["mid"] * 90 + [None] * 40 + ["tiny"] * 4 + ["unwanted"] * 6
    )
    rows = [(n, prose(n, 5 + n % 6), source) for n, source in enumerate(sources)]
    weights = {"big": 1.0, "mid": 2.0, None: 2.0, "tiny": 3.0}
    weights_df = spark.createDataFrame(weights.items(), "source string, weight double")
    mix = plan_mix(make_df(spark, rows), weights_df)

    report = mix.report().collect()
    sizes = {row.source: row.source_size for row in report}
    targets = compute_expected_targets(sizes, weights) | {"unwanted": 0}
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    for source, target in targets.items():
        copies = [row.copies for row in report if row.source == source]
        assert max(copies) <= min(3, min(copies) + 1)
        assert sum(r.taken for r in report if r.source == source) == pytest.approx(
            target, abs=10
        )

    word_counts, virtual_finish_times = Counter(), []
    for doc in mix.documents().orderBy("word_offset").collect():
        assert doc.word_offset == word_counts.total()
        word_counts[doc.source] += len(doc.text.split())
        virtual_finish_times.append(word_counts[doc.source] / weights[doc.source])
    assert virtual_finish_times == sorted(virtual_finish_times)
    assert 0 <= sum(sizes.values()) - word_counts.total() < 10

    repartitioned_mix = plan_mix(make_df(spark, rows[::-1]).repartition(5), weights_df)
    assert_same_rows(repartitioned_mix.report(), list(map(tuple, report)))


def test_edge_case_rows(spark):
    docs_df = with_clashing_columns(make_df(spark, EDGE_CASE_ROWS))
    weights_df = assign_round_robin_weights(docs_df, (1, 2, 3))
    assert dict(values(weights_df)) == {"books": 1, "news": 2, "web": 3, None: 1}
    mix = plan_mix(docs_df, weights_df, budget_share=3)
    sizes = [len((text or "").encode().split()) for _, text, _ in EDGE_CASE_ROWS]
    expected = [(row[0], size, 3 * size) for row, size in zip(EDGE_CASE_ROWS, sizes)]
    assert_same_rows(mix.report().select("doc_id", "size", "taken"), expected)
    assert mix.documents().count() == 3 * sum(size > 0 for size in sizes)
    assert_columns_untouched(mix.documents(), docs_df)


def test_corpus_without_words(spark):
    docs_df = make_df(spark, EDGE_CASE_ROWS[:2])
    report_df = plan_mix(docs_df, assign_round_robin_weights(docs_df, [1])).report()
    assert (
        values(report_df, "size", "source_size", "target", "taken")
        == [(0, 0, 0.0, 0)] * 2
    )


def test_query_meets_targets_within_tolerance_on_sample(spark, sample_dir):
    report = queries.source_mix(spark, sample_dir).collect()
    sizes = {row.source: row.source_size for row in report}
    targets = compute_expected_targets(
        sizes, {s: 1 + i % 3 for i, s in enumerate(sorted(sizes))}
    )
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) < max(
            row.size for row in source_rows
        )
