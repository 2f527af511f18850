import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockloom.llm import bm25, queries
from stockloom.llm.decontamination import (
    ItemIndex,
    LeakThresholds,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.helpers import assert_same_rows, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    make_df,
    make_document_rows,
    prose,
    with_invalid_utf8,
    with_clashing_columns,
)

ITEMS_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "question": pa.string(), "answer": pa.string()}
)


def compute_expected_bm25_scores(entries, query):
    mean_length = sum(map(len, entries)) / len(entries)
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    for entry in entries:
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
            )
            for term, term_freq in Counter(entry).items()
        }
        yield sum(weights.get(term, 0) for term in query) / sum(weights.values())


def build_item_index(question, answer):
    items = pa.table({"item_id": [1], "question": [question], "answer": [answer]})
    return ItemIndex(items, LeakThresholds())


def flatten_with_indices(lists):
    return np.repeat(np.arange(len(lists)), list(map(len, lists))), np.concatenate(
        lists
    )


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.9])
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(bm25, "LANES_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 150 for _ in range(61)]
    query_terms = [
        np.unique(rng.zipf(1.2, rng.integers(0, 150)) % 160) for _ in range(80)
    ]
    index = bm25.BlockMaxIndex.build(*flatten_with_indices(entries), threshold)
    hits = [
        hit
        for batch in index.search(*flatten_with_indices(query_terms))
        for hit in zip(*batch)
    ]
    expected = {
        (query_id, entry_id): score
        for query_id, terms in enumerate(query_terms)
        for entry_id, score in enumerate(compute_expected_bm25_scores(entries, terms))
        if score >= threshold
    }
    assert len(hits) == len(expected) > 20
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize("length", [8, 64, 300])
def test_finds_item_at_any_offset(length):
    question = prose("question", length - 3)
    answer = prose("answer", 3)
    index = build_item_index(question, answer)
    texts = [
        f"{prose(n, n)} {question} {answer} {prose(n, n % 3 * 40)}" for n in range(200)
    ]
    leaks = sorted(index.leaks(pa.array(texts)))
    assert leaks == [(n, 0, pytest.approx(1), 1, 1) for n in range(200)]


@pytest.mark.parametrize("length", range(1, 8))
def test_short_item_requires_full_match(length):
    *question_words, answer = "Who once wrote the play Hamlet? Shakespeare".split()[
        -length:
    ]
    question = " ".join(question_words)
    full_matches = [
        f"{prose(n, n)} {question} {answer} {prose(n, n % 3)}" for n in range(80)
    ]
    partial_matches = (
        [question, f"{question} not {answer}", f"{answer} {question}"]
        if question_words
        else []
    )
    leaks = sorted(
        build_item_index(question, answer).leaks(
            pa.array(full_matches + partial_matches)
        )
    )
    assert leaks == [(n, 0, pytest.approx(1), int(length > 1), 1) for n in range(80)]


@pytest.mark.parametrize(("length", "leaks"), [(12, 0), (13, 80)])
def test_flags_13_gram_overlap_with_long_item(length, leaks):
    words = prose("item", 92).split()
    index = build_item_index(" ".join(words[:50]), " ".join(words[50:]))
    texts = [
        f"{prose(n, n)} . {' '.join(words[n : n + length])} end" for n in range(80)
    ]
    assert len(list(index.leaks(pa.array(texts)))) == leaks


@pytest.mark.parametrize("max_index_chars", [10**6, 1500])
def test_leaks_are_verified_by_question_and_answer(spark, max_index_chars):
    items = [(n, prose(f"q{n}", 24), prose(f"a{n}", 12)) for n in range(10)]
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    edited_words = item_texts[2].split()
    edited_words[10] = "changed"
    texts = [
        f"{prose(0, 500)} {item_texts[0]} {prose(1)} {item_texts[9]}",
        item_texts[1].upper().replace(" ", ",\n"),
        " ".join(edited_words),
        f"{prose(3)} {items[3][1]}",
        " ".join(reversed(item_texts[4].split())),
        f"{prose(5)} {' '.join(item_texts[5].split()[:7])}",
    ]
    docs_df = with_clashing_columns(
        with_invalid_utf8(
            make_df(spark, make_document_rows(texts) * 2 + EDGE_CASE_ROWS)
        )
    )
    edge_case_items = [
        items[0],
        (20, None, None),
        (21, "", "?"),
        (22, "ba", None),
        (None, item_texts[8], ""),
    ]
    leaks_df = find_leaks(
        docs_df,
        make_df(spark, items + edge_case_items, ITEMS_SCHEMA),
        LeakThresholds(),
        max_index_chars,
    )

    flags_df = flag_contaminated(docs_df, leaks_df)
    expected = [
        (0, [0, 9], 1.0, 1.0),
        (1, [1], 1.0, 1.0),
        (2, [2], 23 / 24, 1.0),
        (3, [3], 1.0, 0.0),
    ]
    assert_same_rows(
        flags_df.filter("contaminated").drop("contaminated", "score"), expected * 2
    )
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert (
        clean_df.count()
        == flags_df.filter("NOT contaminated").count()
        == 4 + len(EDGE_CASE_ROWS)
    )
    assert_columns_untouched(clean_df, docs_df)


def test_fuzzy_match_scores_are_independent_of_index_sharding(spark):
    prefix = "which of these is the"
    items = [
        (n, f"{prefix if n < 7 else prose(n, 5)} q{n} r{n}", f"a{n} b{n}")
        for n in range(12)
    ]
    texts = [f"{question} a{n} changed" for n, question, _ in items]
    docs_df = make_df(spark, make_document_rows(texts))
    benchmark_df = make_df(spark, [*items, (20, None, "?")], ITEMS_SCHEMA)
    unsharded_scores, sharded_scores = (
        dict(
            values(
                find_leaks(docs_df, benchmark_df, max_index_chars=max_chars),
                "item_id",
                "score",
            )
        )
        for max_chars in (10**6, 200)
    )
    assert unsharded_scores and max(unsharded_scores.values()) < 1
    assert sharded_scores == pytest.approx(unsharded_scores)


def test_empty_tables(spark):
    docs_df = make_df(spark, EDGE_CASE_ROWS)
    items_df = make_df(spark, [(1, prose(1), prose(2))], ITEMS_SCHEMA)
    assert find_leaks(docs_df, make_df(spark, [], ITEMS_SCHEMA)).isEmpty()
    empty_df = make_df(spark, [])
    assert flag_contaminated(empty_df, find_leaks(empty_df, items_df)).isEmpty()


def test_query_finds_all_verbatim_items_in_sample(spark, sample_dir):
    docs = values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    items = values(queries.read_table(spark, sample_dir, "benchmark"))
    verbatim_leaks = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    flags = queries.benchmark_leaks(spark, sample_dir).collect()
    detected_leaks = {
        (row.doc_id, item_id) for row in flags for item_id in row.item_ids
    }
    assert (
        len(flags) == len(docs) and verbatim_leaks and verbatim_leaks <= detected_leaks
    )
    assert len(detected_leaks) <= 1.1 * len(verbatim_leaks)
