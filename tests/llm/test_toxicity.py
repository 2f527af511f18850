"""Tests for toxicity scoring. All insults are synthetic test data."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stockloom.llm import queries
from stockloom.llm.bigram_models import BigramLookup
from stockloom.llm.tokens import tokenize
from stockloom.llm.toxicity import train_toxicity_model, score_toxicity
from tests.helpers import count_shuffled_rows, values
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    make_df,
    make_document_rows,
    prose,
    with_invalid_utf8,
    with_clashing_columns,
)

INSULTS = ["grubwit", "Grubwit!", "dolt", *["you dolt"] * 4]


def text_of(n, insults=INSULTS):
    words, rng = prose(n).split(), Random(n)
    for insult in rng.sample(insults, 2 if n % 5 == 0 else 0):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(
        make_df(spark, make_document_rows(map(text_of, range(400))) + EDGE_CASE_ROWS)
    )


@pytest.fixture(scope="module")
def labels(spark):
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)]
    return make_df(
        spark, [*label_rows, (9001, 0), (9005, 0), (None, 1), (1, None)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return train_toxicity_model(docs, labels)


@pytest.fixture(scope="module")
def lookup(model):
    return BigramLookup(model.language)


def test_tokenize_ignores_case_and_punctuation_in_any_script():
    texts = pa.array(["x", "It’s «ÉTÉ»—ok, 42!", None, " .", "漢字 Да"])[1:]
    expected = [["it", "s", "été", "ok", "42"], [], [], ["漢", "字", "да"]]
    assert tokenize(texts).to_pylist() == expected


def test_both_models_give_valid_distributions_for_every_context(lookup):
    word_ids = np.arange(len(lookup.vocabulary))
    for context_id in word_ids:
        probabilities = lookup.probabilities(
            np.full(len(word_ids), context_id), word_ids
        )
        assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(
            [1, 1]
        )


def test_word_with_few_contexts_is_likely_only_in_those_contexts(lookup):
    word_to_id = {word: i for i, word in enumerate(lookup.vocabulary.to_pylist())}
    context_ids = np.array([word_to_id["you"], lookup.unknown, lookup.unknown])
    word_ids = np.array([word_to_id["dolt"], word_to_id["dolt"], word_to_id["grubwit"]])
    p_in_context, p_out_of_context, p_multi_context_word = lookup.probabilities(
        context_ids, word_ids
    )[1]
    # "dolt" appears in more documents than "grubwit", but in fewer distinct contexts.
    assert p_in_context > 0.9 and p_out_of_context < p_multi_context_word


def test_word_with_one_context_is_likely_only_in_that_context(spark, labels):
    insults = ["grubwit", "Snarlpot!", "mudbrain", "you dolt"]
    docs = make_df(spark, make_document_rows(text_of(n, insults) for n in range(300)))
    lookup = BigramLookup(train_toxicity_model(docs, labels).language)
    context_ids = lookup.ids(pa.array(["you", "unheard", "unheard"]))
    word_ids = lookup.ids(pa.array(["dolt", "dolt", "grubwit"]))
    p_in_context, p_out_of_context, p_multi_context_word = lookup.probabilities(
        context_ids, word_ids
    )[1]
    assert p_in_context > 0.9 and p_out_of_context < p_multi_context_word / 20


def test_learns_fixed_phrase_insults(spark, labels):
    # The first insult ends in a word unique to it; the second uses only words found in every text.
    suffixes = {0: "you dolt lost get", 5: "you get lost"}
    texts = [f"{prose(n)} {suffixes.get(n % 10, 'you lost get')}" for n in range(400)]
    docs = make_df(
        spark,
        make_document_rows(
            [*texts, f"{prose(400)} you dolt", f"{prose(401)} get lost"]
        ),
    )
    scored_df = score_toxicity(docs, train_toxicity_model(docs, labels))
    flagged_ids = {
        doc_id for (doc_id,) in values(scored_df.filter("score >= 0.5"), "doc_id")
    }
    assert flagged_ids == {*range(0, 400, 5), 400, 401}


def test_near_duplicates_count_once_and_keep_full_vocabulary(spark):
    words = prose("template").split()
    near_duplicates = [
        " ".join([*words[:n], f"e{n}", *words[n + 1 :]]) for n in range(60)
    ]
    docs = make_df(spark, make_document_rows([*near_duplicates, *map(prose, range(9))]))
    model = train_toxicity_model(
        docs, make_df(spark, [(n, int(n < 60)) for n in range(69)], LABELS_SCHEMA)
    )
    lookup = BigramLookup(model.language)
    assert model.prior_log_odds == pytest.approx(np.log(1.5 / 10))
    assert lookup.unknown not in lookup.ids(tokenize(pa.array(near_duplicates)).values)


def test_vocabulary_contains_every_training_word(lookup):
    assert lookup.unknown not in lookup.ids(
        tokenize(pa.array(map(text_of, range(300)))).values
    )
    assert lookup.ids(pa.array(["unheard"])).tolist() == [lookup.unknown]


def test_multi_slice_batch_scores_match_individual_scores(lookup):
    texts = [
        None,
        prose(1, 200_000),
        text_of(5),
        " " * 2**21,
        "",
        prose(2, 200_000),
        text_of(6),
    ]
    individual_scores = np.hstack(
        [lookup.mean_log_likelihoods(pa.array([t], pa.string())) for t in texts]
    )
    assert lookup.mean_log_likelihoods(pa.array(texts)) == pytest.approx(
        individual_scores
    )


def test_non_broadcast_model_matches_broadcast_scores(docs, labels, model, as_if_large):
    def collect_scores(scored_df):
        columns = "score", "toxic_log_likelihood", "ordinary_log_likelihood"
        return np.array(scored_df.orderBy("doc_id", "text").select(*columns).collect())

    non_broadcast_model = train_toxicity_model(docs, labels, max_broadcast_bytes=0)
    result_df = score_toxicity(
        with_invalid_utf8(docs), non_broadcast_model, max_broadcast_bytes=0
    )
    assert collect_scores(result_df) == pytest.approx(
        collect_scores(score_toxicity(with_invalid_utf8(docs), model))
    )
    assert_columns_untouched(result_df, docs, replaced=["score"])
    assert score_toxicity(docs.limit(0), model, max_broadcast_bytes=0).isEmpty()


def test_non_broadcast_model_avoids_shuffling_one_row_per_token(
    spark, labels, as_if_large
):
    def make_text(n):
        common_words = Random(n).choices([f"w{k}" for k in range(40)], k=1000)
        rare_words = [f"{(n + k) % 50}x{'long' * 200}" for k in range(3)]
        return " ".join(
            [
                *common_words,
                *rare_words,
                *(["dolt", f"grubwit{n}"] if n % 5 == 0 else []),
            ]
        )

    def train_and_score(**kwargs):
        scored_df = score_toxicity(
            docs, train_toxicity_model(docs, labels, **kwargs), **kwargs
        )
        return values(
            scored_df.orderBy("doc_id"),
            "toxic_log_likelihood",
            "ordinary_log_likelihood",
        )

    docs = make_df(spark, make_document_rows(map(make_text, range(400))))
    actual = []
    assert (
        max(
            count_shuffled_rows(
                spark, lambda: actual.extend(train_and_score(max_broadcast_bytes=0))
            )
        )
        < 1e5
    )
    assert np.array(actual) == pytest.approx(np.array(train_and_score()), rel=1e-12)


def test_toxic_near_duplicates_do_not_bias_benign_words(spark):
    near_duplicates = [f"{prose('copied')} grubwit {n}" for n in range(40)]
    docs = make_df(
        spark,
        make_document_rows(
            [*map(text_of, range(300)), *near_duplicates, prose("copied")]
        ),
    )
    labels = make_df(
        spark, [(n, int(n % 5 == 0 or n >= 300)) for n in range(340)], LABELS_SCHEMA
    )
    scored_df = score_toxicity(docs, train_toxicity_model(docs, labels))
    scores = dict(values(scored_df, "doc_id", "score"))
    assert scores[339] > 0.5 > scores[340]


def test_detects_unseen_insult_variant_by_stem(spark):
    variants = {n: f"grübwit{n}" for n in range(0, 400, 5)}
    # A frequent word is scored as its own token, even if it shares a prefix with an insult.
    texts = [f"{prose(n)} {variants.get(n, 'grübwiese')}" for n in range(400)]
    docs = make_df(spark, make_document_rows(texts))
    labels = make_df(
        spark, [(n, int(n in variants)) for n in range(300)], LABELS_SCHEMA
    )
    scored_df = score_toxicity(docs, train_toxicity_model(docs, labels))
    assert {
        doc_id for (doc_id,) in values(scored_df.filter("score >= 0.5"), "doc_id")
    } == set(variants)


def test_scores_unlabelled_and_edge_case_rows(docs, model):
    scored_df = score_toxicity(with_invalid_utf8(docs), model)
    scores = values(scored_df, "doc_id", "score")
    assert len(scores) == 400 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {doc_id for doc_id, score in scores if score >= 0.5} == set(range(0, 400, 5))
    assert dict(scores)[9001] == dict(scores)[9002] == pytest.approx(0.2, abs=0.01)
    assert_columns_untouched(scored_df, docs, replaced=["score"])


def test_model_trained_without_labels_flags_no_documents(spark, docs):
    empty_df = make_df(spark, [])
    model = train_toxicity_model(empty_df, make_df(spark, [], LABELS_SCHEMA))
    assert score_toxicity(docs, model).filter("NOT score < 0.5").isEmpty()
    assert score_toxicity(empty_df, model).isEmpty()


def test_query_finds_held_out_toxic_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = queries.read_labels(spark, data_dir, "toxic")
    rows = queries.toxicity_scores(spark, data_dir).join(labels, "doc_id").collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows
    )
    assert np.mean([r.predicted for r in rows if r.held_out and r.label]) > 0.9
    assert np.mean([r.predicted for r in rows if r.held_out and not r.label]) < 0.01
