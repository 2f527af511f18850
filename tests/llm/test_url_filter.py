"""Tests for URL filtering. All URLs are synthetic test data."""

import re
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockloom.llm.url_filter import (
    UrlRule,
    classify_urls,
    train_url_model,
    lexical_features,
    parse_url_parts,
)
from tests.helpers import values
from tests.llm.corpus import (
    assert_columns_untouched,
    make_df,
    prose,
    with_clashing_columns,
)

URLS_SCHEMA = pa.schema({"url": pa.string(), "label": pa.int32()})
RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "tie.org"),
    UrlRule("block", "tie.org"),
]


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://WWW.Example.NET/en/1?x#y": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/en/": ("example.net", "/en/", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
        "a\n://É.net/b://c\n#d": ("É.net", "/b://c\n", "net/", "block"),
        "http://a.org/" + "x" * 50_000: ("a.org", "/" + "x" * 50_000, None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    empty_df = make_df(spark, [], URLS_SCHEMA)
    model = train_url_model(empty_df)
    pages_df = with_clashing_columns(
        make_df(spark, [*zip(expected)] * 2, URLS_SCHEMA).drop("label")
    )
    classified_df = classify_urls(pages_df, RULES, model)
    assert (
        values(classified_df, "host", "path", "rule", "verdict")
        == list(expected.values()) * 2
    )
    assert_columns_untouched(classified_df, pages_df)
    assert classify_urls(empty_df, RULES, model).isEmpty()


def test_lexical_features_match_expected_values(spark):
    url_parts = parse_url_parts(F.lit("x://a-1.io/b/22.php?p=1&q"))
    features = (
        spark.range(1)
        .select(lexical_features(url_parts, {"io": (0.25, 0.5)}))
        .first()[0]
    )
    assert features.asDict() | {"url_entropy": None} == {
        "url_length": 25,
        "host_length": 6,
        "path_length": 9,
        "host_depth": 1,
        "path_depth": 2,
        "host_hyphens": 1,
        "digit_ratio": 4 / 25,
        "host_digit_ratio": 1 / 6,
        "url_entropy": None,
        "host_entropy": pytest.approx(2.585, abs=1e-3),
        "parameters": 2,
        "query_length": 5,
        "extension_length": 3,
        "suffix_length": 2,
        "suffix_frequency": 0.25,
        "suffix_block_rate": 0.5,
    }


def test_tree_model_classifies_unseen_urls_in_one_scan(spark):
    def make_labelled_url(n):
        site, page = prose(n, 2).split()
        numeric_host = Random(n).getrandbits(40)
        return [
            (f"https://{site}.org/{page}", 0),
            (f"https://www.{site}.com/{page}/{n}.html", 0),
            (f"https://{site}.top/{page}", 1),
            (f"http://{numeric_host}.com/{page}?a={n}&b=2&c=3", 1),
        ][n % 4]

    train_df = make_df(
        spark,
        [*map(make_labelled_url, range(400)), (None, 1), ("x", None)],
        URLS_SCHEMA,
    )
    model = train_url_model(train_df, max_labelled=300)
    classified_df = classify_urls(
        make_df(spark, map(make_labelled_url, range(400, 600)), URLS_SCHEMA), [], model
    )
    assert set(values(classified_df, "label", "verdict")) == {
        (0, "allow"),
        (1, "block"),
    }
    assert not re.search(
        "Exchange|Python", classified_df._jdf.queryExecution().executedPlan().toString()
    )
