"""URL filtering with allow/block rules, falling back to boosted trees on lexical features.

Both rules and trees are column expressions, so all URLs are classified in a single scan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.llm.boosting import BoostedTrees, fit_boosted_trees
from stockloom.llm.expressions import (
    ascii_lower,
    bind_once,
    with_cached_expression,
    count_characters,
    ratio_or_zero,
    sigmoid,
    text_or_empty,
)
from stockloom.llm.labelled import sample_labels, collect_examples
from stockloom.sources.scratch import materialize

MIN_SUFFIX_EXAMPLES = 20
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the host and path. ``host`` must be lowercase."""
        host_matches = F.concat(F.lit("."), host).endswith(f".{self.host.lower()}")
        return host_matches & path.startswith(self.path)

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees that predict the log-odds of ``block``, and the suffix statistics they use.

    ``suffixes`` maps each common top-level domain to its relative frequency among the labelled URLs
    and its block rate.
    """

    trees: BoostedTrees
    suffixes: Mapping[str, tuple[float, float]]


def parse_url_parts(url: Column) -> Column:
    """Parse a URL into a struct: ``url``, lowercase ``host``, ``path``, ``query``, host ``suffix``."""
    host = ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    return F.struct(
        url.alias("url"),
        host.alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1).alias("query"),
        F.substring_index(F.substring_index(host, ".", -1), ":", 1).alias("suffix"),
    )


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a text, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        n_other_chars = F.length(F.replace(text, character))
        probability = ratio_or_zero(F.length(text) - n_other_chars, F.length(text))
        return acc - bind_once(
            probability, lambda p: F.coalesce(p * F.log2(p), F.lit(0.0))
        )

    return F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term
    )


def lexical_features(
    parts: Column, suffixes: Mapping[str, tuple[float, float]]
) -> Column:
    """Build the model features as a struct of doubles. Both statistics are 0 for a rare suffix."""
    default_stats = F.lit([0.0, 0.0])
    entries = [
        F.lit(item)
        for suffix, stats in suffixes.items()
        for item in (suffix, list(stats))
    ]
    matched_stats = (
        F.try_element_at(F.create_map(*entries), parts.suffix)
        if suffixes
        else default_stats
    )
    suffix_stats = F.coalesce(matched_stats, default_stats)
    fields = {
        "url_length": F.length(parts.url),
        "host_length": F.length(parts.host),
        "path_length": F.length(parts.path),
        "host_depth": count_characters(parts.host, "."),
        "path_depth": F.regexp_count(parts.path, F.lit("[^/]+")),
        "host_hyphens": count_characters(parts.host, r"\-"),
        "digit_ratio": ratio_or_zero(
            count_characters(parts.url, "0-9"), F.length(parts.url)
        ),
        "host_digit_ratio": ratio_or_zero(
            count_characters(parts.host, "0-9"), F.length(parts.host)
        ),
        "url_entropy": entropy(parts.url),
        "host_entropy": entropy(parts.host),
        "parameters": F.regexp_count(parts.query, F.lit("[^&;]+")),
        "query_length": F.length(parts.query),
        "extension_length": F.length(F.regexp_extract(parts.path, r"\.(\w+)$", 1)),
        "suffix_length": F.length(parts.suffix),
        "suffix_frequency": suffix_stats[0],
        "suffix_block_rate": suffix_stats[1],
    }
    return F.struct(
        *(value.cast("double").alias(name) for name, value in fields.items())
    )


def train_url_model(
    labelled: DataFrame, max_labelled: int = 20_000, n_trees: int = 30, depth: int = 3
) -> UrlModel:
    """Train on at most ``max_labelled`` distinct URLs from ``labelled(url, label)``; 1 means block.

    This limit also bounds the size of the suffix table. With no examples, the model allows all URLs.
    """
    sample = materialize(sample_labels(labelled, "url", max_labelled))
    parsed, parts_col = with_cached_expression(sample, parse_url_parts(F.col("url")))
    suffix_rows = (
        parsed.groupBy(F.col(parts_col).suffix)
        .agg(F.count("*"), F.avg("label"))
        .collect()
    )
    total = sum(count for _, count, _ in suffix_rows)
    suffixes = {
        suffix: (count / total, block_rate)
        for suffix, count, block_rate in sorted(suffix_rows)
        if count >= MIN_SUFFIX_EXAMPLES
    }
    examples = parsed.withColumn(
        "features", lexical_features(F.col(parts_col), suffixes)
    )
    return UrlModel(
        fit_boosted_trees(*collect_examples(examples, "url"), n_trees, depth), suffixes
    )


def _longest_matching_rule(parts: Column, rules: Sequence[UrlRule]) -> Column:
    rule_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block")
    ):
        outcome = F.struct(
            F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        rule_match = rule_match.when(rule.fits(parts.host, parts.path), outcome)
    return rule_match


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each row's ``url``.

    The longest matching rule applies, with ``block`` taking precedence on ties. If no rule matches,
    ``rule`` is null and the URL is blocked when its score exceeds 0.5. A null URL, or one without
    ``://``, has an empty host and path. Rows are classified independently, other columns pass
    through, and empty input produces empty output.
    """
    parsed, parts_col = with_cached_expression(
        pages, parse_url_parts(text_or_empty("url"))
    )
    parts = F.col(parts_col)
    featurized, features_col = with_cached_expression(
        parsed, lexical_features(parts, model.suffixes)
    )
    scored, score_col = with_cached_expression(
        featurized, sigmoid(model.trees.log_odds(F.col(features_col)))
    )
    rule_match = _longest_matching_rule(parts, rules)
    model_verdict = F.when(F.col(score_col) > 0.5, "block").otherwise("allow")
    output_columns = {
        "host": parts.host,
        "path": parts.path,
        "rule": rule_match.rule,
        "verdict": F.coalesce(rule_match.verdict, model_verdict),
        "block_score": F.col(score_col),
    }
    return scored.withColumns(output_columns).drop(parts_col, features_col, score_col)
