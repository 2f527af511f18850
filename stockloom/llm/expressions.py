"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if a lambda in ``func`` reads it."""
    return F.transform(F.array(expr), lambda x: func(x))[0]


def text_or_empty(name: str = "text") -> Column:
    """Return the named string column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def decodable_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, so Arrow and Python can decode it."""
    return F.make_valid_utf8("text").alias("text")


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def count_characters(text: Column, character_class: str) -> Column:
    """Count the code points that match a regex character class, given without its brackets."""
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, or 0 if both are 0."""
    return numerator / F.greatest(denominator, F.lit(1))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def balanced_sum(terms: list[Column]) -> Column:
    """Sum one or more terms as a balanced tree, which stays shallow enough for Spark to analyse."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return balanced_sum(terms[:mid]) + balanced_sum(terms[mid:])


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_cached_expression(df: DataFrame, expr: Column) -> tuple[DataFrame, str]:
    """Add an expensive expression as a temporary column; return the DataFrame and column name.

    Wrapping the expression in a generator stops the optimizer from inlining it into later filters.
    """
    temp_col = unique_column_name(df, "computed")
    return df.select("*", F.explode(F.array(expr)).alias(temp_col)), temp_col


def row_key() -> Column:
    """Build a document key that only duplicate rows share, even if ids are null or non-unique."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def join_on_row_key(
    docs: DataFrame, attributes: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join attributes on ``row_key`` as a temporary struct; return the result and column name."""
    key_col = unique_column_name(docs, "row_key")
    struct_col = unique_column_name(docs, "facts")
    nested_attributes = attributes.select(
        F.col("row_key").alias(key_col),
        F.struct(*attributes.drop("row_key").columns).alias(struct_col),
    )
    return (
        docs.withColumn(key_col, row_key())
        .join(nested_attributes, key_col, how)
        .drop(key_col),
        struct_col,
    )
