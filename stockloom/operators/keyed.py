"""Key-based deduplication, filtering, joins and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of 64-bit words in a key bitmap. Limits the broadcast size to about 50 MB.
_BITMAP_WORDS = 2**21


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``order_by`` columns, with nulls sorting lowest.

    Using an aggregation means each task shuffles only one row per key, even for hot keys.
    """
    value_cols = [
        name for name in df.columns if name not in key and name not in order_by
    ]
    latest = df.groupBy(*key).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("greatest")
    )
    return latest.select(*key, "greatest.*").select(*df.columns)


def filter_newer_than_stored(
    candidates: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return candidates that are newer, by ``order_by``, than all stored rows with the same key."""
    stored_versions = stored.select(
        *(F.col(name).alias(f"stored_{name}") for name in key),
        F.struct(*order_by).alias("stored_order"),
    )
    key_conditions = [F.col(name) == F.col(f"stored_{name}") for name in key]
    is_stale = F.struct(*order_by) <= F.col("stored_order")
    return candidates.join(stored_versions, [*key_conditions, is_stale], "left_anti")


def filter_to_affected_partitions(
    stored: DataFrame, df: DataFrame, partition_col: str
) -> DataFrame:
    """Filter ``stored`` to the partitions, such as weeks or months, that occur in ``df``.

    The distinct values, bounded by the table's partition count, are collected first to enable
    partition pruning. They are cast to strings because PySpark cannot pass a date such as
    0001-01-01 back to Spark.
    """
    partition_str = F.col(partition_col).cast("string")
    return stored.filter(
        partition_str.isin(
            [value for (value,) in df.select(partition_str).distinct().collect()]
        )
    )


def with_may_match(df: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``may_match``, which is true if the key occurs in ``lookup``, with some false positives.

    The lookup keys are hashed into a bounded bitmap (a single-hash Bloom filter) and broadcast, so
    ``df`` is not shuffled. With ten million keys, the false positive rate is about 1 in 14.
    """
    bit_index = F.pmod(F.xxhash64(*key), F.lit(64 * _BITMAP_WORDS))
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("bitmap_word")).agg(
        F.bit_or(mask).alias("bitmap_bits")
    )
    joined = df.join(F.broadcast(bitmap), word_index == F.col("bitmap_word"), "left")
    flagged = joined.withColumn(
        "may_match", F.zeroifnull("bitmap_bits").bitwiseAND(mask) != 0
    )
    return flagged.drop(*bitmap.columns)


def prefilter_by_key(df: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the rows flagged by ``with_may_match`` to reduce the shuffle in a later exact join."""
    return with_may_match(df, lookup, key).filter("may_match").drop("may_match")


def upsert_by_key(
    stored: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``updates``, replacing all stored rows with the same key. Null keys never match."""
    unchanged = stored.join(updates, list(key), "left_anti")
    return unchanged.select(*stored.columns).unionByName(updates)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on columns with the same names.

    Also use this for keys that may be skewed. Spark does not split a skewed key in a join that
    shares its partitioning with an aggregation, and a null-safe join never shares it.
    """
    aliases = {name: f"right_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task."""
    aggregated = df.groupBy(*key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return null_safe_join(df, aggregated, key)
