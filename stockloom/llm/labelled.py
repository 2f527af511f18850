"""Bounded samples of labelled rows for training classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string maps to ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labels(labels: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` keys with their binary ``label``, deterministically by hash.

    Null keys, labels other than 0 or 1, and keys with conflicting labels are excluded.
    """
    label = F.col("label").cast("int")
    consistent_labels = (
        labels.filter(F.col(key_col).isNotNull() & label.isin(0, 1))
        .groupBy(key_col)
        .agg(F.min(label).alias("lowest"), F.max(label).alias("highest"))
        .filter(F.col("lowest") == F.col("highest"))
        .select(key_col, F.col("lowest").alias("label"))
    )
    # Downsample first so the single task that applies the limit receives few extra rows.
    hash_fraction = F.pmod(F.xxhash64(key_col), F.lit(2**53)) / 2**53
    downsampled = consistent_labels.filter(
        hash_fraction * consistent_labels.count() < 2 * limit + 100
    )
    return downsampled.orderBy(hash_fraction, key_col).limit(limit)


def sample_labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``limit`` ids without shuffling text."""
    sample = sample_labels(labels, "doc_id", limit)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def collect_examples(
    examples: DataFrame, key_col: str
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Collect a bounded sample as feature names, a feature matrix and labels, one row per key.

    ``examples`` has the key column, a ``features`` struct and ``label``. Rows are returned in a
    deterministic pseudo-random order.
    """
    feature_names = examples.schema["features"].dataType.fieldNames()
    values = F.array(
        *(F.col("features")[name] for name in feature_names), "label"
    ).cast("array<double>")
    rows = (
        examples.groupBy(F.xxhash64(F.lit("order"), key_col))
        .agg(F.min(values))
        .collect()
    )
    matrix = np.array([values for _, values in sorted(rows)]).reshape(
        -1, len(feature_names) + 1
    )
    return feature_names, matrix[:, :-1], matrix[:, -1]
