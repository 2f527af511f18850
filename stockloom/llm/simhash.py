"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockloom.llm.components import connected_components
from stockloom.llm.expressions import row_key, unique_column_name, text_or_empty
from stockloom.llm.popcount_grid import find_spanning_edges
from stockloom.operators.keyed import null_safe_join
from stockloom.sources.scratch import materialize

HASH_SEED = 42


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (words[i:] for i in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    A bit is set if it is set in more than half of the XXH64 shingle hashes. Only ASCII letters are
    lowercased. A text shorter than ``shingle_words`` forms a single shingle, and a text with no
    words hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_simhash(text.as_py(), shingle_words) for text in texts),
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``row_key``, ``fingerprint`` and connected component (``group``)."""
    fingerprints = materialize(
        docs.select(
            row_key().alias("row_key"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    components = materialize(
        connected_components(find_spanning_edges(fingerprints, max_distance))
    )
    fingerprint_groups = components.toDF("fingerprint", "group")
    joined = null_safe_join(fingerprints, fingerprint_groups, ["fingerprint"], "left")
    return joined.withColumn("group", F.coalesce("group", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest ID in the connected component, and is null only if all its IDs are null. Empty and null
    texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "row_key.doc_id", "*"
    )
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    joined = null_safe_join(members, materialize(component_ids), ["group"])
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest ID in each near-duplicate group, preserving its columns.

    Null IDs sort last, ties are broken by text hash, and identical rows are deduplicated.
    """
    sort_key = F.struct(F.col("row_key.doc_id").isNull(), "row_key")
    key_col = unique_column_name(docs, "row_key")
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance).groupBy(
        "group"
    )
    canonical_keys = groups.agg(F.min(sort_key).row_key.alias(key_col))
    # Match the key types exactly so that the join reuses the deduplication shuffle.
    deduplicated = docs.withColumn(
        key_col, row_key().cast(canonical_keys.schema[key_col].dataType)
    ).dropDuplicates([key_col])
    return deduplicated.join(canonical_keys, key_col, "left_semi").drop(key_col)
