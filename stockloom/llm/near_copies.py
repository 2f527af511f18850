"""Group near-duplicate labelled examples so that each group is counted once.

Uses MinHash LSH: texts are linked if they share a band, which becomes likely once about half of
their three-word shingles overlap. This is more tolerant than a SimHash threshold of a few bits,
which a short text can exceed with a single edit.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockloom.llm.components import connected_components
from stockloom.llm.expressions import decodable_text
from stockloom.llm.tokens import text_slices, tokenize
from stockloom.operators.keyed import null_safe_join
from stockloom.sources.scratch import materialize

SHINGLE_WORDS = 3
BANDS = 16
BAND_HASHES = 4
_MINHASH_MULTIPLIERS = np.array(
    [xxh64_intdigest(bytes([n])) | 1 for n in range(BANDS * BAND_HASHES)], np.uint64
)


def _compute_band_keys(words: pa.ListArray) -> pa.Array:
    """Return the LSH band keys of each text.

    Shingles never cross text boundaries. All texts without words get the same keys.
    """
    encoded = words.values.dictionary_encode()
    offsets = words.offsets.to_numpy()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    non_empty = np.flatnonzero(np.diff(offsets))
    shingles = hashes
    for multiplier in _MINHASH_MULTIPLIERS[: SHINGLE_WORDS - 1]:
        shifted = np.roll(shingles, -1)
        shifted[offsets[non_empty + 1] - 1] = 0
        shingles = hashes ^ (shifted * multiplier)
    keys = np.zeros((len(words), BANDS), np.uint64)
    for i, multiplier in enumerate(_MINHASH_MULTIPLIERS):
        keys[non_empty, i % BANDS] += np.minimum.reduceat(
            shingles * multiplier, offsets[non_empty]
        )
    return pa.FixedSizeListArray.from_arrays(keys.view(np.int64).ravel(), BANDS)


def group_near_duplicate_examples(texts: DataFrame) -> DataFrame:
    """Return ``label``, ``words`` and near-duplicate ``group`` for each text in a bounded sample.

    ``group`` is null for texts with no near duplicates.
    """

    def tokenize_and_hash(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in text_slices(batch["text"])
        ):
            words = tokenize(chunk["text"])
            bands = _compute_band_keys(words).cast(pa.list_(pa.int64()))
            yield pa.record_batch(
                [chunk["label"], words, bands], ["label", "words", "bands"]
            )

    schema = "label int, words array<string>, bands array<long>"
    examples = texts.select("label", decodable_text()).mapInArrow(
        tokenize_and_hash, schema
    )
    examples = materialize(examples.withColumn("node", F.xxhash64("bands")))

    node_bands = examples.select("node", F.explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    collisions = null_safe_join(
        node_bands, materialize(buckets.filter("size > 1")), ["band"]
    )
    edges = materialize(collisions.select("node", "hub").distinct())
    components = connected_components(edges.toDF("a", "b"))
    duplicates = edges.select("node").distinct().join(components, "node", "left")
    groups = materialize(
        duplicates.select("node", F.coalesce("component", "node").alias("group"))
    )
    return examples.join(F.broadcast(groups), "node", "left").select(
        "label", "words", "group"
    )


def explode_distinct_per_group(
    examples: DataFrame, array_col: Column, alias: str
) -> DataFrame:
    """Explode an array into ``label`` and element rows, deduplicated per group and label.

    Every text in a group contributes, so elements found in only one near duplicate still count.
    """
    columns = "group", "label", F.explode(F.array_distinct(array_col)).alias(alias)
    ungrouped = examples.filter(F.col("group").isNull()).select(*columns)
    grouped = examples.filter(F.col("group").isNotNull()).select(*columns)
    return ungrouped.union(grouped.distinct()).drop("group")
