"""Deterministic stratified sampling of silver for manual review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.operators.keyed import null_safe_join
from stockloom.schema import OBSERVATION_KEY
from stockloom.sources.scratch import materialize

_STRATUM_COLUMNS = ("category", "inventory_status")
_SAMPLE_COLUMNS = (
    *OBSERVATION_KEY,
    "units_sold",
    "inventory_level",
    "price",
    "discount",
    "revenue",
)
_NUM_BUCKETS = 1024


def _sample_without_replacement(
    df: DataFrame, group_cols: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` items per group, repeating a row once per item drawn from it.

    Each input row represents ``members`` interchangeable items. Every item has an exponentially
    distributed random sort key (``ticket``), and the items with the smallest keys are selected.
    Only a row's ``sample_size`` smallest keys can qualify, so only those are generated: spacings
    between exponential order statistics are also exponential, divided by the remaining item count.
    """

    def exponential_spacing(rank: Column) -> Column:
        random_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), rank, "contents"), 12
        )
        return -F.log((random_bits + 0.5) / 2**52) / (F.col("members") - rank)

    def filter_smallest_keys(keyed: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy("ticket", "contents")
        )
        return keyed.withColumn("place", row_number).filter(
            F.col("place") <= sample_size
        )

    serialized = df.withColumn("contents", F.to_json(F.struct(*df.columns)))
    candidates = filter_smallest_keys(
        serialized.withColumn("ticket", exponential_spacing(F.lit(0)))
    )

    ranks = F.sequence(F.lit(0), F.least("members", F.lit(sample_size)).cast("int") - 1)
    cumulative_window = Window.partitionBy(*group_cols, "contents").orderBy("rank")
    keyed_items = candidates.withColumn("rank", F.explode(ranks)).withColumn(
        "ticket", F.sum(exponential_spacing(F.col("rank"))).over(cumulative_window)
    )
    return filter_smallest_keys(keyed_items).select(*df.columns, "place")


def draw_stratified_sample(
    silver: DataFrame, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Sample rows uniformly without replacement from each category and inventory status.

    The sample depends only on the seed and row values, not on row order or partitioning, and
    duplicate rows are separate candidates. Sampling runs in two stages to avoid shuffling silver:
    the first allocates each stratum's quota across hash buckets, weighted by bucket size, and the
    second samples within the few selected buckets.
    """
    row_count = F.count("*").alias("members")
    bucket = F.pmod(F.xxhash64(*OBSERVATION_KEY), F.lit(_NUM_BUCKETS)).alias("bucket")
    bucketed = silver.select(*_STRATUM_COLUMNS, bucket, *_SAMPLE_COLUMNS)
    bucket_key = [*_STRATUM_COLUMNS, "bucket"]

    bucket_counts = bucketed.groupBy(*bucket_key).agg(row_count)
    with_stratum_size = bucket_counts.withColumn(
        "stratum_rows", F.sum("members").over(Window.partitionBy(*_STRATUM_COLUMNS))
    )
    quotas = materialize(
        _sample_without_replacement(
            with_stratum_size, _STRATUM_COLUMNS, per_stratum, seed
        )
        .groupBy(*bucket_key, "stratum_rows")
        .agg(F.count("*").alias("quota"))
    )

    candidates = null_safe_join(bucketed, quotas, bucket_key)
    distinct_rows = candidates.groupBy(*candidates.columns).agg(row_count)
    sampled = _sample_without_replacement(
        distinct_rows, bucket_key, per_stratum, seed
    ).filter("place <= quota")
    return sampled.select(*_STRATUM_COLUMNS, "stratum_rows", *_SAMPLE_COLUMNS)
