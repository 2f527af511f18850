"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling every row."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stockloom.functions.periods import trunc_to_month
from stockloom.operators.shapes import union_by_name
from stockloom.schema import BRONZE_COLUMNS, STORE_PRODUCT_KEY

# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
_HLL_LG_CONFIG_K = 14
# KLL sketches of this size have a rank error below 0.15% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 2000
# Sketches are merged in two stages: first within each shard, then across shards.
_NUM_SHARDS = 512

_CANDIDATE_KEYS = {
    "store_product": STORE_PRODUCT_KEY,
    "date_store_product": ("obs_date", *STORE_PRODUCT_KEY),
}
_PERCENTILE_METRICS = ("sell_through_rate", "days_of_supply", "actual_vs_forecast_pct")
_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _hash_columns(*columns: str) -> Column:
    """Hash columns to a bigint, or null if any is null. Unhashed empty strings are ignored by sketches."""
    return F.when(reduce(and_, map(F.isnotnull, columns)), F.xxhash64(*columns))


def _group_by_shard(df: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by shard and keys so that no single task merges the sketches from every scan task."""
    return df.withColumn("shard", F.spark_partition_id() % _NUM_SHARDS).groupBy(
        "shard", *keys
    )


def estimate_cardinalities(bronze: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count per column and candidate key."""
    column_sets = {name: (name,) for name in BRONZE_COLUMNS} | _CANDIDATE_KEYS
    hashes = bronze.select(
        *(_hash_columns(*columns).alias(name) for name, columns in column_sets.items())
    )
    shard_sketches = _group_by_shard(hashes).agg(
        *(F.count(name).alias(f"{name}_rows") for name in column_sets),
        *(F.hll_sketch_agg(name, _HLL_LG_CONFIG_K).alias(name) for name in column_sets),
    )
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.zeroifnull(F.sum(f"{name}_rows")).alias("non_null_rows"),
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias("approx_distinct"),
        )
        for name in column_sets
    )
    return shard_sketches.agg(F.array(*column_stats).alias("figures")).select(
        F.inline("figures")
    )


def build_assortment_sketches(silver: DataFrame) -> DataFrame:
    """Compute the row count and an HLL sketch of product IDs per store, region and month."""
    return silver.groupBy(
        "store_id", "region", trunc_to_month("sale_date").alias("sales_month")
    ).agg(
        F.count("*").alias("record_count"),
        F.hll_sketch_agg(_hash_columns("product_id"), _HLL_LG_CONFIG_K).alias(
            "products"
        ),
    )


def build_assortment_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products per store-month, region-quarter and chain-year from the sketches.

    Distinct counts are not additive, but their sketches can be merged.
    """

    def merge_sketches(period: str, *keys: str) -> DataFrame:
        aggregates = (
            F.sum("record_count").alias("record_count"),
            F.hll_union_agg("products").alias("products"),
        )
        shard_groups = _group_by_shard(
            sketches, *keys, F.trunc("sales_month", period).alias("period_start")
        )
        return (
            shard_groups.agg(*aggregates)
            .groupBy(*keys, "period_start")
            .agg(*aggregates)
        )

    levels = {
        "store_month": sketches.withColumnRenamed("sales_month", "period_start"),
        "region_quarter": merge_sketches("quarter", "region"),
        "chain_year": merge_sketches("year"),
    }
    rollup = union_by_name(
        df.withColumn("level", F.lit(level)) for level, df in levels.items()
    )
    estimate = F.hll_sketch_estimate("products").alias("approx_products")
    return rollup.select(
        "level", "store_id", "region", "period_start", "record_count", estimate
    )


def approx_metric_percentiles(silver: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each ratio metric per category."""
    metric_aggregates = (
        F.struct(
            F.lit(name).alias("metric"),
            F.count(name).alias("values"),
            F.kll_sketch_agg_double(
                F.col(name).cast("double"), _QUANTILE_SKETCH_SIZE
            ).alias("sketch"),
        )
        for name in _PERCENTILE_METRICS
    )
    shard_sketches = _group_by_shard(silver, "category").agg(
        F.array(*metric_aggregates).alias("all")
    )
    merged_sketches = (
        shard_sketches.select("category", F.inline("all"))
        .groupBy("category", "metric")
        .agg(
            F.sum("values").alias("value_count"),
            F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    has_values = F.col("value_count") > 0
    percentile_columns = (
        F.when(
            has_values, F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
        ).alias(name)
        for name, rank in _PERCENTILES.items()
    )
    return merged_sketches.select(
        "category", "metric", "value_count", *percentile_columns
    )
