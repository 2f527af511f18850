"""Readers for the four input tables, each stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.schema import (
    BRONZE_SCHEMA,
    FEED_SCHEMA,
    LANDING_LINES_SCHEMA,
    SELECTIONS_SCHEMA,
)


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``raw_inventory``: one row per store-product observation, typed but not cleaned."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{data_dir}/raw_inventory.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``inventory_feed``: incremental records. Rows sharing a ``record_id`` are duplicates."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/inventory_feed.parquet")


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``landing_lines``: an archive of CSV exports, one row per line."""
    return spark.read.schema(LANDING_LINES_SCHEMA).parquet(
        f"{data_dir}/landing_lines.parquet"
    )


def read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``slicer_selections``: the filter combinations requested by dashboard users."""
    return spark.read.schema(SELECTIONS_SCHEMA).parquet(
        f"{data_dir}/slicer_selections.parquet"
    )
