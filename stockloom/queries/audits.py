"""Profiling and data quality queries for every layer, from the exports to gold."""

from pyspark.sql import DataFrame, SparkSession

from stockloom import tables
from stockloom.operators import profiling, quality
from stockloom.operators.exports import infer_file_schemas
from stockloom.operators.sampling import draw_stratified_sample
from stockloom.plans.refresh import publish_gold
from stockloom.queries.common import (
    exceptions_of,
    kpi_of,
    returns_doubles,
    silver_of,
    trends_of,
    create_silver_warehouse,
)
from stockloom.sources.dataset import read_bronze, read_feed, read_landing_lines


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types and count the values that cannot be loaded into bronze."""
    return infer_file_schemas(read_landing_lines(spark, data_dir))


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bronze: row count, distinct keys, date range, null counts and value ranges."""
    return profiling.profile_bronze(read_bronze(spark, data_dir))


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stores, categories and records per region in bronze."""
    return profiling.region_coverage(read_bronze(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze and silver rows to show how many are dropped by validation."""
    return profiling.layer_row_counts(
        read_bronze(spark, data_dir), silver_of(spark, data_dir)
    )


@returns_doubles
def metric_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary silver rows with their metrics for a manual spot check."""
    return quality.sample_metrics(silver_of(spark, data_dir))


@returns_doubles
def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five silver rows per category and inventory status."""
    return draw_stratified_sample(silver_of(spark, data_dir))


@returns_doubles
def metric_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored and recomputed metrics for every silver row with sales."""
    return quality.audit_metrics(silver_of(spark, data_dir))


@returns_doubles
def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of silver rows per inventory status."""
    return profiling.status_distribution(silver_of(spark, data_dir))


@returns_doubles
def sell_through_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows per sell-through band."""
    return profiling.sell_through_bands(silver_of(spark, data_dir))


@returns_doubles
def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports for the same date, store and product."""
    return quality.find_duplicate_observations(silver_of(spark, data_dir))


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores reported in multiple regions and products reported in multiple categories."""
    return quality.find_attribute_conflicts(silver_of(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive weeks with no valid report for a store and product."""
    return quality.find_reporting_gaps(silver_of(spark, data_dir))


@returns_doubles
def store_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, coverage and revenue range of the store KPIs."""
    return profiling.summarize_store_kpis(kpi_of(spark, data_dir))


@returns_doubles
def exception_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean allocation priority per exception flag."""
    return profiling.exception_distribution(exceptions_of(spark, data_dir))


@returns_doubles
def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend row count, revenue and mean growth per category."""
    return profiling.category_summary(trends_of(spark, data_dir))


@returns_doubles
def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue per region between the stored silver table and the three published views."""
    warehouse = create_silver_warehouse(spark, data_dir)
    publish_gold(warehouse)
    return quality.reconcile_revenue(
        *map(warehouse.read, (tables.SILVER, *tables.GOLD))
    )


@returns_doubles
def price_rounding_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how rounding prices to whole units affects each category's revenue."""
    return quality.compute_price_rounding_impact(read_bronze(spark, data_dir))


def feed_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay and redelivery frequency of each store's feed records."""
    return quality.compute_feed_timeliness(read_feed(spark, data_dir))
