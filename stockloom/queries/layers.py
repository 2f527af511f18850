"""Queries for the silver table, its quarantine tables and file layout, and the three gold views."""

from pyspark.sql import DataFrame, SparkSession

from stockloom import tables
from stockloom.operators import gold, profiling
from stockloom.operators.layout import layout_report
from stockloom.plans import refresh
from stockloom.queries.common import (
    kpi_of,
    returns_doubles,
    trends_of,
    create_silver_warehouse,
)
from stockloom.rules import CENT_RULES
from stockloom.sources.dataset import read_bronze, read_landing_lines
from stockloom.sources.warehouse import Table, Warehouse


def _read_published_view(spark: SparkSession, data_dir: str, view: Table) -> DataFrame:
    warehouse = create_silver_warehouse(spark, data_dir)
    refresh.publish_gold(warehouse, views=(view,))
    return warehouse.read(view)


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed export lines and return them with their source and rejection reason."""
    warehouse = Warehouse.temporary(spark)
    refresh.quarantine_lines(warehouse, read_landing_lines(spark, data_dir))
    return warehouse.read(tables.MALFORMED_LINES)


def quarantine_discount_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows recovered by converting quarantined discounts like 0.10 to percentages."""
    warehouse = Warehouse.temporary(spark)
    refresh.ingest_lines(warehouse, read_landing_lines(spark, data_dir))
    return refresh.replay_quarantine(warehouse)


@returns_doubles
def silver_inventory_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of valid, cleaned observations with six derived metrics."""
    return create_silver_warehouse(spark, data_dir).read(tables.SILVER)


@returns_doubles
def silver_cent_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table with metrics computed from two-decimal prices and forecasts."""
    warehouse = Warehouse.temporary(spark)
    refresh.build_silver(warehouse, read_bronze(spark, data_dir), CENT_RULES)
    return warehouse.read(tables.SILVER)


def silver_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bronze rows and return them with all failed validation rules."""
    warehouse = Warehouse.temporary(spark)
    refresh.quarantine_rows(warehouse, read_bronze(spark, data_dir))
    return warehouse.read(tables.REJECTED_ROWS)


@returns_doubles
def silver_clustered_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite silver with a clustered layout and return control totals by store and category."""
    warehouse = create_silver_warehouse(spark, data_dir)
    refresh.cluster_silver(warehouse)
    return profiling.compute_control_totals(warehouse.read(tables.SILVER))


def silver_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and key ranges of each file in the clustered silver table."""
    warehouse = Warehouse.temporary(spark)
    refresh.build_silver(warehouse, read_bronze(spark, data_dir), cluster=True)
    return layout_report(warehouse.read(tables.SILVER))


@returns_doubles
def gold_store_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the gold view of monthly store KPIs."""
    return _read_published_view(spark, data_dir, tables.STORE_KPI)


@returns_doubles
def gold_inventory_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the gold view of exception flags and allocation priorities."""
    return _read_published_view(spark, data_dir, tables.INVENTORY_EXCEPTIONS)


@returns_doubles
def gold_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the gold view of weekly category trends."""
    return _read_published_view(spark, data_dir, tables.CATEGORY_TRENDS)


@returns_doubles
def store_region_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue growth within each store and region."""
    return gold.store_region_growth(kpi_of(spark, data_dir))


@returns_doubles
def category_series_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue and weekly growth within each category, region and season."""
    return gold.category_series_growth(trends_of(spark, data_dir))
