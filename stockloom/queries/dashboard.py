"""Queries for dashboard measures, page datasets and the dashboard refresh."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.functions.periods import latest_months
from stockloom.operators import gold, measures, reports, slicers
from stockloom.plans.dashboard import refresh_dashboard
from stockloom.plans.refresh import publish_gold
from stockloom.queries.common import (
    exceptions_of,
    kpi_of,
    returns_doubles,
    silver_of,
    trends_of,
    create_silver_warehouse,
)
from stockloom.sources.dataset import read_selections


def dashboard_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ten dashboard datasets from persisted silver and gold, and return row counts."""
    warehouse = create_silver_warehouse(spark, data_dir)
    publish_gold(warehouse)
    return refresh_dashboard(source=warehouse, target=warehouse)


def stores_need_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stores needing attention by region and month."""
    return measures.count_stores_needing_attention(
        kpi_of(spark, data_dir), by=("region", "sales_month")
    )


def pooled_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of pooled sell-through by region, category and month."""
    return measures.build_sell_through_cube(silver_of(spark, data_dir))


def exception_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up overstock, slow-mover and stockout counts to store, region and chain level."""
    return measures.build_flag_count_rollup(exceptions_of(spark, data_dir))


@returns_doubles
def slicer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, stockouts and sell-through for each slicer selection."""
    return slicers.slicer_measures(
        silver_of(spark, data_dir), read_selections(spark, data_dir)
    )


@returns_doubles
def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain-wide summary KPIs."""
    return reports.executive_summary(kpi_of(spark, data_dir))


@returns_doubles
def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue share by region for the treemap."""
    return reports.revenue_by_region(kpi_of(spark, data_dir))


@returns_doubles
def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten stores by revenue."""
    return reports.store_ranking(kpi_of(spark, data_dir))


@returns_doubles
def store_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, sell-through and inventory size by store for the scatter chart."""
    return reports.store_scatter(kpi_of(spark, data_dir))


@returns_doubles
def exception_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store-product pairs that need allocation action, with their urgency."""
    return reports.exception_worklist(exceptions_of(spark, data_dir))


@returns_doubles
def store_allocation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stores by allocation priority for replenishment decisions."""
    return reports.store_allocation_ranking(exceptions_of(spark, data_dir))


def category_week_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sell-through by category and week for the heatmap."""
    return reports.category_week_heatmap(trends_of(spark, data_dir))


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare promotional and non-promotional sales by category and week."""
    return reports.promo_lift(silver_of(spark, data_dir))


@returns_doubles
def category_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each category's weekly trend as growing, flat or declining."""
    return reports.category_momentum(trends_of(spark, data_dir))


@returns_doubles
def declining_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores whose revenue declined in the latest month."""
    last_two_months_df = latest_months(silver_of(spark, data_dir), "sale_date", 2)
    return reports.declining_stores(gold.store_kpi(last_two_months_df))


@returns_doubles
def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth by region and month for stores active in both periods."""
    return reports.compute_like_for_like_growth(kpi_of(spark, data_dir))
