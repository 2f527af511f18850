"""Merchandise planning queries: stock positions, sell-through diagnostics and allocation."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import allocation, merchandising, stock
from stockloom.queries.common import exceptions_of, returns_doubles, silver_of
from stockloom.sources.scratch import materialize


@returns_doubles
def current_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest inventory level, sales and status for each store-product pair."""
    return stock.get_stock_positions(silver_of(spark, data_dir))


@returns_doubles
def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stockout episodes and their unmet demand for each store-product pair."""
    return stock.find_stockout_episodes(silver_of(spark, data_dir))


@returns_doubles
def markdown_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each store's end-of-season inventory in units and value."""
    return stock.markdown_exposure(
        stock.get_current_positions(silver_of(spark, data_dir))
    )


@returns_doubles
def allocation_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify store-category pairs that sell to plan but have low sell-through."""
    return merchandising.diagnose_overallocation(silver_of(spark, data_dir))


@returns_doubles
def competitor_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price position vs. the competitor and associated sales by category and region."""
    return merchandising.compute_competitor_price_position(silver_of(spark, data_dir))


@returns_doubles
def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and absolute error of the planners' forecast by product and month."""
    return merchandising.compute_forecast_accuracy(silver_of(spark, data_dir))


def stock_reallocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers of slow-moving stock to stores where the same product sells quickly."""
    return allocation.stock_reallocation_plan(
        stock.get_current_positions(silver_of(spark, data_dir))
    )


def priority_capped_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each product's open orders to stores by priority, capped to prevent overstock."""
    positions_df = stock.get_current_positions(silver_of(spark, data_dir))
    return allocation.priority_capped_allocation(
        positions_df, exceptions_of(spark, data_dir)
    )


@returns_doubles
def dead_stock_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current dead stock with its value and time without a sale."""
    return stock.compute_dead_stock_aging(silver_of(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week transition frequencies between inventory statuses."""
    return stock.compute_status_transitions(silver_of(spark, data_dir))


@returns_doubles
def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by revenue share."""
    return merchandising.classify_products_abc(exceptions_of(spark, data_dir))


@returns_doubles
def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue change by category into volume, price and assortment effects."""
    return merchandising.build_revenue_bridge(silver_of(spark, data_dir))


@returns_doubles
def reallocation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reallocation plan's impact on each store's end-of-season inventory."""
    positions_df = materialize(stock.get_current_positions(silver_of(spark, data_dir)))
    return stock.compute_reallocation_impact(
        positions_df, allocation.stock_reallocation_plan(positions_df)
    )


def order_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's order fill rate and how often a shortfall led to a stockout."""
    return stock.compute_order_fill_rates(silver_of(spark, data_dir))


def weather_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales by category and weather condition, indexed to the seasonal baseline."""
    return merchandising.compute_weather_sales_index(silver_of(spark, data_dir))
