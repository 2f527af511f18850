"""Queries based on approximate aggregations (sketches) and statistical models."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.models import effects, price_response, segments
from stockloom.operators import sketches
from stockloom.operators.reports import store_scatter
from stockloom.plans import analytics
from stockloom.queries.common import kpi_of, returns_doubles, silver_of
from stockloom.sources.dataset import read_bronze
from stockloom.sources.warehouse import Warehouse


def approx_bronze_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each bronze column and candidate key."""
    return sketches.estimate_cardinalities(read_bronze(spark, data_dir))


def approx_assortment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products at store, region and chain level from persisted sketches."""
    return analytics.refresh_assortment(
        Warehouse.temporary(spark), silver_of(spark, data_dir)
    )


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of sell-through, days of supply and forecast variance by category."""
    return sketches.approx_metric_percentiles(silver_of(spark, data_dir))


def sell_through_store_product_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate store and product effects on sell-through, each controlling for the other."""
    return effects.store_product_effects(silver_of(spark, data_dir))


def promo_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's sales response to promotion, discount and price vs. competitor."""
    return price_response.promo_price_response(silver_of(spark, data_dir))


@returns_doubles
def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by revenue, sell-through and inventory size."""
    return segments.store_segments(store_scatter(kpi_of(spark, data_dir)))


@returns_doubles
def demand_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sales for the last eight weeks, which are held out from training."""
    warehouse = Warehouse.temporary(spark)
    return analytics.refresh_demand_forecast(warehouse, silver_of(spark, data_dir))


def stockout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next-week stockout probability for each of the last nine weeks."""
    return analytics.refresh_stockout_risk(
        Warehouse.temporary(spark), silver_of(spark, data_dir)
    )
