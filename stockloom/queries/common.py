"""Shared query helpers for deriving layers from a data directory and converting result types."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import gold
from stockloom.operators.shapes import cast_decimals_to_double
from stockloom.operators.silver import to_silver
from stockloom.plans.refresh import build_silver
from stockloom.sources.dataset import read_bronze
from stockloom.sources.warehouse import Warehouse

Query = Callable[[SparkSession, str], DataFrame]


def returns_doubles(query: Query) -> Query:
    """Decorate a query to apply ``cast_decimals_to_double`` to its result."""

    @wraps(query)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        return cast_decimals_to_double(query(spark, data_dir))

    return wrapper


def silver_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive silver rows from ``data_dir`` without persisting them."""
    return to_silver(read_bronze(spark, data_dir))


def kpi_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive store KPIs from ``data_dir`` without persisting them."""
    return gold.store_kpi(silver_of(spark, data_dir))


def exceptions_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive inventory exceptions from ``data_dir`` without persisting them."""
    return gold.inventory_exceptions(silver_of(spark, data_dir))


def trends_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive category trends from ``data_dir`` without persisting them."""
    return gold.category_trends(silver_of(spark, data_dir))


def create_silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with a silver table built from ``data_dir``."""
    warehouse = Warehouse.temporary(spark)
    build_silver(warehouse, read_bronze(spark, data_dir))
    return warehouse
