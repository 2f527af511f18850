"""Schemas and key columns for the input tables and the silver layer."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class ExportField(NamedTuple):
    """Mapping from a CSV export header to its bronze column name and type."""

    header: str
    name: str
    type: DataType


# CSV export fields, in file order.
EXPORT_FIELDS = (
    ExportField("Date", "obs_date", DateType()),
    ExportField("Store ID", "store_id", StringType()),
    ExportField("Product ID", "product_id", StringType()),
    ExportField("Category", "category", StringType()),
    ExportField("Region", "region", StringType()),
    ExportField("Inventory Level", "inventory_level", IntegerType()),
    ExportField("Units Sold", "units_sold", IntegerType()),
    ExportField("Units Ordered", "units_ordered", IntegerType()),
    ExportField("Demand Forecast", "demand_forecast", DoubleType()),
    ExportField("Price", "price", DoubleType()),
    ExportField("Discount", "discount", IntegerType()),
    ExportField("Weather Condition", "weather_condition", StringType()),
    ExportField("Holiday/Promotion", "holiday_promotion", IntegerType()),
    ExportField("Competitor Pricing", "competitor_pricing", DoubleType()),
    ExportField("Seasonality", "seasonality", StringType()),
)
EXPORT_HEADER = ",".join(field.header for field in EXPORT_FIELDS)

BRONZE_SCHEMA = StructType(
    [StructField(field.name, field.type) for field in EXPORT_FIELDS]
)
BRONZE_COLUMNS = tuple(BRONZE_SCHEMA.names)

FEED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *BRONZE_SCHEMA.fields,
    ]
)

LANDING_LINES_SCHEMA = (
    "line_id BIGINT, file_name STRING, line_no BIGINT, line_text STRING"
)

SELECTIONS_SCHEMA = (
    "selection_id BIGINT, store_id STRING, region STRING, category STRING,"
    " date_from DATE, date_to DATE"
)

SILVER_COLUMNS = (
    "sale_date",
    "store_id",
    "product_id",
    "category",
    "region",
    "inventory_level",
    "units_sold",
    "units_ordered",
    "demand_forecast",
    "price",
    "discount",
    "weather_condition",
    "is_promotion",
    "competitor_price",
    "seasonality",
    "revenue",
    "sell_through_rate",
    "days_of_supply",
    "actual_vs_forecast_pct",
    "price_vs_competitor",
    "inventory_status",
)

# Composite key of a store-product pair.
STORE_PRODUCT_KEY = ("store_id", "product_id")
# Natural key of an observation; a correction has the same key as the original.
OBSERVATION_KEY = ("sale_date", *STORE_PRODUCT_KEY)
# Sort columns that define the arrival order of feed records.
RECEIPT_ORDER = ("received_at", "record_id")
