"""Bronze to silver: validate, clean and derive row-level metrics without a shuffle."""

from collections.abc import Callable, Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions import metrics
from stockloom.functions.arithmetic import AMOUNT_LIMIT, to_amount
from stockloom.functions.classify import inventory_status
from stockloom.rules import DEFAULT_RULES, Rules
from stockloom.schema import SILVER_COLUMNS


def _validation_checks(rules: Rules) -> dict[str, Column]:
    """Return the conditions a bronze row must satisfy, keyed by rejection reason.

    The price must round to a positive amount. A plain range check allows predicate pushdown.
    """
    price = F.col("price")
    min_price = 0.5 / 10**rules.amount_places
    return {
        "null_units_sold": F.isnotnull("units_sold"),
        "null_inventory": F.isnotnull("inventory_level"),
        "null_date": F.isnotnull("obs_date"),
        "bad_price": price.isNotNull() & (price >= min_price) & (price < AMOUNT_LIMIT),
    }


@cache
def _cleaned_string_columns() -> dict[str, Column]:
    return {
        "store_id": F.trim("store_id"),
        "product_id": F.trim("product_id"),
        "category": F.initcap(F.trim("category")),
        "region": F.initcap(F.trim("region")),
        "weather_condition": F.trim("weather_condition"),
        "seasonality": F.trim("seasonality"),
    }


def _cleaned_numeric_columns() -> dict[str, Column]:
    return {
        "demand_forecast": to_amount(F.col("demand_forecast")),
        "price": to_amount(F.col("price")),
        "is_promotion": F.col("holiday_promotion"),
        "competitor_price": to_amount(F.col("competitor_pricing")),
    }


def _metric_columns(rules: Rules) -> dict[str, Column]:
    units = F.col("units_sold")
    inventory = F.col("inventory_level")
    price = F.col("price")
    competitor_price = F.col("competitor_pricing")
    forecast = F.col("demand_forecast")
    sell_through = metrics.sell_through_rate(units, inventory)
    return {
        "revenue": metrics.revenue(units, price, F.col("discount"), rules),
        "sell_through_rate": sell_through,
        "days_of_supply": metrics.days_of_supply(inventory, units, rules),
        "actual_vs_forecast_pct": metrics.actual_vs_forecast_pct(
            units, forecast, rules
        ),
        "price_vs_competitor": metrics.price_vs_competitor(
            price, competitor_price, rules
        ),
        "inventory_status": inventory_status(units, inventory, sell_through, rules),
    }


@cache
def _silver_projection(rules: Rules) -> tuple[Column | str, ...]:
    """Build the silver projection. Cached to avoid hundreds of JVM calls per micro-batch."""
    derived = _cleaned_numeric_columns() | _metric_columns(rules)
    return tuple(
        derived[name].alias(name) if name in derived else name
        for name in SILVER_COLUMNS
    )


def filter_valid_rows(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return bronze rows with a valid price and non-null date, units sold and inventory level."""
    return bronze.filter(reduce(and_, _validation_checks(rules).values()))


def get_rejected_rows(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return invalid bronze rows unchanged, with all failed checks listed in ``reasons``."""
    checks = _validation_checks(rules)
    failure_reasons = [
        F.when(~condition, reason) for reason, condition in checks.items()
    ]
    rejected = bronze.filter(~reduce(and_, checks.values()))
    return rejected.withColumn("reasons", F.concat_ws(",", *failure_reasons))


def to_silver(
    bronze: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keep: Sequence[str] = (),
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Clean each valid bronze row and derive its six metrics. Duplicates are preserved.

    ``keep`` lists additional input columns to pass through, such as a feed's ``record_id``.
    ``arrange`` optionally repartitions or sorts rows by date and the cleaned string columns. It
    runs before the metrics are derived, which keeps them out of the shuffle.
    """
    validated = filter_valid_rows(bronze, rules).withColumnRenamed(
        "obs_date", "sale_date"
    )
    cleaned = validated.withColumns(_cleaned_string_columns())
    return (arrange(cleaned) if arrange else cleaned).select(
        *keep, *_silver_projection(rules)
    )


def filter_complete_keys(silver: DataFrame) -> DataFrame:
    """Return rows with a non-null ``store_id`` and ``product_id``."""
    return silver.filter("store_id IS NOT NULL AND product_id IS NOT NULL")
