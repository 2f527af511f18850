"""Row-level business metrics and their pooled equivalents.

Counts are integers and amounts are bronze doubles. Amounts are rounded directly from the bronze
value to ``Rules.amount_places`` before use. The result types are wide enough for any 32-bit
count and valid amount, so no row can overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockloom.functions.arithmetic import (
    from_fixed_point,
    percentage,
    rounded_ratio,
    to_fixed_point,
)
from stockloom.rules import DEFAULT_RULES, Rules

_REVENUE_TYPE = DecimalType(28, 2)
_RATE_TYPE = DecimalType(16, 2)
_DAYS_TYPE = DecimalType(14, 1)
_PRICE_GAP_TYPE = DecimalType(11, 2)
_COUNT_TYPE = DecimalType(10, 0)

# Periods of supply are rounded to this many decimal places before conversion to days.
_DAYS_OF_SUPPLY_PLACES = 11
# Below this inventory level, division at _DAYS_OF_SUPPLY_PLACES fits in 64 bits.
_SMALL_INVENTORY_LIMIT = 10_000_000


def revenue(
    units: Column, price: Column, discount: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Compute revenue net of a percentage discount."""
    places = rules.amount_places
    net_unit_hundredths = units * (100 - discount.cast("long"))
    scaled_price = to_fixed_point(price, places).cast(_COUNT_TYPE)
    return (net_unit_hundredths * from_fixed_point(scaled_price, places + 2)).cast(
        _REVENUE_TYPE
    )


def sell_through_rate(units: Column, inventory: Column) -> Column:
    """Compute units sold as a percentage of available units (sold plus on hand)."""
    units_sold = units.cast("long")
    return rounded_ratio(units_sold * 100, units_sold + inventory, 2).cast(_RATE_TYPE)


def days_of_supply(
    inventory: Column, units: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Compute days of supply at the observed sales rate; null if nothing was sold."""
    supply_periods = F.when(
        inventory.between(-_SMALL_INVENTORY_LIMIT, _SMALL_INVENTORY_LIMIT),
        rounded_ratio(inventory.cast("long"), units, _DAYS_OF_SUPPLY_PLACES),
    ).otherwise(
        F.round(
            F.try_divide(inventory.cast(_COUNT_TYPE), units), _DAYS_OF_SUPPLY_PLACES
        )
    )
    return (supply_periods * rules.period_days).cast(_DAYS_TYPE)


def actual_vs_forecast_pct(
    units: Column, forecast: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Compute the percentage variance from forecast; positive when sales beat the forecast."""
    scaled_forecast = to_fixed_point(forecast, rules.amount_places)
    scaled_units = units.cast("long") * 10**rules.amount_places
    return rounded_ratio(
        (scaled_units - scaled_forecast) * 100, scaled_forecast, 2
    ).cast(_RATE_TYPE)


def price_vs_competitor(
    price: Column, competitor_price: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Compute the gap to the competitor's price; positive when the competitor is cheaper."""
    places = rules.amount_places
    scaled_gap = to_fixed_point(price, places) - to_fixed_point(
        competitor_price, places
    )
    return from_fixed_point(scaled_gap, places).cast(_PRICE_GAP_TYPE)


def pooled_sell_through_rate(total_units: Column, total_inventory: Column) -> Column:
    """Compute unrounded sell-through as a ratio of sums, which weights rows by volume."""
    return percentage(total_units, total_units + total_inventory)


def pooled_variance_pct(total_units: Column, total_forecast: Column) -> Column:
    """Compute percentage forecast variance as a ratio of sums, to 2 decimal places."""
    return rounded_ratio((total_units - total_forecast) * 100, total_forecast, 2)
