"""Labels and scores. Null conditions do not match, so nulls fall through to the default label."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockloom.functions.arithmetic import WORKING_PLACES
from stockloom.rules import DEFAULT_RULES, Flag, Rules, Status, Tier


def first_match(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Build a CASE WHEN expression that returns the first label whose condition is true."""
    first_label, *remaining_labels = conditions
    case_expr = F.when(conditions[first_label], first_label)
    for label in remaining_labels:
        case_expr = case_expr.when(conditions[label], label)
    return case_expr.otherwise(default)


def inventory_status(
    units: Column, inventory: Column, sell_through: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Classify the inventory status of an observation. Negative inventory counts as low stock."""
    conditions = {
        Status.STOCKOUT: inventory == 0,
        Status.DEAD_STOCK: (units == 0) & (inventory > rules.dead_stock_units),
        Status.LOW_STOCK: inventory < rules.low_stock_units,
        Status.OVERSTOCK: sell_through < rules.overstock_status_rate,
    }
    return first_match(conditions, Status.HEALTHY)


def performance_tier(sell_through: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a mean sell-through rate to a performance tier."""
    conditions = {
        Tier.HIGH: sell_through >= rules.high_tier_rate,
        Tier.ON_TRACK: sell_through >= rules.on_track_tier_rate,
        Tier.MONITOR: sell_through >= rules.monitor_tier_rate,
    }
    return first_match(conditions, Tier.UNDERPERFORMING)


def tier_with_range(tier: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Format a tier name with its sell-through range, such as ``Monitor (25-44%)``."""
    ranges = {
        Tier.HIGH: f"{rules.high_tier_rate}%+",
        Tier.ON_TRACK: f"{rules.on_track_tier_rate}-{rules.high_tier_rate - 1}%",
        Tier.MONITOR: f"{rules.monitor_tier_rate}-{rules.on_track_tier_rate - 1}%",
        Tier.UNDERPERFORMING: f"<{rules.monitor_tier_rate}%",
    }
    return first_match(
        {f"{name} ({bounds})": tier == name for name, bounds in ranges.items()}
    )


def exception_flag(
    inventory: Column,
    sell_through: Column,
    supply_days: Column,
    variance: Column,
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """Return the highest-priority flag for a store-product pair, given its four mean metrics."""
    has_low_sell_through = sell_through < rules.overstock_flag_rate
    conditions = {
        Flag.STOCKOUT: inventory == 0,
        Flag.OVERSTOCK: has_low_sell_through & (supply_days > rules.overstock_days),
        Flag.SLOW_MOVING: sell_through < rules.slow_moving_rate,
        Flag.UNDER_FORECAST: variance < -rules.forecast_tolerance,
        Flag.OVER_FORECAST: variance > rules.forecast_tolerance,
    }
    return first_match(conditions, Flag.HEALTHY)


def allocation_priority_score(
    sell_through: Column,
    forecast: Column,
    total_revenue: Column,
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """Score a store-product pair's allocation priority: up to 100 points, to 1 decimal place.

    A null input scores that component's cap, and negative inputs can make the score negative.
    """
    sell_through_score = sell_through * F.lit(rules.sell_through_points)
    forecast_score = forecast * F.lit(rules.forecast_points)
    revenue_score = F.round(total_revenue * F.lit(rules.revenue_points), WORKING_PLACES)
    total_score = (
        F.least(sell_through_score, F.lit(rules.sell_through_cap))
        + F.least(forecast_score, F.lit(rules.forecast_cap))
        + F.least(revenue_score, F.lit(rules.revenue_cap))
    )
    return F.round(F.round(total_score, WORKING_PLACES), 1)
