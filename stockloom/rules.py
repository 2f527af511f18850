"""Business rules: labels, thresholds and scoring weights."""

from dataclasses import dataclass
from decimal import Decimal


class Status:
    """Values of ``inventory_status``, which classifies a single observation."""

    STOCKOUT = "Stockout"
    DEAD_STOCK = "Dead Stock"
    LOW_STOCK = "Low Stock"
    OVERSTOCK = "Overstock Risk"
    HEALTHY = "Healthy"


class Tier:
    """Values of ``performance_tier``, which rates monthly store performance, from best to worst."""

    HIGH = "High Performer"
    ON_TRACK = "On Track"
    MONITOR = "Monitor"
    UNDERPERFORMING = "Underperforming"


class Flag:
    """Values of ``exception_flag``, which classifies a store-product pair based on its history."""

    STOCKOUT = "Stockout"
    OVERSTOCK = "Overstock Risk"
    SLOW_MOVING = "Slow Moving"
    UNDER_FORECAST = "Under Forecast"
    OVER_FORECAST = "Outperforming Forecast"
    HEALTHY = "Healthy"

    BY_URGENCY = (STOCKOUT, OVERSTOCK, SLOW_MOVING, UNDER_FORECAST, OVER_FORECAST)


@dataclass(frozen=True)
class Rules:
    """Configurable planning parameters. Rates and variances are percentages."""

    # Decimal places for prices and forecasts in row-level metrics: 0 for whole units, 2 for cents.
    amount_places: int = 0
    # Number of sales days covered by one observation.
    period_days: int = 7

    # Inventory status thresholds.
    dead_stock_units: int = 50
    low_stock_units: int = 10
    overstock_status_rate: int = 25

    # Minimum sell-through rate for each performance tier.
    high_tier_rate: int = 65
    on_track_tier_rate: int = 45
    monitor_tier_rate: int = 25

    # Exception flag thresholds.
    overstock_flag_rate: int = 20
    overstock_days: int = 60
    slow_moving_rate: int = 35
    forecast_tolerance: int = 20

    # Allocation priority score: points per unit and maximum points for each input.
    sell_through_points: Decimal = Decimal("0.4")
    sell_through_cap: int = 40
    forecast_points: Decimal = Decimal("0.0035")
    forecast_cap: int = 35
    revenue_points: Decimal = Decimal("0.000025")
    revenue_cap: int = 25

    # Sales within this variance of the forecast count as selling to plan.
    on_plan_tolerance: int = 5

    def __post_init__(self) -> None:
        if self.amount_places not in (0, 2):
            raise ValueError(f"amount_places must be 0 or 2, not {self.amount_places}")
        if not 1 <= self.period_days <= 366:
            raise ValueError(
                f"period_days must lie between 1 and 366, not {self.period_days}"
            )


DEFAULT_RULES = Rules()
CENT_RULES = Rules(amount_places=2)
