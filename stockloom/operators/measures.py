"""Dashboard measures. ``by`` lists the grouping columns; leave it empty for chain-wide totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.classify import first_match
from stockloom.functions.metrics import pooled_sell_through_rate
from stockloom.functions.periods import trunc_to_month
from stockloom.rules import Flag, Status, Tier

_COUNTED_FLAGS = {
    "overstock_count": Flag.OVERSTOCK,
    "slow_mover_count": Flag.SLOW_MOVING,
    "stockout_count": Flag.STOCKOUT,
}


def count_stores_outside_tiers(*tiers: str) -> Column:
    """Count distinct stores in the store KPIs with at least one month outside the given tiers."""
    return F.count_distinct(
        F.when(~F.col("performance_tier").isin(*tiers), F.col("store_id"))
    )


def count_underperforming_stores() -> Column:
    """Count distinct stores in the store KPIs with at least one month in the two lowest tiers."""
    return count_stores_outside_tiers(Tier.HIGH, Tier.ON_TRACK)


def count_stores_needing_attention(kpi: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count stores needing attention, by the dashboard card's definition and the intended one.

    The card counts stores whose tier is not ``Healthy``. That is a stock status and never a tier,
    so the ``stores_need_attention`` column counts every store. Use the ``stores_below_track``
    column for decisions.
    """
    return kpi.groupBy(*by).agg(
        count_stores_outside_tiers(Status.HEALTHY).alias("stores_need_attention"),
        count_underperforming_stores().alias("stores_below_track"),
    )


def _pooled_aggregates() -> list[Column]:
    units = F.sum("units_sold")
    inventory = F.sum("inventory_level")
    return [
        units.alias("units_sold"),
        inventory.alias("inventory_level"),
        pooled_sell_through_rate(units, inventory).alias("sell_through_rate"),
    ]


def compute_pooled_sell_through(
    silver: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Sum units sold and inventory, and compute the sell-through rate from those totals."""
    return silver.groupBy(*by).agg(*_pooled_aggregates())


def build_sell_through_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of pooled sell-through over region, category and month.

    The ``by_`` flags distinguish a rolled-up dimension from a null value. Silver is pre-aggregated
    to the finest grain first, because the cube expands each input row into eight.
    """
    dimensions = {
        "by_region": "region",
        "by_category": "category",
        "by_month": "sales_month",
    }
    sales_month = trunc_to_month("sale_date").alias("sales_month")
    preaggregated = compute_pooled_sell_through(
        silver, ["region", "category", sales_month]
    )
    cube = preaggregated.cube(*dimensions.values()).agg(
        *((F.grouping(column) == 0).alias(flag) for flag, column in dimensions.items()),
        *_pooled_aggregates(),
    )
    return cube.select(*dimensions, *preaggregated.columns)


def count_exception_flags(exceptions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the exception rows flagged as overstock, slow moving and stockout."""
    flag = F.col("exception_flag")
    counts = (
        F.count_if(flag == value).alias(name) for name, value in _COUNTED_FLAGS.items()
    )
    return exceptions.groupBy(*by).agg(*counts)


def build_flag_count_rollup(exceptions: DataFrame) -> DataFrame:
    """Roll up ``count_exception_flags`` by store, region and chain total, labelled by ``level``."""
    level = first_match(
        {"store": F.grouping("store_id") == 0, "region": F.grouping("region") == 0},
        "total",
    )
    store_counts = count_exception_flags(exceptions, ["region", "store_id"])
    rollup = store_counts.rollup("region", "store_id").agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in _COUNTED_FLAGS)
    )
    return rollup.select("level", *store_counts.columns)
