"""The three gold tables, and growth metrics at their finest grain.

Each table is a grouped aggregation of silver. Map-side partial aggregation prevents skew from hot
stores or categories. Window functions run only on the aggregated data, which has a few rows per
period for each store or category.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockloom.functions.arithmetic import exact_mean, growth_pct, sum_if
from stockloom.functions.classify import (
    allocation_priority_score,
    exception_flag,
    performance_tier,
)
from stockloom.functions.metrics import pooled_variance_pct
from stockloom.functions.periods import trunc_to_month, trunc_to_week
from stockloom.rules import DEFAULT_RULES, Rules, Status

STORE_KPI_GRAIN = ("store_id", "region", "sales_month")
EXCEPTION_GRAIN = ("store_id", "region", "product_id", "category", "seasonality")
TREND_GRAIN = ("category", "region", "seasonality", "sales_week")

# Days of supply has one fewer decimal place than the other metrics, and so does its mean.
_SUPPLY_PLACES = 5

# Silver columns required to compute the store KPIs.
STORE_KPI_INPUTS = (
    "sale_date",
    "store_id",
    "product_id",
    "region",
    "inventory_level",
    "units_sold",
    "units_ordered",
    "is_promotion",
    "revenue",
    "sell_through_rate",
    "days_of_supply",
    "actual_vs_forecast_pct",
    "inventory_status",
)


def _period_over_period_growth(window: WindowSpec, column: str) -> Column:
    return growth_pct(F.col(column), F.lag(column).over(window))


def _running_total_over(window: WindowSpec, column: str) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


@cache
def _store_month_metrics(rules: Rules) -> tuple[Column, ...]:
    revenue = F.col("revenue")
    promotion = F.col("is_promotion")
    status = F.col("inventory_status")
    sell_through = exact_mean("sell_through_rate")
    return (
        F.sum(revenue).alias("total_revenue"),
        F.sum("units_sold").alias("total_units_sold"),
        F.sum("units_ordered").alias("total_units_ordered"),
        F.round(F.avg("inventory_level")).alias("avg_inventory"),
        F.round(sell_through, 2).alias("avg_sell_through_rate"),
        F.round(exact_mean("days_of_supply", _SUPPLY_PLACES), 1).alias(
            "avg_days_of_supply"
        ),
        F.round(exact_mean("actual_vs_forecast_pct"), 2).alias(
            "avg_forecast_variance_pct"
        ),
        F.count_if(status == Status.STOCKOUT).alias("stockout_count"),
        F.count_if(status == Status.OVERSTOCK).alias("overstock_count"),
        F.count_if(status == Status.DEAD_STOCK).alias("dead_stock_count"),
        sum_if(promotion == 1, revenue).alias("promo_revenue"),
        sum_if(promotion == 0, revenue).alias("non_promo_revenue"),
        performance_tier(sell_through, rules).alias("performance_tier"),
    )


def aggregate_store_months(
    silver: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute all monthly store KPIs except growth, which depends on other months.

    Distinct products are counted separately. In the same aggregation, a distinct count would cause
    every other metric to be shuffled once per product, quadrupling the shuffle size. Spark
    eliminates the join if the count is not used.
    """
    df = silver.withColumn("sales_month", trunc_to_month("sale_date"))
    monthly = df.groupBy(*STORE_KPI_GRAIN).agg(*_store_month_metrics(rules))
    # Wrapping the key in a struct makes the join null-safe.
    join_key = F.struct(*STORE_KPI_GRAIN)
    distinct_products = df.select(*STORE_KPI_GRAIN, "product_id").distinct()
    product_counts = distinct_products.groupBy(join_key.alias("grain")).agg(
        F.count("product_id").alias("products_carried")
    )
    metric_cols = [name for name in monthly.columns if name not in STORE_KPI_GRAIN]
    joined = monthly.join(product_counts, join_key == F.col("grain"), "left")
    return joined.select(*STORE_KPI_GRAIN, "products_carried", *metric_cols)


def with_monthly_growth(monthly: DataFrame) -> DataFrame:
    """Add revenue growth over the store's previous row to ``aggregate_store_months`` output.

    Rows are ordered by month and then region, ignoring gaps, so for a store with two regions the
    previous row may be in the same month. ``store_region_growth`` also partitions by region.
    """
    window = Window.partitionBy("store_id").orderBy("sales_month", "region")
    growth = _period_over_period_growth(window, "total_revenue").alias(
        "mom_revenue_growth_pct"
    )
    leading_cols = [name for name in monthly.columns if name != "performance_tier"]
    return monthly.select(*leading_cols, growth, "performance_tier")


def store_kpi(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute volume, stock health, promo revenue, growth and tier per store, region and month."""
    return with_monthly_growth(aggregate_store_months(silver, rules))


def flag_and_score(
    rules: Rules = DEFAULT_RULES, condition: Column | None = None
) -> tuple[Column, Column]:
    """Return aggregate expressions over silver for the exception flag and allocation priority.

    If ``condition`` is given, only matching rows are aggregated.
    """

    def apply_condition(name: str) -> Column | str:
        return name if condition is None else F.when(condition, F.col(name))

    sell_through = exact_mean(apply_condition("sell_through_rate"))
    flag = exception_flag(
        F.avg(apply_condition("inventory_level")),
        sell_through,
        exact_mean(apply_condition("days_of_supply"), _SUPPLY_PLACES),
        exact_mean(apply_condition("actual_vs_forecast_pct")),
        rules,
    )
    score = allocation_priority_score(
        sell_through,
        exact_mean(apply_condition("demand_forecast")),
        F.sum(apply_condition("revenue")),
        rules,
    )
    return flag, score


@cache
def _exception_metrics(rules: Rules) -> tuple[Column, ...]:
    flag, score = flag_and_score(rules)
    return (
        F.round(F.avg("inventory_level")).alias("avg_inventory"),
        F.round(F.avg("units_sold"), 1).alias("avg_units_sold"),
        F.round(F.avg("units_ordered"), 1).alias("avg_units_ordered"),
        F.round(exact_mean("demand_forecast"), 1).alias("avg_demand_forecast"),
        F.round(exact_mean("sell_through_rate"), 2).alias("avg_sell_through"),
        F.round(exact_mean("days_of_supply", _SUPPLY_PLACES), 1).alias(
            "avg_days_supply"
        ),
        F.round(exact_mean("actual_vs_forecast_pct"), 2).alias("avg_forecast_variance"),
        F.round(exact_mean("price"), 2).alias("avg_price"),
        F.round(exact_mean("competitor_price"), 2).alias("avg_competitor_price"),
        F.sum("revenue").alias("total_revenue"),
        flag.alias("exception_flag"),
        score.alias("allocation_priority_score"),
    )


def inventory_exceptions(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute all-time means, exception flag and allocation priority per store, product and season.

    Healthy groups are kept, because the priority score also ranks them.
    """
    return silver.groupBy(*EXCEPTION_GRAIN).agg(*_exception_metrics(rules))


def weekly_sums() -> dict[str, Column]:
    """Return aggregate expressions for weekly category metrics that are additive across batches."""
    units = F.col("units_sold")
    promotion = F.col("is_promotion")
    return {
        "weekly_revenue": F.sum("revenue"),
        "weekly_units_sold": F.sum(units),
        "weekly_demand_forecast": F.sum("demand_forecast"),
        "promo_units": sum_if(promotion == 1, units),
        "non_promo_units": sum_if(promotion == 0, units),
    }


def category_trends(silver: DataFrame) -> DataFrame:
    """Compute weekly volume, price, promotion and forecast metrics per category, region and season.

    Running revenue and growth are partitioned by category and ordered by week, region and season,
    so they also change within a week. ``category_series_growth`` partitions by region and season
    as well.
    """
    sales_week = trunc_to_week("sale_date").alias("sales_week")
    price_gap = F.col("price") - F.col("competitor_price")
    weekly = silver.groupBy("category", "region", "seasonality", sales_week).agg(
        *(total.alias(name) for name, total in weekly_sums().items()),
        F.round(exact_mean("sell_through_rate"), 2).alias("avg_sell_through"),
        F.round(exact_mean("price"), 2).alias("avg_our_price"),
        F.round(exact_mean("competitor_price"), 2).alias("avg_competitor_price"),
        F.round(exact_mean(price_gap), 2).alias("avg_price_gap"),
    )
    window = Window.partitionBy("category").orderBy(
        "sales_week", "region", "seasonality"
    )
    variance = pooled_variance_pct(
        F.col("weekly_units_sold"), F.col("weekly_demand_forecast")
    )
    return weekly.select(
        *TREND_GRAIN,
        "weekly_revenue",
        "weekly_units_sold",
        "weekly_demand_forecast",
        "avg_sell_through",
        "avg_our_price",
        "avg_competitor_price",
        "avg_price_gap",
        "promo_units",
        "non_promo_units",
        _running_total_over(window, "weekly_revenue").alias("cumulative_revenue"),
        _period_over_period_growth(window, "weekly_revenue").alias(
            "wow_revenue_growth_pct"
        ),
        variance.alias("actual_vs_forecast_pct"),
    )


def store_region_growth(kpi: DataFrame) -> DataFrame:
    """Compute revenue growth per store and region, relative to the previous month with data."""
    window = Window.partitionBy("store_id", "region").orderBy("sales_month")
    return kpi.select(
        *STORE_KPI_GRAIN,
        "total_revenue",
        F.lag("sales_month").over(window).alias("previous_month"),
        F.lag("total_revenue").over(window).alias("previous_revenue"),
        _period_over_period_growth(window, "total_revenue").alias(
            "mom_revenue_growth_pct"
        ),
    )


def category_series_growth(trends: DataFrame) -> DataFrame:
    """Compute running revenue and weekly growth per category, region and season."""
    window = Window.partitionBy("category", "region", "seasonality").orderBy(
        "sales_week"
    )
    return trends.select(
        *TREND_GRAIN,
        "weekly_revenue",
        _running_total_over(window, "weekly_revenue").alias("cumulative_revenue"),
        F.lag("sales_week").over(window).alias("previous_week"),
        _period_over_period_growth(window, "weekly_revenue").alias(
            "wow_revenue_growth_pct"
        ),
    )
