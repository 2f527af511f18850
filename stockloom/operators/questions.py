"""Queries that answer common planning questions.

``as_of`` selects the reporting period and defaults to the latest one in the data. All top-N queries
break ties on their key columns, so results are deterministic.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.functions.arithmetic import rounded_ratio, unrounded_mean
from stockloom.functions.metrics import pooled_variance_pct
from stockloom.functions.periods import (
    resolve_as_of_date,
    latest_months,
    latest_weeks,
    trunc_to_month,
)
from stockloom.operators.gold import (
    EXCEPTION_GRAIN,
    STORE_KPI_GRAIN,
    TREND_GRAIN,
    inventory_exceptions,
)
from stockloom.operators.ordered import get_top_n_rows
from stockloom.operators.reports import category_momentum, compute_store_priorities
from stockloom.rules import DEFAULT_RULES, Flag, Rules


def top_store_months(kpi: DataFrame, n: int = 10) -> DataFrame:
    """Return the KPIs of the top ``n`` store-months by revenue."""
    return kpi.orderBy(F.desc("total_revenue"), *STORE_KPI_GRAIN).limit(n)


def top_exceptions(exceptions: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` exceptions by allocation priority, excluding healthy rows."""
    flagged = exceptions.filter(F.col("exception_flag") != Flag.HEALTHY)
    top_n = flagged.orderBy(
        F.desc("allocation_priority_score"), *EXCEPTION_GRAIN
    ).limit(n)
    return top_n.select(
        "store_id",
        "category",
        "exception_flag",
        "avg_sell_through",
        "avg_days_supply",
        "allocation_priority_score",
    )


def top_category_growth(trends: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` trend rows by revenue growth over the previous row."""
    non_null_growth = trends.filter("wow_revenue_growth_pct IS NOT NULL")
    top_n = non_null_growth.orderBy(
        F.desc("wow_revenue_growth_pct"), *TREND_GRAIN
    ).limit(n)
    return top_n.select(
        "category",
        "sales_week",
        "weekly_revenue",
        "wow_revenue_growth_pct",
        "actual_vs_forecast_pct",
    )


def lowest_sell_through_stores(
    kpi: DataFrame, as_of: date | None = None, n: int = 10
) -> DataFrame:
    """Return the month's bottom ``n`` stores by sell-through, weighting their regions equally."""
    rate_col = "avg_sell_through_rate"
    store_rates = (
        latest_months(kpi, "sales_month", as_of=as_of)
        .filter(F.isnotnull("store_id") & F.isnotnull(rate_col))
        .groupBy("store_id", "sales_month")
        .agg(
            rounded_ratio(F.sum(rate_col), F.count(rate_col), 2).alias(
                "avg_sell_through"
            )
        )
    )
    bottom_n = get_top_n_rows(store_rates, n, "avg_sell_through", "store_id")
    return bottom_n.select("store_id", "position", "sales_month", "avg_sell_through")


def top_allocation_stores(exceptions: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` stores by mean allocation priority."""
    top_n = get_top_n_rows(
        compute_store_priorities(exceptions),
        n,
        F.desc("avg_priority_score"),
        "store_id",
    )
    return top_n.select("store_id", "position", "avg_priority_score")


def declining_categories(trends: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return categories whose revenue declined week over week in the ``as_of`` week."""
    last_two_weeks = latest_weeks(trends, "sales_week", 2, as_of)
    return category_momentum(last_two_weeks).filter("trend = 'declining'").drop("trend")


def actual_vs_forecast_by_category(trends: DataFrame) -> DataFrame:
    """Compare units sold with the forecast per category, aggregated across all weeks."""
    total_units = F.sum("weekly_units_sold")
    total_forecast = F.sum("weekly_demand_forecast")
    return trends.groupBy("category").agg(
        total_units.alias("total_units_sold"),
        total_forecast.alias("total_demand_forecast"),
        pooled_variance_pct(total_units, total_forecast).alias(
            "actual_vs_forecast_pct"
        ),
    )


def overstock_stores(
    silver: DataFrame, as_of: date | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return stores with overstock risk in the ``as_of`` month.

    The published exceptions span all dates, so they are recomputed from that month's rows only.
    """
    month_rows = latest_months(silver, "sale_date", as_of=as_of)
    sales_month = trunc_to_month(resolve_as_of_date(month_rows, "sale_date", as_of))
    overstock_counts = (
        inventory_exceptions(month_rows, rules)
        .filter(F.isnotnull("store_id") & (F.col("exception_flag") == Flag.OVERSTOCK))
        .groupBy("store_id")
        .agg(
            F.count("*").alias("overstock_count"),
            F.count_distinct("product_id").alias("overstock_products"),
        )
    )
    return overstock_counts.select(
        "store_id",
        sales_month.alias("sales_month"),
        "overstock_count",
        "overstock_products",
    )


def regions_by_days_of_supply(kpi: DataFrame) -> DataFrame:
    """Return each region's mean days of supply across its store-months, highest first."""
    region_supply = kpi.groupBy("region").agg(
        unrounded_mean("avg_days_of_supply").alias("avg_days_of_supply"),
        F.count("avg_days_of_supply").alias("store_months"),
    )
    return region_supply.orderBy(F.desc("avg_days_of_supply"), "region")
