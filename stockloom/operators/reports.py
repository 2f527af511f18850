"""Datasets for the dashboard's pages and charts.

Means over gold rows are unweighted: each store-month or trend row counts once, regardless of size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.arithmetic import percentage, sum_if, unrounded_mean
from stockloom.functions.classify import first_match
from stockloom.functions.periods import latest_months, trunc_to_week
from stockloom.operators.gold import EXCEPTION_GRAIN
from stockloom.operators.measures import count_underperforming_stores
from stockloom.operators.ordered import get_top_n_rows, with_preceding_sums
from stockloom.operators.profiling import with_share_of_total
from stockloom.rules import Flag
from stockloom.sources.scratch import materialize


def _revenue_growth() -> Column:
    return percentage(
        F.col("revenue") - F.col("previous_revenue"), F.col("previous_revenue")
    )


def executive_summary(kpi: DataFrame) -> DataFrame:
    """Return one row of headline KPIs. A store needs attention if any month underperformed."""
    return kpi.agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_units_sold").alias("total_units_sold"),
        F.count_distinct("store_id").alias("stores"),
        unrounded_mean("avg_sell_through_rate").alias("avg_sell_through"),
        unrounded_mean("avg_forecast_variance_pct").alias("avg_forecast_variance_pct"),
        count_underperforming_stores().alias("stores_need_attention"),
    )


def revenue_by_region(kpi: DataFrame) -> DataFrame:
    """Return each region's revenue and its share of total revenue."""
    region_revenue = kpi.groupBy("region").agg(
        F.sum("total_revenue").alias("total_revenue")
    )
    return with_share_of_total(region_revenue, "total_revenue")


def store_scatter(kpi: DataFrame) -> DataFrame:
    """Return each store's revenue, mean sell-through and mean inventory across all months."""
    return (
        kpi.filter("store_id IS NOT NULL")
        .groupBy("store_id")
        .agg(
            F.sum("total_revenue").alias("total_revenue"),
            unrounded_mean("avg_sell_through_rate").alias("avg_sell_through"),
            unrounded_mean("avg_inventory").alias("avg_inventory"),
        )
    )


def store_ranking(kpi: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` (descending) and bottom ``n`` (ascending) stores by revenue."""
    store_metrics = store_scatter(kpi).filter("total_revenue IS NOT NULL")

    def rank_stores(side: str, sort_order: Column) -> DataFrame:
        ranked = get_top_n_rows(store_metrics, n, sort_order, "store_id")
        return ranked.select(
            F.lit(side).alias("side"), "position", "store_id", "total_revenue"
        )

    return rank_stores("top", F.desc("total_revenue")).unionByName(
        rank_stores("bottom", F.asc("total_revenue"))
    )


def exception_worklist(exceptions: DataFrame) -> DataFrame:
    """Return all actionable exceptions with a ``severity`` from 1 (most urgent) to 5."""
    flag = F.col("exception_flag")
    return exceptions.filter(flag != Flag.HEALTHY).select(
        *EXCEPTION_GRAIN,
        flag,
        F.array_position(F.lit(list(Flag.BY_URGENCY)), flag)
        .cast("int")
        .alias("severity"),
        "avg_inventory",
        "avg_sell_through",
        "avg_days_supply",
        "avg_forecast_variance",
        "allocation_priority_score",
    )


def compute_store_priorities(exceptions: DataFrame) -> DataFrame:
    """Average each store's allocation priority over all its exception rows, to 5 decimal places."""
    return (
        exceptions.filter("store_id IS NOT NULL")
        .groupBy("store_id")
        .agg(
            F.count("*").alias("group_count"),
            F.round(F.avg("allocation_priority_score"), 5).alias("avg_priority_score"),
        )
    )


def store_allocation_ranking(exceptions: DataFrame) -> DataFrame:
    """Rank all stores by mean allocation priority. Tied stores share a rank."""
    priorities = materialize(compute_store_priorities(exceptions))
    score_counts = priorities.groupBy("avg_priority_score").agg(
        F.count("*").alias("stores")
    )
    with_sort_key = score_counts.withColumn("negated", -F.col("avg_priority_score"))
    ranks = with_preceding_sums(with_sort_key, [], ["negated"], ahead="stores").select(
        "avg_priority_score", (F.col("ahead") + 1).cast("int").alias("priority_rank")
    )
    return priorities.join(ranks, "avg_priority_score").select(
        *priorities.columns, "priority_rank"
    )


def category_week_heatmap(trends: DataFrame) -> DataFrame:
    """Return mean sell-through per category and week, with one row per non-empty cell."""
    avg_sell_through = unrounded_mean("avg_sell_through").alias("avg_sell_through")
    return trends.groupBy("category", "sales_week").agg(avg_sell_through)


def pivot_heatmap(heatmap: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """Pivot ``category_week_heatmap`` to a row per category and a column per given Monday."""
    pivoted = heatmap.groupBy("category").pivot("sales_week", list(weeks))
    return pivoted.agg(F.max("avg_sell_through"))


def promo_lift(silver: DataFrame) -> DataFrame:
    """Compute the lift in mean units sold of promo over non-promo rows, per category and week."""
    is_promo = F.col("is_promotion") == 1
    is_non_promo = F.col("is_promotion") == 0
    weekly_sales = silver.groupBy(
        "category", trunc_to_week("sale_date").alias("sales_week")
    ).agg(
        F.count_if(is_promo).alias("promo_rows"),
        F.count_if(is_non_promo).alias("non_promo_rows"),
        sum_if(is_promo, F.col("units_sold")).alias("promo_units"),
        sum_if(is_non_promo, F.col("units_sold")).alias("non_promo_units"),
    )
    lift_ratio = F.try_divide(
        F.try_divide("promo_units", "promo_rows"),
        F.try_divide("non_promo_units", "non_promo_rows"),
    )
    return weekly_sales.withColumn("lift_pct", (lift_ratio - 1) * 100)


def category_momentum(trends: DataFrame) -> DataFrame:
    """Compute week-over-week revenue growth per category, or null if the prior week is missing."""
    weekly_revenue = trends.groupBy("category", "sales_week").agg(
        F.sum("weekly_revenue").alias("revenue")
    )
    window = Window.partitionBy("category").orderBy("sales_week")
    has_prior_week = F.lag("sales_week").over(window) == F.date_sub("sales_week", 7)
    change = F.col("revenue") - F.col("previous_revenue")
    trend = first_match(
        {"growing": change > 0, "flat": change == 0, "declining": change < 0}
    )
    with_previous = weekly_revenue.withColumn(
        "previous_revenue", F.when(has_prior_week, F.lag("revenue").over(window))
    )
    return with_previous.withColumns({"growth_pct": _revenue_growth(), "trend": trend})


def declining_stores(kpi: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return stores whose revenue in the ``as_of`` month fell from the previous calendar month."""
    monthly_revenue = (
        latest_months(kpi, "sales_month", 2, as_of)
        .filter("store_id IS NOT NULL")
        .groupBy("store_id", "sales_month")
        .agg(F.sum("total_revenue").alias("total"))
    )
    # A store with only one of the two months is compared with itself, so it is filtered out.
    store_revenue = monthly_revenue.groupBy("store_id").agg(
        F.max("sales_month").alias("sales_month"),
        F.max_by("total", "sales_month").alias("revenue"),
        F.min_by("total", "sales_month").alias("previous_revenue"),
    )
    return store_revenue.filter("revenue < previous_revenue").withColumn(
        "growth_pct", _revenue_growth()
    )


def compute_like_for_like_growth(kpi: DataFrame) -> DataFrame:
    """Compute year-over-year same-store revenue growth per region and month.

    Only stores with positive revenue in both months are included. Unlike month-over-month growth,
    this is unaffected by seasonality or by store openings and closures.
    """
    calendar_month_window = Window.partitionBy(
        "store_id", "region", F.month("sales_month")
    )
    yoy_window = calendar_month_window.orderBy("sales_month")
    has_prior_year = F.lag("sales_month").over(yoy_window) == F.add_months(
        "sales_month", -12
    )
    return (
        kpi.withColumn(
            "year_ago", F.when(has_prior_year, F.lag("total_revenue").over(yoy_window))
        )
        .filter("total_revenue > 0 AND year_ago > 0 AND store_id IS NOT NULL")
        .groupBy("region", "sales_month")
        .agg(
            F.count("*").alias("comparable_stores"),
            F.sum("total_revenue").alias("revenue"),
            F.sum("year_ago").alias("previous_revenue"),
        )
        .withColumn("growth_pct", _revenue_growth())
    )
