"""Merchandising analytics: allocation, competitor pricing, forecast accuracy and assortment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.arithmetic import (
    exact_mean,
    percentage,
    sum_if,
    unrounded_mean,
)
from stockloom.functions.classify import first_match
from stockloom.functions.metrics import pooled_variance_pct
from stockloom.functions.periods import resolve_as_of_date, trunc_to_month
from stockloom.operators.keyed import with_group_aggregates
from stockloom.operators.ordered import with_preceding_sums
from stockloom.operators.silver import filter_complete_keys
from stockloom.rules import DEFAULT_RULES, Rules
from stockloom.schema import STORE_PRODUCT_KEY


def diagnose_overallocation(
    silver: DataFrame,
    by: Sequence[str] = ("store_id", "category"),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Flag groups that have low sell-through even though sales match the forecast.

    Demand in these groups is as expected, so the cause is overallocation rather than weak demand.
    """
    variance = pooled_variance_pct(F.sum("units_sold"), F.sum("demand_forecast"))
    group_metrics = silver.groupBy(*by).agg(
        exact_mean("sell_through_rate").alias("avg_sell_through"),
        variance.alias("actual_vs_forecast_pct"),
    )
    is_slow_moving = F.col("avg_sell_through") < rules.slow_moving_rate
    is_on_plan = F.abs("actual_vs_forecast_pct") <= rules.on_plan_tolerance
    return group_metrics.withColumn(
        "allocation_problem", (is_slow_moving & is_on_plan).eqNullSafe(True)
    )


def compute_competitor_price_position(silver: DataFrame) -> DataFrame:
    """Summarize record share and sales by category, region and competitor price position."""
    price_gap = F.col("price_vs_competitor")
    position = first_match(
        {"above": price_gap > 0, "level": price_gap == 0, "below": price_gap < 0},
        "unknown",
    )
    record_count = F.count("*")
    total_records = F.sum(record_count).over(Window.partitionBy("category", "region"))
    return silver.groupBy("category", "region", position.alias("price_position")).agg(
        record_count.alias("record_count"),
        percentage(record_count, total_records).alias("pct_of_records"),
        F.sum("revenue").alias("total_revenue"),
        unrounded_mean(F.col("price") - F.col("competitor_price")).alias(
            "avg_price_gap"
        ),
        unrounded_mean("sell_through_rate").alias("avg_sell_through"),
    )


def compute_forecast_accuracy(
    silver: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute forecast bias and absolute error per product and month, for positive forecasts only.

    Errors with opposite signs cancel out in ``bias_pct`` but accumulate in ``abs_error_pct``.
    """
    error = F.col("units_sold") - F.col("demand_forecast")
    variance = F.col("actual_vs_forecast_pct")
    total_forecast = F.sum("demand_forecast")
    return (
        silver.filter("demand_forecast > 0")
        .groupBy("product_id", trunc_to_month("sale_date").alias("sales_month"))
        .agg(
            F.count("*").alias("record_count"),
            total_forecast.alias("total_demand_forecast"),
            percentage(F.sum(error), total_forecast).alias("bias_pct"),
            percentage(F.sum(F.abs(error)), total_forecast).alias("abs_error_pct"),
            F.count_if(variance < -rules.forecast_tolerance).alias(
                "under_forecast_rows"
            ),
            F.count_if(variance > rules.forecast_tolerance).alias("over_forecast_rows"),
        )
    )


def compute_weather_sales_index(silver: DataFrame) -> DataFrame:
    """Compute units sold as a percentage of baseline, per category and weather condition.

    The baseline is the mean for the same store, product, category and season across all weather
    conditions, which controls for store size and seasonality. Net returns are excluded.
    """
    baseline_key = [*STORE_PRODUCT_KEY, "category", "seasonality"]
    weather_sales = (
        filter_complete_keys(silver)
        .filter("units_sold >= 0")
        .groupBy(*baseline_key, "weather_condition")
        .agg(F.count("*").alias("reports"), F.sum("units_sold").alias("units"))
    )
    with_baseline = with_group_aggregates(
        weather_sales, baseline_key, usual=F.sum("units") / F.sum("reports")
    )
    baseline_units = F.sum(F.col("reports") * F.col("usual"))
    return with_baseline.groupBy("category", "weather_condition").agg(
        F.sum("reports").alias("record_count"),
        F.sum("units").alias("total_units_sold"),
        baseline_units.alias("usual_units"),
        percentage(F.sum("units"), baseline_units).alias("sales_index"),
    )


def classify_products_abc(
    exceptions: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Assign ABC classes by cumulative revenue share: A up to ``a_pct``, B up to ``b_pct``, else C.

    Products are ranked by descending revenue, and the class is used to prioritize their exceptions.
    Products without positive revenue contribute nothing to the cumulative share.
    """
    product_revenue = (
        exceptions.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(F.sum("total_revenue").alias("total_revenue"))
    )
    clipped_revenue = F.greatest("total_revenue", F.lit(0))
    ranked = with_preceding_sums(
        product_revenue.withColumn("negated", -clipped_revenue),
        [],
        ["negated", "product_id"],
        ahead=clipped_revenue,
    )
    preceding_sum = F.col("ahead")
    total = ranked.agg(F.sum(clipped_revenue)).scalar()
    class_conditions = {
        "A": preceding_sum * 100 < total * a_pct,
        "B": preceding_sum * 100 < total * b_pct,
    }
    return ranked.select(
        *product_revenue.columns,
        percentage(preceding_sum + clipped_revenue, total).alias("cumulative_pct"),
        first_match(class_conditions, "C").alias("abc_class"),
    )


def build_revenue_bridge(silver: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into volume, price and assortment.

    For products sold in both months, the volume effect is the change in units at the previous
    average price, and the price effect is the remainder, including discounts. All other changes,
    including those from rows with a null ``product_id``, count as assortment. The three effects sum
    to the total change. Rows with null revenue are excluded, as is the first month in the data,
    which has no prior month to compare against.
    """
    monthly_sales = (
        silver.filter("revenue IS NOT NULL")
        .groupBy("category", "product_id", trunc_to_month("sale_date").alias("month"))
        .agg(F.sum("units_sold").alias("units"), F.sum("revenue").alias("revenue"))
    )
    # Emit each month twice, as itself and as the next month's prior period, to avoid a self-join.
    exploded = monthly_sales.select("*", F.explode(F.lit([0, 1])).alias("age"))
    is_current = F.col("age") == 0
    sales_month = F.add_months("month", "age").alias("sales_month")
    with_previous = exploded.groupBy("category", "product_id", sales_month).agg(
        *(sum_if(is_current, F.col(name)).alias(name) for name in ("units", "revenue")),
        *(
            sum_if(~is_current, F.col(name)).alias(f"previous_{name}")
            for name in ("units", "revenue")
        ),
    )

    units = F.col("units")
    previous_units = F.col("previous_units")
    previous_revenue = F.col("previous_revenue")
    revenue_change = F.col("revenue") - previous_revenue
    sold_in_both_months = F.isnotnull("product_id") & (units > 0) & (previous_units > 0)
    volume_effect = F.round(
        F.try_divide((units - previous_units) * previous_revenue, previous_units), 2
    )
    second_month = silver.agg(
        F.add_months(trunc_to_month(F.min("sale_date")), 1)
    ).scalar()
    return (
        with_previous.filter(
            F.col("sales_month").between(
                second_month, resolve_as_of_date(silver, "sale_date")
            )
        )
        .groupBy("category", "sales_month")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("previous_revenue").alias("previous_revenue"),
            sum_if(sold_in_both_months, volume_effect).alias("volume_effect"),
            sum_if(sold_in_both_months, revenue_change - volume_effect).alias(
                "price_effect"
            ),
            sum_if(~sold_in_both_months, revenue_change).alias("assortment_effect"),
        )
    )
