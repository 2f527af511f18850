"""Boundary tests for flags, scores, tiers and window calculations in the gold views."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockloom.functions.classify import allocation_priority_score, exception_flag
from stockloom.operators import gold
from stockloom.operators.quality import reconcile_revenue
from stockloom.queries import common
from tests.helpers import (
    assert_same_rows,
    make_observation,
    make_silver_df,
    values,
    week_start,
)

GRAIN_BY_VIEW = {
    gold.store_kpi: gold.STORE_KPI_GRAIN,
    gold.inventory_exceptions: gold.EXCEPTION_GRAIN,
    gold.category_trends: gold.TREND_GRAIN,
}

# (period number, region, revenue), covering a tied period, a missing period and zero revenue.
SERIES = [
    (1, "East", 100),
    (1, "West", 200),
    (2, "East", 150),
    (4, "East", 0),
    (5, "East", 50),
]


@pytest.mark.parametrize(
    ("means", "flag", "score"),
    [
        ((0, None, None, -100, 200, 0), "Stockout", "40.7"),
        ((90, 10, 61, 0, 200, 40_000), "Overstock Risk", "5.7"),
        ((90, 10, 60, 0, 200, 40_000), "Slow Moving", "5.7"),
        ((90, 0, None, -100, 200, 0), "Slow Moving", "0.7"),
        ((90, 35, 13, -20.01, 200, 40_000), "Under Forecast", "15.7"),
        ((90, 50, 7, 20, 200, 40_000), "Healthy", "21.7"),
        ((90, 50, 7, 20.01, 20_000, 2_000_000), "Outperforming Forecast", "80.0"),
        ((90, 50, 7, None, None, 40_000), "Healthy", "56.0"),
        ((90, -50, 7, 0, 0, -40_000), "Slow Moving", "-21.0"),
    ],
)
def test_exception_flag_and_priority_score(spark, means, flag, score):
    stock, sell_through, days_of_supply, variance, forecast, revenue = (
        F.lit(mean).cast("decimal(20, 6)") for mean in means
    )
    result_df = spark.range(1).select(
        exception_flag(stock, sell_through, days_of_supply, variance),
        allocation_priority_score(sell_through, forecast, revenue),
    )
    assert values(result_df) == [(flag, Decimal(score))]


def test_performance_tier_uses_unrounded_mean(spark):
    rows = [
        make_observation(units_sold=6499, inventory_level=3501),
        make_observation(units_sold=65, inventory_level=35),
    ]
    kpi_df = gold.store_kpi(make_silver_df(spark, rows))
    assert values(kpi_df, "avg_sell_through_rate", "performance_tier") == [
        (65, "On Track")
    ]


def test_monthly_growth_handles_ties_gaps_and_zeros(spark):
    rows = [
        make_observation(
            obs_date=date(2024, month, 9), region=region, units_sold=revenue
        )
        for month, region, revenue in SERIES
    ]
    kpi_df = gold.store_kpi(make_silver_df(spark, rows))

    def collect_growth(df):
        return [
            row.mom_revenue_growth_pct
            for row in df.sort("sales_month", "region").collect()
        ]

    assert collect_growth(kpi_df) == [None, 100, -25, -100, None]
    assert collect_growth(gold.store_region_growth(kpi_df)) == [
        None,
        None,
        50,
        -100,
        None,
    ]


def test_weekly_growth_and_cumulative_revenue_handle_ties_gaps_and_zeros(spark):
    rows = [
        make_observation(obs_date=week_start(week), region=region, units_sold=revenue)
        for week, region, revenue in SERIES
    ]
    trends_df = gold.category_trends(make_silver_df(spark, rows))

    def collect_series(df):
        sorted_df = df.sort("sales_week", "region")
        return values(sorted_df, "cumulative_revenue", "wow_revenue_growth_pct")

    assert collect_series(trends_df) == [
        (100, None),
        (300, 100),
        (450, -25),
        (450, -100),
        (500, None),
    ]
    by_series = collect_series(gold.category_series_growth(trends_df))
    assert by_series == [(100, None), (200, None), (250, 50), (250, -100), (300, None)]


def test_sunday_maps_to_previous_monday_regardless_of_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    trends_df = gold.category_trends(
        make_silver_df(spark, [make_observation(obs_date=date(2023, 1, 1))])
    )
    assert values(trends_df, "sales_week") == [(date(2022, 12, 26),)]


def test_unknown_promotion_flag_is_excluded_from_promo_and_non_promo_revenue(spark):
    units_by_flag = {1: 1, 0: 10, 2: 100, None: 1000}
    rows = [
        make_observation(holiday_promotion=flag, units_sold=units)
        for flag, units in units_by_flag.items()
    ]
    kpi_df = gold.store_kpi(make_silver_df(spark, rows))
    assert values(kpi_df, "promo_revenue", "non_promo_revenue", "total_revenue") == [
        (1, 10, 1111)
    ]


@pytest.mark.parametrize("product", GRAIN_BY_VIEW)
def test_one_row_per_grain_regardless_of_partitioning(spark, odd_dir, product):
    silver_df = common.silver_of(spark, odd_dir)
    rows = product(silver_df).collect()
    assert len(
        {tuple(row[key] for key in GRAIN_BY_VIEW[product]) for row in rows}
    ) == len(rows)
    assert_same_rows(product(silver_df.repartition(7)), rows)


def test_reconciliation_detects_region_missing_from_view(spark):
    silver_df = make_silver_df(
        spark, [make_observation(region=region) for region in ("East", "West", None)]
    )
    kpi_df, exceptions_df, trends_df = (
        build_view(silver_df) for build_view in GRAIN_BY_VIEW
    )
    incomplete_trends_df = trends_df.filter(~F.col("region").eqNullSafe("West"))
    result_df = reconcile_revenue(
        silver_df, kpi_df, exceptions_df, incomplete_trends_df
    )
    assert dict(values(result_df, "region", "balanced")) == {
        "East": True,
        "West": False,
        None: True,
    }
