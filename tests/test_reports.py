"""Tests for report cases the SQL cross-checks omit: other periods and slices, row order and ties."""

from datetime import date

import pytest

from stockloom.operators import (
    gold,
    measures,
    merchandising,
    quality,
    questions,
    reports,
)
from stockloom.queries.index import discover_queries
from tests.helpers import (
    assert_same_rows,
    make_observation,
    make_silver_df,
    values,
    week_start,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
APRIL = date(2024, 4, 1)
MID_FEBRUARY = date(2024, 2, 14)


@pytest.fixture(scope="module")
def silver(spark):
    """Return silver data where February sales fall for S1 and rise for S2, and March is missing."""
    units_by_store = {"S1": (100, 5, 1), "S2": (100, 300, 100)}
    rows = [
        make_observation(
            store_id=store, obs_date=month, units_sold=units, inventory_level=100
        )
        for store, monthly_units in units_by_store.items()
        for month, units in zip((JANUARY, FEBRUARY, APRIL), monthly_units)
    ]
    return make_silver_df(spark, rows)


def test_monthly_reports_accept_any_date_in_month(silver):
    kpi_df = gold.store_kpi(silver)
    assert values(reports.declining_stores(kpi_df, MID_FEBRUARY)) == [
        ("S1", FEBRUARY, 5, 100, -95)
    ]
    lowest_df = questions.lowest_sell_through_stores(kpi_df, MID_FEBRUARY, n=1)
    assert values(lowest_df, "store_id", "position", "sales_month") == [
        ("S1", 1, FEBRUARY)
    ]
    assert values(questions.overstock_stores(silver, MID_FEBRUARY)) == [
        ("S1", FEBRUARY, 1, 1)
    ]
    assert values(questions.overstock_stores(silver, JANUARY)) == []


def test_declining_stores_is_empty_when_previous_month_is_missing(silver):
    assert values(reports.declining_stores(gold.store_kpi(silver))) == []


def test_momentum_compares_calendar_weeks(spark):
    units_by_week = {0: 10, 1: 10, 2: 5, 3: 0, 4: 8, 6: 1}
    rows = [
        make_observation(obs_date=week_start(week), units_sold=units)
        for week, units in units_by_week.items()
    ]
    trends_df = gold.category_trends(make_silver_df(spark, rows))
    assert values(
        reports.category_momentum(trends_df).sort("sales_week"), "growth_pct", "trend"
    ) == [
        (None, None),
        (0, "flat"),
        (-50, "declining"),
        (-100, "declining"),
        (None, "growing"),
        (None, None),
    ]
    assert values(questions.declining_categories(trends_df)) == []
    midweek_df = questions.declining_categories(trends_df, date(2024, 1, 18))
    assert values(midweek_df) == [("Toys", week_start(2), 5, 10, -50)]


def test_ungrouped_measures_aggregate_all_stores(silver):
    assert values(measures.count_stores_needing_attention(gold.store_kpi(silver))) == [
        (2, 1)
    ]
    assert_same_rows(
        measures.compute_pooled_sell_through(silver), [(606, 600, 60600 / 1206)]
    )
    assert values(
        measures.count_exception_flags(gold.inventory_exceptions(silver))
    ) == [(1, 0, 0)]


def test_pivot_heatmap_has_one_column_per_requested_week(silver):
    heatmap_df = reports.category_week_heatmap(gold.category_trends(silver))
    pivoted_df = reports.pivot_heatmap(heatmap_df, [week_start(0), week_start(1)])
    assert pivoted_df.first().asDict() == {
        "category": "Toys",
        "2024-01-01": 50,
        "2024-01-08": None,
    }


def test_flags_overallocation_when_sales_match_forecast_with_excess_stock(spark):
    cases = {
        "A": (105, 900, 100.0),
        "B": (106, 900, 100.0),
        "C": (35, 65, 35.0),
        "D": (1, 9, None),
    }
    rows = [
        make_observation(
            region=region,
            units_sold=units,
            inventory_level=stock,
            demand_forecast=forecast,
        )
        for region, (units, stock, forecast) in cases.items()
    ]
    diagnosis_df = merchandising.diagnose_overallocation(
        make_silver_df(spark, rows), by=["region"]
    )
    flags_by_region = dict(values(diagnosis_df, "region", "allocation_problem"))
    assert flags_by_region == {"A": True, "B": False, "C": False, "D": False}


def test_tied_stores_share_rank_across_partitions(spark, as_if_large):
    rows = [
        make_observation(store_id=f"S{n:02d}", inventory_level=10 + n // 3 * 10)
        for n in range(30)
    ]
    ranking_df = reports.store_allocation_ranking(
        gold.inventory_exceptions(make_silver_df(spark, rows))
    )
    ranks = values(ranking_df.sort("store_id"), "priority_rank")
    assert ranks == [(n // 3 * 3 + 1,) for n in range(30)]


def test_sample_metrics_returns_unmodified_rows(silver):
    sample_df = quality.sample_metrics(silver)
    assert sample_df.count() == 5
    assert sample_df.exceptAll(silver.select(*sample_df.columns)).isEmpty()


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("region_coverage", "total_records"),
        ("status_distribution", "record_count"),
        ("sell_through_bands", "avg_sell_through"),
        ("exception_distribution", "count"),
        ("category_summary", "total_revenue"),
        ("regions_by_days_of_supply", "avg_days_of_supply"),
        ("top_store_months", "total_revenue"),
    ],
)
def test_report_is_sorted_descending_with_nulls_last(spark, odd_dir, name, column):
    sort_values = [
        row[column] for row in discover_queries()[name](spark, odd_dir).collect()
    ]
    assert sort_values == sorted(
        sort_values, key=lambda value: (value is None, -(value or 0))
    )
