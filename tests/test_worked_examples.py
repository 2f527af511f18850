"""Check planning and audit results on small datasets against hand-calculated values."""

from datetime import date

import pytest

from stockloom.functions.periods import latest_months, latest_weeks
from stockloom.operators import gold, merchandising, quality, reports, slicers, stock
from stockloom.operators.shapes import cast_decimals_to_double
from stockloom.queries import answers
from stockloom.schema import SELECTIONS_SCHEMA
from tests.helpers import (
    assert_same_rows,
    make_bronze_df,
    make_feed_df,
    make_observation,
    make_feed_record,
    make_silver_df,
    values,
    week_start,
)
from tests.odd_data import write_tables

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def assert_rows(df, *expected):
    assert_same_rows(cast_decimals_to_double(df), list(expected))


def make_weekly_silver_df(spark, *observations):
    """Build a silver DataFrame for one store-product pair from (week, inventory, units sold) tuples."""
    rows = [
        make_observation(obs_date=week_start(n), inventory_level=s, units_sold=u)
        for n, s, u in observations
    ]
    return make_silver_df(spark, rows)


def test_rounding_impact_includes_prices_that_round_to_zero(spark):
    rows = [
        make_observation(units_sold=10, price=19.5),
        make_observation(units_sold=100, price=0.45),
    ]
    impact_df = quality.compute_price_rounding_impact(make_bronze_df(spark, rows))
    assert_rows(impact_df, ("Toys", 200.0, 240.0, -40.0, -100 / 6))


def test_revenue_bridge_starts_with_the_second_month(spark):
    sales = [
        (JANUARY, "P1", 10, 2.0),
        (FEBRUARY, "P1", 15, 3.0),
        (JANUARY, "P2", 7, 1.0),
        (JANUARY, None, 1, 1.0),
        (FEBRUARY, None, 2, 2.0),
    ]
    rows = [
        make_observation(obs_date=d, product_id=p, units_sold=u, price=c)
        for d, p, u, c in sales
    ]
    bridge_df = merchandising.build_revenue_bridge(make_silver_df(spark, rows))
    assert_rows(bridge_df, ("Toys", FEBRUARY, 49.0, 28.0, 10.0, 15.0, -4.0))


def test_dead_stock_age_is_measured_to_latest_date_in_dataset(spark):
    never_sold = make_observation(
        obs_date=week_start(3), product_id="P2", inventory_level=70, units_sold=0
    )
    silver_df = make_weekly_silver_df(spark, (0, 60, 5), (1, 60, 0)).union(
        make_silver_df(spark, [never_sold])
    )
    assert_rows(
        stock.compute_dead_stock_aging(silver_df),
        ("S1", "P1", week_start(1), 60, 60.0, week_start(0), 21),
        ("S1", "P2", week_start(3), 70, 70.0, None, 0),
    )


def test_like_for_like_growth_excludes_new_stores(spark):
    rows = [
        make_observation(obs_date=date(2023, 1, 9), units_sold=40),
        make_observation(units_sold=50),
        make_observation(store_id="S2", units_sold=900),
    ]
    growth_df = reports.compute_like_for_like_growth(
        gold.store_kpi(make_silver_df(spark, rows))
    )
    assert_rows(growth_df, ("East", JANUARY, 1, 50.0, 40.0, 25.0))


def test_abc_class_uses_cumulative_revenue_of_higher_ranked_products(spark):
    sales = {"P1": 70, "P2": 15, "P3": 10, "P4": 5, "P5": -3}
    rows = [
        make_observation(product_id=product, units_sold=units)
        for product, units in sales.items()
    ]
    classes_df = merchandising.classify_products_abc(
        gold.inventory_exceptions(make_silver_df(spark, rows))
    )
    assert_rows(
        classes_df,
        ("P1", 70.0, 70.0, "A"),
        ("P2", 15.0, 85.0, "A"),
        ("P3", 10.0, 95.0, "B"),
        ("P4", 5.0, 100.0, "C"),
        ("P5", -3.0, 100.0, "C"),
    )


def test_status_transitions_stockouts_and_gaps_for_one_store_product(spark):
    silver_df = make_weekly_silver_df(
        spark, (0, 5, 50), (1, 0, 20), (2, 0, 0), (5, 5, 50), (6, 50, 50), (9, 0, 60)
    )
    assert_rows(
        stock.compute_status_transitions(silver_df),
        ("Low Stock", "Stockout", 1, 50.0),
        ("Low Stock", "Healthy", 1, 50.0),
        ("Stockout", "Stockout", 1, 100.0),
    )
    assert_rows(
        stock.find_stockout_episodes(silver_df),
        ("S1", "P1", week_start(1), week_start(2), 2, week_start(5), 80.0),
        ("S1", "P1", week_start(9), week_start(9), 1, None, 0.0),
    )
    gaps_df = quality.find_reporting_gaps(silver_df)
    assert_rows(
        gaps_df,
        ("S1", "P1", week_start(3), week_start(4), 2),
        ("S1", "P1", week_start(7), week_start(8), 2),
    )


def test_fill_rate_counts_full_partial_and_missing_deliveries(spark):
    silver_df = make_weekly_silver_df(
        spark, (0, 10, 5), (1, 30, 5), (2, 25, 10), (3, 0, 20), (5, 40, 0)
    )
    assert_rows(
        stock.compute_order_fill_rates(silver_df),
        ("P1", JANUARY, 3, 60, 25, 2500 / 60, 2, 1),
    )


def test_reallocation_impact_uses_destination_sales_rate_and_price(spark):
    rows = [
        make_observation(obs_date=date(2024, 2, 22), inventory_level=100, units_sold=7),
        make_observation(
            obs_date=FEBRUARY,
            store_id="S2",
            inventory_level=5,
            units_sold=30,
            price=2.0,
        ),
    ]
    transfers_df = spark.createDataFrame(
        [("P1", "S1", "S2", 40)],
        ["product_id", "from_store_id", "to_store_id", "units"],
    )
    impact_df = stock.compute_reallocation_impact(
        stock.get_current_positions(make_silver_df(spark, rows)), transfers_df
    )
    assert_rows(
        impact_df, ("S1", 40, 0, 93, 53, 93.0, 53.0), ("S2", 0, 40, 0, 15, 0.0, 30.0)
    )


def test_weather_sales_index_controls_for_store_size(spark):
    sales = [
        ("S1", "Rain", 5),
        ("S1", "Clear", 15),
        ("S2", "Rain", 90),
        ("S2", "Clear", -1),
    ]
    rows = [
        make_observation(store_id=s, weather_condition=w, units_sold=u)
        for s, w, u in sales
    ]
    index_df = merchandising.compute_weather_sales_index(make_silver_df(spark, rows))
    assert_rows(
        index_df,
        ("Toys", "Rain", 2, 95, 100.0, 95.0),
        ("Toys", "Clear", 1, 15, 10.0, 150.0),
    )


def test_feed_timeliness_deduplicates_redelivered_records(spark):
    on_time = make_feed_record(1, obs_date=date(2024, 6, 30))
    late = make_feed_record(2, obs_date=date(2024, 6, 21))
    timeliness_df = quality.compute_feed_timeliness(
        make_feed_df(spark, [on_time, late, late])
    )
    assert_rows(timeliness_df, ("S1", 2, 1, 1, 5.5, 10))


def test_finds_duplicate_observations_and_attribute_conflicts(spark):
    conflicting_row = make_observation(region="West", inventory_level=9)
    silver_df = make_silver_df(
        spark,
        [
            make_observation(),
            make_observation(),
            conflicting_row,
            make_observation(obs_date=week_start(1)),
        ],
    )
    assert_rows(
        quality.find_duplicate_observations(silver_df),
        (JANUARY, "S1", "P1", 3, 2, 9, 50, 150.0),
    )
    assert_rows(
        quality.find_attribute_conflicts(silver_df),
        ("store", "S1", "East", 3, JANUARY, week_start(1), True),
        ("store", "S1", "West", 1, JANUARY, JANUARY, False),
    )


def test_slicer_date_range_is_inclusive(spark):
    selections = [
        (1, None, None, None, None, None),
        (2, "S1", "East", None, week_start(1), week_start(2)),
        (3, None, None, None, week_start(2), week_start(0)),
    ]
    silver_df = make_weekly_silver_df(spark, (0, 30, 10), (1, 0, 20), (2, 10, 30))
    measures_df = slicers.slicer_measures(
        silver_df, spark.createDataFrame(selections, SELECTIONS_SCHEMA)
    )
    assert_rows(
        measures_df,
        (1, 3, 1, 60, 60.0, 60.0),
        (2, 2, 1, 50, 50.0, 500 / 6),
        (3, 0, 0, None, None, None),
    )


def test_avg_days_of_supply_rounds_to_five_decimals_before_final_rounding(spark):
    df = make_silver_df(spark, [make_observation()]).selectExpr(
        "*", "explode(sequence(0, 20000)) AS n"
    )
    supply_df = df.withColumn("days_of_supply", (df.n % 2 / 10).cast("decimal(12, 1)"))
    assert_rows(gold.store_kpi(supply_df).select("avg_days_of_supply"), (0.1,))
    assert_rows(gold.inventory_exceptions(supply_df).select("avg_days_supply"), (0.1,))


@pytest.mark.parametrize(
    ("latest", "as_of", "first", "last"),
    [
        (latest_months, date(2024, 2, 10), JANUARY, date(2024, 2, 29)),
        (latest_weeks, date(2024, 1, 10), JANUARY, date(2024, 1, 14)),
        (latest_weeks, None, date(2024, 2, 26), date(2024, 3, 5)),
    ],
)
def test_latest_periods_align_to_calendar_boundaries(spark, latest, as_of, first, last):
    days_df = spark.sql(
        "SELECT explode(sequence(DATE '2023-12-01', DATE '2024-03-05')) AS day"
    )
    filtered_df = latest(days_df, "day", 2, as_of)
    assert values(filtered_df.selectExpr("min(day)", "max(day)")) == [(first, last)]


def test_published_gold_questions_cover_current_and_historical_dates(spark, tmp_path):
    rows = [
        make_observation(
            obs_date=date(2023, 12, 4), inventory_level=180, units_sold=20
        ),
        make_observation(
            obs_date=date(2023, 12, 17), inventory_level=90, units_sold=10
        ),
        make_observation(inventory_level=30, units_sold=30),
    ]
    date_independent_answers = [
        ("top_allocation_stores", "S1", 1, 9.5),
        ("actual_vs_forecast_by_category", "Toys", None, -60.0),
        ("regions_by_days_of_supply", "East", None, 35.0),
    ]
    assert_rows(
        answers.published_gold_questions(spark, write_tables(tmp_path, rows)),
        *(
            (number, *answer)
            for number in (1, 2)
            for answer in date_independent_answers
        ),
        (1, "lowest_sell_through_stores", "S1", 1, 50.0),
        (2, "lowest_sell_through_stores", "S1", 1, 10.0),
        (2, "declining_categories", "Toys", None, -50.0),
        (2, "overstock_stores", "S1", None, 1.0),
    )
