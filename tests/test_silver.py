"""Tests for silver validation, cleaning and row-level metrics."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from stockloom.operators.silver import get_rejected_rows, to_silver
from stockloom.rules import CENT_RULES, DEFAULT_RULES, Rules
from tests.helpers import (
    assert_same_rows,
    make_bronze_df,
    make_observation,
    make_silver_df,
    values,
)
from tests.odd_data import INF, INT_MAX, INT_MIN, NAN

INPUTS = (
    "units_sold",
    "inventory_level",
    "price",
    "discount",
    "demand_forecast",
    "competitor_pricing",
)
METRICS = (
    "revenue",
    "sell_through_rate",
    "days_of_supply",
    "actual_vs_forecast_pct",
    "price_vs_competitor",
)

WORKED_EXAMPLES = [
    ((50, 200, 20, 10, 40, 18), (900, 20, 28, 25, 2), "Overstock Risk"),
    ((80, 20, 10, 0, 100, 12), (800, 80, 1.8, -20, -2), "Healthy"),
    ((10, 30, 19.5, 0, 9.5, 19.49), (200, 25, 21, 0, 1), "Healthy"),
    ((0, 0, 5, 0, 0.4, 5), (0, None, None, None, 0), "Stockout"),
    ((0, 51, 5, 0, 10, 5), (0, 0, None, -100, 0), "Dead Stock"),
    ((0, 50, 5, 0, 10, 5), (0, 0, None, -100, 0), "Overstock Risk"),
    ((0, 9, 5, 0, 10, 5), (0, 0, None, -100, 0), "Low Stock"),
    ((10, 10, 5, None, -5, None), (None, 50, 7, -300, None), "Healthy"),
    ((4, 0, 0.5, 0, None, 1), (4, 100, 0, None, 0), "Stockout"),
    ((3, -1, 5, 0, 3, 5), (15, 150, -2.3, 0, 0), "Low Stock"),
    # No double rounding: 19.495 rounds directly to 19, not to 19.50 and then 20.
    ((1, 10, 19.495, 0, NAN, INF), (19, 9.09, 70, None, None), "Overstock Risk"),
    # The intermediate ratio 1/28 is rounded down slightly, so 0.25 days rounds to 0.2.
    ((28, 1, 1, 110, 28, 1), (-2.8, 96.55, 0.2, 0, 0), "Low Stock"),
]


def with_inputs(inputs):
    return make_observation(**dict(zip(INPUTS, inputs)))


def to_decimals(numbers):
    return tuple(None if number is None else Decimal(str(number)) for number in numbers)


@pytest.mark.parametrize(("inputs", "metrics", "status"), WORKED_EXAMPLES)
def test_metrics_and_status_match_worked_examples(spark, inputs, metrics, status):
    silver_df = make_silver_df(spark, [with_inputs(inputs)])
    assert values(silver_df, *METRICS, "inventory_status") == [
        (*to_decimals(metrics), status)
    ]


def test_cent_rules_preserve_cents_and_accept_low_prices(spark):
    rows = [
        with_inputs((10, 30, 19.5, 0, 9.5, 19.49)),
        with_inputs((1, 1, 0.005, 50, 1, 1)),
    ]
    assert values(to_silver(make_bronze_df(spark, rows), CENT_RULES), *METRICS) == [
        to_decimals((195, 25, 21, 5.26, 0.01)),
        to_decimals((0.01, 50, 7, 0, -0.99)),
    ]


def round_half_up(number, places):
    return number.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def compute_expected_metrics(inputs, places):
    units, stock, price, discount, forecast, competitor_price = to_decimals(inputs)
    price, forecast, competitor_price = (
        round_half_up(x, places) for x in (price, forecast, competitor_price)
    )
    return (
        round_half_up(units * price * (1 - discount / 100), 2),
        round_half_up(100 * units / (units + stock), 2) if units + stock else None,
        round_half_up(7 * round_half_up(stock / units, 11), 1) if units else None,
        round_half_up(100 * (units - forecast) / forecast, 2) if forecast else None,
        price - competitor_price,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rules", [DEFAULT_RULES, CENT_RULES], ids=["whole", "cents"])
def test_integer_arithmetic_matches_decimal_arithmetic(spark, configure, rules, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rng = random.Random(0)

    def random_count():
        edge_cases = [
            INT_MAX,
            INT_MIN,
            10_000_000,
            10_000_001,
            rng.randint(INT_MIN, INT_MAX),
        ]
        return rng.choice(edge_cases) if rng.random() < 0.2 else rng.randint(-20, 160)

    def random_amount(low):
        return rng.choice(
            [rng.randint(low, 4000) / 200, rng.uniform(1, 99_999_999), 99_999_999.99]
        )

    cases = [
        (
            random_count(),
            random_count(),
            random_amount(100),
            random_count(),
            random_amount(-900),
            random_amount(-900),
        )
        for _ in range(5000)
    ]
    silver_df = to_silver(make_bronze_df(spark, map(with_inputs, cases)), rules)
    with localcontext() as context:
        context.prec = 60
        assert values(silver_df, *METRICS) == [
            compute_expected_metrics(c, rules.amount_places) for c in cases
        ]


def test_trims_only_spaces_and_applies_title_case_selectively(spark):
    row = make_observation(
        store_id=" s1 ",
        product_id="P1\t",
        category=" ÉPICERIE do-IT ",
        region=" ",
        weather_condition="rain\xa0 ",
        seasonality=" winter ",
    )
    columns = (
        "store_id",
        "product_id",
        "category",
        "region",
        "weather_condition",
        "seasonality",
    )
    assert values(make_silver_df(spark, [row]), *columns) == [
        ("s1", "P1\t", "Épicerie Do-it", "", "rain\xa0", "winter")
    ]


def test_every_row_is_accepted_or_rejected_with_all_reasons(spark):
    valid_rows = [
        make_observation(),
        make_observation(),
        make_observation(price=0.5, units_sold=-1, store_id=None),
    ]
    bad_price_rows = [
        make_observation(price=price)
        for price in (None, NAN, 0.49, -3.0, 99_999_999.995)
    ]
    all_null_row = dict.fromkeys(make_observation())
    bronze_df = make_bronze_df(spark, [*valid_rows, *bad_price_rows, all_null_row])
    assert to_silver(bronze_df).count() == len(valid_rows)
    assert_same_rows(
        get_rejected_rows(bronze_df).select("reasons"),
        [("bad_price",)] * 5
        + [("null_units_sold,null_inventory,null_date,bad_price",)],
    )


def test_custom_rules_override_period_and_thresholds(spark):
    rules = Rules(period_days=1, low_stock_units=300)
    silver_df = to_silver(
        make_bronze_df(spark, [make_observation(inventory_level=200)]), rules
    )
    assert values(silver_df, "days_of_supply", "inventory_status") == [(4, "Low Stock")]


@pytest.mark.parametrize("setting", [{"amount_places": 1}, {"period_days": 0}])
def test_invalid_rules_raise_value_error(setting):
    with pytest.raises(ValueError):
        Rules(**setting)
