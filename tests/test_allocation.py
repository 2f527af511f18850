"""Check sliced running totals and the two allocation plans that use them against sequential references."""

import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from stockloom.operators import allocation, stock
from stockloom.operators.gold import inventory_exceptions
from stockloom.operators.ordered import with_preceding_maxima, with_preceding_sums
from stockloom.queries import planning
from stockloom.queries.cross_check import expand_includes
from tests.helpers import (
    assert_same_rows,
    query_duckdb,
    make_observation,
    make_silver_df,
    values,
)


def test_running_totals_for_skewed_group_span_multiple_slices(spark, as_if_large):
    rng = random.Random(0)
    groups = ["hot"] * 6 + [None, None, "a", "z"]
    rows = [
        (rng.choice(groups), n, rng.choice([None, *range(-5, n + 1)]))
        for n in range(3000)
    ]
    expected_sums = []
    expected_maxima = []
    preceding_values = defaultdict(list)
    for group, row_id, value in rows:
        expected_sums.append((row_id, sum(preceding_values[group])))
        expected_maxima.append((row_id, max(preceding_values[group], default=None)))
        preceding_values[group] += [] if value is None else [value]

    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "g string, n int, value int"
    )
    sums_df = with_preceding_sums(df, ["g"], ["n"], before="value")
    assert_same_rows(sums_df.select("n", "before"), expected_sums)
    maxima_df = with_preceding_maxima(df, ["g"], ["n"], before="value")
    assert_same_rows(maxima_df.select("n", "before"), expected_maxima)
    slice_sizes_df = spark.read.parquet(*sums_df.inputFiles()).groupBy("slice").count()
    assert max(size for _, size in values(slice_sizes_df)) < len(rows) / 4


def test_transfers_match_unit_by_unit_reference(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        make_observation(
            store_id=f"S{store}",
            product_id=product,
            units_sold=rng.choice([-1, 0, 0, 3, 7, 20]),
            inventory_level=rng.choice([-1, 0, 0, 1, 13, 30, 90]),
        )
        for product, n_stores in (("everywhere", 600), ("rare", 9), ("alone", 1))
        for store in range(n_stores)
    ]
    positions_df = stock.get_current_positions(make_silver_df(spark, rows))
    supply = defaultdict(list)
    demand = defaultdict(list)
    for row in positions_df.filter(
        "units_sold >= 0 AND inventory_level >= 0"
    ).collect():
        rate = row.sell_through_rate
        surplus = row.inventory_level + row.units_sold * 65 // -35
        if rate is not None and rate < 35:
            supply[row.product_id] += [(rate, row.store_id)] * surplus
        elif rate is not None and rate >= 65:
            demand[row.product_id] += [(-rate, row.store_id)] * -surplus
    expected_transfers = Counter(
        (product, donor, receiver)
        for product, units in supply.items()
        for (_, donor), (_, receiver) in zip(sorted(units), sorted(demand[product]))
    )
    assert len(expected_transfers) > 100
    plan_df = allocation.stock_reallocation_plan(positions_df)
    assert_same_rows(
        plan_df, [(*transfer, units) for transfer, units in expected_transfers.items()]
    )


def compute_expected_allocation(pool, weights_and_caps):
    """Allocate the pool in proportion to weight, repeatedly redistributing any excess over a cap."""
    allocated = dict.fromkeys(weights_and_caps, 0.0)
    eligible_stores = {
        store for store, (weight, _) in weights_and_caps.items() if weight > 0
    }
    while eligible_stores and pool > 1e-9:
        units_per_weight = pool / sum(
            weights_and_caps[store][0] for store in eligible_stores
        )
        pool = 0.0
        for store in list(eligible_stores):
            weight, cap = weights_and_caps[store]
            allocated[store] += weight * units_per_weight
            if allocated[store] >= cap:
                pool += allocated[store] - cap
                allocated[store] = cap
                eligible_stores.remove(store)
    return allocated


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_capped_allocation_matches_iterative_redistribution(
    spark, request, as_if_large, folder
):
    data_dir = request.getfixturevalue(folder)
    scores = defaultdict(list)
    pools = Counter()
    weights_and_caps = defaultdict(dict)
    for row in query_duckdb(
        data_dir, expand_includes("FROM $gold_inventory_exceptions")
    ).fetchall():
        scores[row[0], row[2]].append(row[-1])
    for row in (
        planning.current_stock_position(spark, data_dir).filter("is_current").collect()
    ):
        position_scores = scores[row.store_id, row.product_id]
        cap = max(60 * row.units_sold / 7 - row.inventory_level, 0.0)
        weights_and_caps[row.product_id][row.store_id] = (
            sum(position_scores) / len(position_scores),
            cap,
        )
        pools[row.product_id] += max(row.units_ordered or 0, 0)
    expected = {
        (product, store): pytest.approx((*stores[store], units), rel=1e-9, abs=1e-6)
        for product, stores in weights_and_caps.items()
        for store, units in compute_expected_allocation(pools[product], stores).items()
    }
    result = values(planning.priority_capped_allocation(spark, data_dir))
    assert len(result) == len(expected)
    assert {row[:2]: row[2:] for row in result} == expected


def test_store_without_priority_contributes_to_pool_but_gets_no_allocation(spark):
    rows = [
        make_observation(
            store_id="full soon", units_sold=7, inventory_level=50, units_ordered=None
        ),
        make_observation(
            store_id="roomy", units_sold=700, inventory_level=0, units_ordered=-5
        ),
        make_observation(
            store_id="no priority", demand_forecast=-90_000.0, units_ordered=1000
        ),
    ]
    silver_df = make_silver_df(spark, rows)
    allocation_df = allocation.priority_capped_allocation(
        stock.get_current_positions(silver_df), inventory_exceptions(silver_df)
    )
    expected = {"full soon": 10, "roomy": 990, "no priority": 0}
    assert dict(values(allocation_df, "store_id", "allocated_units")) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("today", "end", "leftover"),
    [
        (date(2023, 12, 1), date(2024, 2, 29), 10),
        (date(2024, 5, 31), date(2024, 5, 31), 100),
        (date(2024, 10, 31), date(2024, 11, 30), 70),
    ],
)
def test_markdown_exposure_is_projected_to_season_end(spark, today, end, leftover):
    row = make_observation(obs_date=today, units_sold=7, inventory_level=100, price=2.5)
    exposure_df = stock.markdown_exposure(
        stock.get_current_positions(make_silver_df(spark, [row]))
    )
    assert values(exposure_df) == [("S1", end, 1, 1, leftover, leftover * 2.5)]
