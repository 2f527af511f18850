"""Check sketch estimates against exact results, and that stratified sampling is uniform per stratum."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockloom.operators.sampling import draw_stratified_sample
from stockloom.operators.shapes import cast_decimals_to_double
from stockloom.queries import audits, common, estimates
from stockloom.schema import BRONZE_COLUMNS
from stockloom.sources.dataset import read_bronze
from tests.helpers import assert_same_rows, make_observation, make_silver_df, values


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_cardinality_estimates_are_within_tolerance(spark, data_dir):
    column_groups = {name: [name] for name in BRONZE_COLUMNS}
    column_groups["store_product"] = ["store_id", "product_id"]
    column_groups["date_store_product"] = ["obs_date", "store_id", "product_id"]
    rows = read_bronze(spark, data_dir).toArrow().to_pylist()
    expected = {}
    for name, columns in column_groups.items():
        keys = [tuple(row[column] for column in columns) for row in rows]
        non_null_keys = [repr(key) for key in keys if None not in key]
        expected[name] = (len(non_null_keys), approx_count(len(set(non_null_keys))))
    result = values(estimates.approx_bronze_cardinalities(spark, data_dir))
    assert {row[0]: row[1:] for row in result} == expected


def test_assortment_estimates_are_within_tolerance_at_every_rollup_level(
    spark, data_dir
):
    products = defaultdict(list)
    silver_df = common.silver_of(spark, data_dir)
    rows = values(silver_df, "sale_date", "store_id", "region", "product_id")
    for sale_date, store, region, product in rows:
        month = sale_date.replace(day=1)
        quarter = month.replace(month=(sale_date.month - 1) // 3 * 3 + 1)
        products["store_month", store, region, month].append(product)
        products["region_quarter", None, region, quarter].append(product)
        products["chain_year", None, None, month.replace(month=1)].append(product)
    expected = {
        key: (len(ids), approx_count(len(set(ids) - {None})))
        for key, ids in products.items()
    }
    result = values(estimates.approx_assortment_rollup(spark, data_dir))
    assert len(result) == len(expected)
    assert {row[:4]: row[4:] for row in result} == expected


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    observed = defaultdict(list)
    for row in (
        cast_decimals_to_double(common.silver_of(spark, data_dir)).toArrow().to_pylist()
    ):
        for metric in ("sell_through_rate", "days_of_supply", "actual_vs_forecast_pct"):
            observed[row["category"], metric] += (
                [] if row[metric] is None else [row[metric]]
            )
    result = values(estimates.approx_metric_percentiles(spark, data_dir))
    assert len(result) == len(observed)
    for category, metric, count, *percentiles in result:
        sorted_values = sorted(observed[category, metric])
        assert count == len(sorted_values)
        for quantile, estimate in zip((0.05, 0.5, 0.95), percentiles):
            assert estimate in (sorted_values or [None])
            assert bisect_left(sorted_values, estimate) <= (quantile + 0.01) * count
            assert bisect_right(sorted_values, estimate) >= (quantile - 0.01) * count


def test_sample_draws_up_to_five_source_rows_per_stratum(spark, data_dir):
    sample_df = audits.stratified_audit_sample(spark, data_dir)
    source_columns = sample_df.drop("stratum_rows").columns
    population = values(
        cast_decimals_to_double(common.silver_of(spark, data_dir)), *source_columns
    )
    stratum_sizes = Counter(row[:2] for row in population)
    sample_sizes = Counter(
        values(sample_df, "category", "inventory_status", "stratum_rows")
    )
    assert sample_sizes == {
        (*stratum, size): min(size, 5) for stratum, size in stratum_sizes.items()
    }
    assert Counter(values(sample_df, *source_columns)) <= Counter(population)


def test_sample_depends_on_seed_not_row_order(spark, odd_dir):
    silver_df = common.silver_of(spark, odd_dir)
    sampled_rows = values(draw_stratified_sample(silver_df))
    reordered_df = silver_df.repartition(5).sortWithinPartitions(F.desc("price"))
    assert_same_rows(draw_stratified_sample(reordered_df), sampled_rows)
    assert Counter(values(draw_stratified_sample(silver_df, seed=1))) != Counter(
        sampled_rows
    )


def test_sample_selects_duplicate_rows_with_equal_probability(spark):
    # 1,000 strata of 20 rows each: 10 exact duplicates, 4 more with the same key, and 6 with other keys.
    stratum = [("P0", 50)] * 10 + [("P0", 51 + n) for n in range(4)]
    stratum += [(f"P{n}", 50) for n in range(1, 7)]
    rows = [
        make_observation(category=f"C{i}", product_id=product, units_sold=units)
        for i in range(1000)
        for product, units in stratum
    ]
    sample_df = draw_stratified_sample(make_silver_df(spark, rows))
    sampled_rows = values(sample_df, "product_id", "units_sold", "category")
    counts = Counter(row[:2] for row in sampled_rows)
    # Tolerances are about four standard deviations under uniform sampling.
    assert counts.pop(("P0", 50)) == pytest.approx(2500, abs=125)
    assert counts == pytest.approx(dict.fromkeys(stratum[10:], 250), abs=55)
    duplicate_counts = Counter(row[2] for row in sampled_rows if row[:2] == ("P0", 50))
    variance = sum((duplicate_counts[f"C{i}"] - 2.5) ** 2 for i in range(1000)) / 1000
    assert variance == pytest.approx(5 * 0.25 * 15 / 19, abs=0.17)
