"""Tests for physical plan properties that affect performance at scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockloom.operators.keyed import (
    filter_to_affected_partitions,
    with_group_aggregates,
    with_may_match,
)
from stockloom.operators.stock import get_current_positions
from stockloom.plans import refresh
from stockloom.queries import common
from stockloom.queries.index import discover_queries
from stockloom.sources.dataset import read_bronze
from stockloom.sources.warehouse import Table
from tests.helpers import (
    assert_same_rows,
    make_observation,
    count_scanned_rows,
    week_start,
)
from tests.odd_data import write_tables

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query, run=False):
        df = query(spark, odd_dir)
        if run:
            df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def get_scanned_columns(plan):
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_silver_has_no_shuffle_and_pushes_down_validation_filters(plan_of):
    plan = plan_of(common.silver_of)
    assert count_operators(plan, "Exchange") == 0
    assert "GreaterThanOrEqual(price,0.5)" in plan and "IsNotNull(units_sold)" in plan


@pytest.mark.parametrize(
    ("query", "scans", "shuffles", "windows"),
    [
        (common.kpi_of, 2, 4, 1),
        (common.exceptions_of, 1, 1, 0),
        (common.trends_of, 1, 2, 1),
    ],
)
def test_gold_shuffles_only_aggregates(plan_of, query, scans, shuffles, windows):
    plan = plan_of(query)
    assert count_operators(plan, "Scan parquet") == scans
    assert (count_operators(plan, "Exchange"), count_operators(plan, "Window")) == (
        shuffles,
        windows,
    )
    assert "partial_sum" in plan and "weather_condition" not in get_scanned_columns(
        plan
    )


def test_clustered_build_does_not_shuffle_derived_metrics(
    spark, odd_dir, warehouse, plan_of, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        refresh, "replace_silver", lambda _, df, *args: captured_dfs.append(df)
    )
    refresh.build_silver(warehouse, read_bronze(spark, odd_dir), cluster=True)
    (shuffled_cols,) = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", plan_of(lambda *_: captured_dfs[0])
    )
    assert "sale_date" in shuffled_cols and not re.search(
        "revenue|inventory_status", shuffled_cols
    )
    assert_same_rows(captured_dfs[0], common.silver_of(spark, odd_dir))


def test_store_kpi_does_not_shuffle_product_level_metrics(plan_of):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[(\d+)\]: (.*)", plan_of(common.kpi_of)
    )
    assert [
        int(num_cols)
        for num_cols, columns in exchange_inputs
        if "product_id" in columns
    ] == [4]


def test_report_prunes_unused_gold_columns(plan_of):
    plan = plan_of(QUERIES["store_ranking"])
    validation_cols = {"obs_date", "inventory_level", "units_sold", "price"}
    assert get_scanned_columns(plan) == validation_cols | {
        "store_id",
        "region",
        "discount",
    }


@pytest.mark.parametrize(
    "name", ["status_distribution", "revenue_by_region", "store_ranking"]
)
def test_repeated_aggregate_reuses_exchange(plan_of, name):
    assert "ReusedExchange" in plan_of(QUERIES[name], run=True)


@pytest.mark.parametrize(
    "name",
    [
        "slicer_measures",
        "stock_reallocation_plan",
        "priority_capped_allocation",
        "store_allocation_ranking",
        "current_stock_position",
        "declining_stores",
        "csv_schema_inference",
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(plan_of, as_if_large, name):
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop", plan_of(QUERIES[name])
    )


def test_stratified_sample_uses_partial_window_group_limit(plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(QUERIES["stratified_audit_sample"])
    )


def test_group_aggregates_allow_aqe_skew_join(spark, plan_of, configure, as_if_large):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 20_000, 1, 8).withColumn(
        "key", F.least("id", F.lit(100))
    )
    with_totals_df = with_group_aggregates(skewed_df, ["key"], total=F.sum("id"))
    regrouped_df = with_totals_df.groupBy("key").agg(
        F.max(F.col("total") - F.col("id"))
    )
    assert "skew=true" in plan_of(lambda *_: regrouped_df, run=True)


def test_lookup_by_period_prunes_partitions(spark, warehouse, plan_of):
    table = Table("silver", "weeks", partition_by="week")
    df = spark.createDataFrame(
        [(n, week_start(n)) for n in range(4)], "id int, week date"
    )
    warehouse.replace(table, df)
    plan = plan_of(
        lambda *_: filter_to_affected_partitions(
            warehouse.read(table), df.where("id = 1"), "week"
        )
    )
    assert re.findall(r"Location: .*", plan)[0].endswith("week=2024-01-08]")


@pytest.mark.parametrize(
    "query",
    [
        lambda spark, data_dir: get_current_positions(
            common.silver_of(spark, data_dir)
        ),
        QUERIES["markdown_exposure"],
        QUERIES["overstock_stores"],
        QUERIES["lowest_sell_through_stores"],
        QUERIES["declining_stores"],
        QUERIES["declining_categories"],
    ],
)
def test_latest_period_query_skips_old_row_groups(spark, tmp_path, query):
    rows = [
        make_observation(obs_date=week_start(n // 10), inventory_level=900)
        for n in range(1000)
    ]
    data_dir = write_tables(tmp_path, rows)
    path = f"{data_dir}/raw_inventory.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=50)
    assert 0 < max(count_scanned_rows(query(spark, data_dir))) <= 100


def test_key_bitmap_flags_all_matches_with_few_false_positives(
    spark, plan_of, as_if_large
):
    flagged_df = with_may_match(
        spark.range(100_000), spark.range(0, 100_000, 100), ["id"]
    )
    assert flagged_df.where("may_match AND id % 100 = 0").count() == 1000
    assert flagged_df.where("may_match").count() < 1010
    assert "BroadcastHashJoin" in plan_of(lambda *_: flagged_df)


@pytest.mark.parametrize(
    "name", ["approx_bronze_cardinalities", "approx_metric_percentiles"]
)
def test_sketches_are_merged_in_two_stages(plan_of, name):
    plan = plan_of(QUERIES[name])
    assert count_operators(plan, "Exchange") == 2 and "hashpartitioning(shard" in plan
