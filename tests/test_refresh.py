"""Tests for the full refresh, silver clustering and the dashboard refresh."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockloom import tables
from stockloom.plans import refresh
from stockloom.plans.dashboard import DATASETS, get_dataset_table, refresh_dashboard
from stockloom.plans.questions import answer_question
from stockloom.queries.common import create_silver_warehouse
from stockloom.queries.cross_check import load_cross_check_sql
from stockloom.schema import EXPORT_HEADER
from stockloom.sources.warehouse import Warehouse, WarehouseError
from tests.helpers import (
    Stop,
    CrashingWarehouse,
    assert_matches_sql,
    assert_same_rows,
    make_bronze_df,
    make_csv_line,
    make_observation,
    reopen_warehouse,
    count_scanned_rows,
    values,
)


def test_full_refresh_loads_all_layers_and_is_idempotent(warehouse, tmp_path):
    # One line is deliberately malformed.
    january_lines = [
        EXPORT_HEADER,
        make_csv_line(),
        make_csv_line(),
        "",
        make_csv_line(price=0.2),
        "cut,short",
    ]
    february_lines = [
        EXPORT_HEADER,
        make_csv_line(obs_date=date(2024, 2, 1), price=2),
        EXPORT_HEADER,
    ]
    (tmp_path / "january.csv").write_text("\n".join(january_lines))
    (tmp_path / "february.csv").write_text("\n".join(february_lines))

    for _ in range(2):
        assert values(
            refresh.full_refresh(reopen_warehouse(warehouse), str(tmp_path))
        ) == [
            ("raw_inventory", "bronze", 4, None),
            ("inventory_cleaned", "silver", 3, 200),
            ("vw_store_kpi", "gold", 2, 200),
            ("vw_inventory_exceptions", "gold", 1, 200),
            ("vw_category_trends", "gold", 2, 200),
        ]
    malformed_df = warehouse.read(tables.MALFORMED_LINES)
    assert values(malformed_df) == [("january.csv", "cut,short", "field_count", None)]
    assert values(warehouse.read(tables.REJECTED_ROWS), "price", "reasons") == [
        (0.2, "bad_price")
    ]
    assert refresh.ingest_exports(warehouse, str(tmp_path)) == 4
    catalog = warehouse.spark.catalog
    assert {
        catalog.getTable(warehouse.name(view)).tableType for view in tables.GOLD
    } == {"VIEW"}


def test_clustering_enables_data_skipping_on_each_key(spark, warehouse):
    base_df = make_bronze_df(spark, [make_observation()]).selectExpr(
        "*", "explode(sequence(1, 100000)) AS n"
    )
    key_exprs = {
        "obs_date": F.expr("date_add(obs_date, n % 119)"),
        "store_id": F.expr("concat('S', 100 + n % 101)"),
        "category": F.expr("concat('C', n % 8)"),
    }
    session = spark.newSession()
    session.conf.set("parquet.page.row.count.limit", "200")
    refresh.build_silver(warehouse, base_df.withColumns(key_exprs))
    refresh.cluster_silver(
        Warehouse(session, warehouse.root, warehouse.prefix), file_count=32
    )
    silver_df = reopen_warehouse(warehouse).read(tables.SILVER)
    for condition in (
        "store_id = 'S150'",
        "sale_date = '2024-02-14'",
        "category = 'C3'",
    ):
        assert 0 < max(count_scanned_rows(silver_df.filter(condition))) < 35_000


def test_dashboard_datasets_match_reference_sql_after_repeated_refresh(
    spark, odd_dir, warehouse
):
    source_warehouse = create_silver_warehouse(spark, odd_dir)
    refresh.publish_gold(source_warehouse)
    row_counts = dict(values(refresh_dashboard(source_warehouse, warehouse)))
    refresh.cluster_silver(source_warehouse)
    assert dict(values(refresh_dashboard(source_warehouse, warehouse))) == row_counts
    assert row_counts.keys() == DATASETS.keys()
    for name, row_count in row_counts.items():
        dataset_df = warehouse.read(get_dataset_table(name))
        assert dataset_df.count() == row_count
        assert_matches_sql(dataset_df, odd_dir, load_cross_check_sql(name))


def test_stale_gold_after_crash_is_rejected_until_refresh_completes(spark, warehouse):
    refresh.reload_layers(warehouse, make_bronze_df(spark, [make_observation()]))
    updated_df = make_bronze_df(spark, [make_observation()] * 2)
    with pytest.raises(Stop):
        refresh.build_silver(
            CrashingWarehouse(warehouse, tables.STORE_KPI), updated_df, run_id="again"
        )
    reopened_warehouse = reopen_warehouse(warehouse)
    with pytest.raises(WarehouseError, match="finish the refresh"):
        refresh_dashboard(reopened_warehouse, reopened_warehouse)
    assert not any(reopened_warehouse.has(get_dataset_table(name)) for name in DATASETS)
    with pytest.raises(WarehouseError, match="vw_store_kpi"):
        answer_question(reopened_warehouse, "top_store_months")

    refresh.build_silver(reopened_warehouse, updated_df, run_id="again")
    assert values(
        answer_question(reopened_warehouse, "top_store_months"), "total_revenue"
    ) == [(100,)]


def test_fractional_discounts_are_replayed_exactly_once_after_crash(
    warehouse, tmp_path
):
    # These discounts deliberately use formats that bronze ingestion rejects.
    repairable = {"0.10": 10, ".5": 50, '"1.0"': 100, "00.070": 7, "0.": 0, "0.29": 29}
    unrepairable = ["0.125", "10.0", "1.01", "+0.1", " 0.1", "1e-1", ".", '"0.1']
    lines = [make_csv_line(discount=text) for text in ["1", *repairable, *unrepairable]]
    (tmp_path / "a.csv").write_text(
        "\n".join([*lines, make_csv_line(discount=0.1, price="$1")])
    )
    assert refresh.ingest_exports(warehouse, str(tmp_path)) == 1

    with pytest.raises(Stop):
        refresh.replay_quarantine(CrashingWarehouse(warehouse, tables.MALFORMED_LINES))
    reopened_warehouse = reopen_warehouse(warehouse)
    assert [
        refresh.replay_quarantine(reopened_warehouse).count() for _ in range(2)
    ] == [len(repairable), 0]
    discounts_df = reopened_warehouse.read(tables.BRONZE).select("discount")
    assert_same_rows(
        discounts_df, [(percent,) for percent in (1, *repairable.values())]
    )
    assert (
        reopened_warehouse.read(tables.MALFORMED_LINES).count() == len(unrepairable) + 1
    )
