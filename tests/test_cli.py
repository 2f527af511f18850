"""End-to-end CLI tests, from ingesting exports to building the dashboard."""

import pyarrow.parquet as pq
import pytest

from stockloom import tables
from stockloom.cli import main
from stockloom.plans.dashboard import get_dataset_table
from stockloom.schema import EXPORT_HEADER, FEED_SCHEMA
from stockloom.sources.warehouse import WarehouseError
from tests.helpers import (
    make_arrow_table,
    make_csv_line,
    make_observation,
    make_feed_record,
    values,
)
from tests.odd_data import write_tables


@pytest.fixture
def run(warehouse):
    def run_command(*args):
        main(
            [
                *map(str, args),
                "--warehouse",
                warehouse.root,
                "--prefix",
                warehouse.prefix,
            ]
        )

    return run_command


@pytest.fixture
def stored(warehouse):
    return lambda table, *columns: values(
        warehouse.spark.table(warehouse.name(table)), *columns
    )


@pytest.fixture
def exports(tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "a.csv").write_text(
        "\n".join([EXPORT_HEADER, make_csv_line(units_sold=10, price=19.5)])
    )
    return exports_dir


@pytest.fixture
def feed(tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    pq.write_table(
        make_arrow_table([make_feed_record(1, units_sold=7)], FEED_SCHEMA),
        feed_dir / "1.parquet",
    )
    return feed_dir


def test_daily_batch_workflow(run, stored, exports, feed, capsys):
    run("refresh", "--landing", exports, "--cents")
    assert "vw_store_kpi" in capsys.readouterr().out
    run("cluster", "--files", 2)
    run("dashboard")
    assert stored(get_dataset_table("executive_summary"), "total_revenue") == [(195,)]
    run("learn", "assortment")
    assert stored(tables.ASSORTMENT_SKETCHES, "record_count") == [(1,)]
    run("merge", "--feed", feed, "--compact")
    assert stored(tables.MERGED_STORE_KPI, "total_revenue") == [(7,)]
    run("superseded")
    assert capsys.readouterr().out.count("/silver/inventory_cleaned/") == 2

    assert stored(tables.CATEGORY_TRENDS, "weekly_revenue") == [(195,)]
    run("merge", "--feed", feed, "--publish")
    assert stored(tables.CATEGORY_TRENDS, "weekly_revenue") == [(7,)]


def test_reload_includes_feed_records(run, stored, feed, tmp_path):
    data_dir = write_tables(tmp_path, [make_observation()])
    run("reload", "--bronze", f"{data_dir}/raw_inventory.parquet", "--feed", feed)
    assert stored(tables.STORE_KPI, "total_units_sold") == [(57,)]


def test_merge_does_not_overwrite_newer_reload(run, stored, feed, tmp_path_factory):
    def run_reload(n_stores):
        rows = [make_observation(store_id=f"S{i + 1}") for i in range(n_stores)]
        data_dir = write_tables(tmp_path_factory.mktemp("bronze"), rows)
        run("reload", "--bronze", f"{data_dir}/raw_inventory.parquet")

    run_reload(n_stores=1)
    run("merge", "--feed", feed)
    run_reload(n_stores=3)
    with pytest.raises(WarehouseError, match="start the merge over"):
        run("merge", "--feed", feed, "--publish")
    assert stored(tables.SILVER, "units_sold") == [(50,)] * 3
    run("merge", "--feed", feed, "--publish", "--start-over")
    run("merge", "--feed", feed)
    assert sorted(stored(tables.STORE_KPI, "total_units_sold")) == [(7,), (50,), (50,)]


def test_replayed_line_appears_in_query_results(run, exports, capsys):
    line = make_csv_line(obs_date="2023-06-05", store_id="S9", discount=0.5)
    (exports / "fractions.csv").write_text(line)
    run("refresh", "--landing", exports)
    run("replay", "--rebuild")
    assert "fractions.csv" in capsys.readouterr().out
    run("ask", "lowest_sell_through_stores", "--as-of", "2023-06-30", "-n", 1)
    assert "S9" in capsys.readouterr().out


def test_stream_commands_write_bronze_and_positions(run, stored, exports, feed):
    run("stream", "bronze", "--landing", exports)
    assert stored(tables.STREAMED_BRONZE, "file_name", "price") == [("a.csv", 19.5)]
    run("stream", "positions", "--landing", feed, "--files-per-batch", 5)
    assert stored(tables.STOCK_POSITIONS, "units_sold") == [(7,)]


def test_query_command_prints_or_saves_results(spark, odd_dir, tmp_path, capsys):
    main(["query", "layer_row_counts", "--data", odd_dir])
    assert "3150" in capsys.readouterr().out
    main(
        [
            "query",
            "layer_row_counts",
            "--data",
            odd_dir,
            "--out",
            str(tmp_path / "counts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 2


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "The ten store-months that earned most" in capsys.readouterr().out
