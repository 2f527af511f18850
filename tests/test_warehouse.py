"""Tests for atomic table replacement, catalog recovery, and reader and writer isolation."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from stockloom.sources.scratch import materialize, create_scratch_folder
from stockloom.sources.warehouse import Table, Warehouse, WarehouseError
from tests.helpers import Stop, assert_same_rows, reopen_warehouse, values

PLAIN_TABLE = Table("silver", "plain")
TABLE_WITH_VIEW = Table("gold", "viewed", view="vw_viewed")
PARTITIONED_TABLE = Table("silver", "parted", partition_by="part")


def make_df(spark, *rows):
    return spark.createDataFrame(list(rows), "id int, value string, part int")


def read_by_name(warehouse, table):
    return warehouse.spark.sql(f"SELECT * FROM {warehouse.name(table)}")


def drop_catalog_schemas(warehouse):
    for layer in ("gold", "silver"):
        warehouse.spark.sql(f"DROP SCHEMA IF EXISTS {warehouse.prefix}{layer} CASCADE")


@pytest.mark.parametrize(
    "table",
    [PLAIN_TABLE, TABLE_WITH_VIEW, PARTITIONED_TABLE],
    ids=lambda table: table.name,
)
def test_replace_publishes_new_data_under_same_name(spark, warehouse, table):
    warehouse.replace(table, make_df(spark, (1, "old", 1)))
    assert values(read_by_name(warehouse, table)) == [(1, "old", 1)]
    warehouse.replace(table, make_df(spark, (2, "new", 2)))
    assert values(read_by_name(warehouse, table)) == [(2, "new", 2)]
    warehouse.replace(
        table, warehouse.read(table).select(F.lit(7).alias("other"), "part")
    )
    assert values(read_by_name(warehouse, table), "other", "part") == [(7, 2)]
    warehouse.replace(table, make_df(spark))
    assert values(read_by_name(warehouse, table), "id", "value", "part") == []


def test_failed_write_or_audit_leaves_table_unchanged(spark, warehouse):
    def failing_audit(written_df):
        assert values(written_df) == [(2, "new", 1)]
        raise Stop

    warehouse.replace(PLAIN_TABLE, make_df(spark, (1, "old", 1)))
    failing_df = spark.range(100).select(
        F.when(F.col("id") == 99, F.raise_error("lost")).otherwise(1)
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(PLAIN_TABLE, failing_df.toDF("id"))
    with pytest.raises(Stop):
        warehouse.replace(
            PLAIN_TABLE, make_df(spark, (2, "new", 1)), audit=failing_audit
        )
    assert values(read_by_name(warehouse, PLAIN_TABLE)) == [(1, "old", 1)]
    assert values(reopen_warehouse(warehouse).read(PLAIN_TABLE)) == [(1, "old", 1)]


def test_recovers_from_crash_before_catalog_update(spark, warehouse, monkeypatch):
    def simulate_crash(*_):
        raise Stop

    warehouse.replace(PLAIN_TABLE, make_df(spark, (1, "old", 1)))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(spark, "sql", simulate_crash)
        warehouse.replace(PLAIN_TABLE, make_df(spark, (2, "new", 1)), tag="second")
    assert reopen_warehouse(warehouse).has(PLAIN_TABLE, "second")
    assert values(read_by_name(warehouse, PLAIN_TABLE)) == [(2, "new", 1)]


def test_reader_keeps_snapshot_and_superseded_paths_are_listed(spark, warehouse):
    warehouse.replace(PLAIN_TABLE, make_df(spark, (1, "old", 1)))
    snapshot_df = warehouse.read(PLAIN_TABLE)
    warehouse.replace(PLAIN_TABLE, make_df(spark, (2, "new", 1)))
    assert values(snapshot_df) == [(1, "old", 1)]
    data_dir, metadata_path = warehouse.superseded_paths()
    assert metadata_path.endswith("01.json")
    assert all(urlparse(data_dir).path in path for path in snapshot_df.inputFiles())


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_tables_are_reregistered_after_catalog_loss(
    spark, warehouse, tmp_path, file_format
):
    warehouse = Warehouse(
        spark, str(tmp_path / "o'dd hourly"), warehouse.prefix, file_format
    )
    warehouse.replace(TABLE_WITH_VIEW, make_df(spark))
    warehouse.replace(TABLE_WITH_VIEW, make_df(spark, (1, "a", 1)))
    warehouse.replace(PARTITIONED_TABLE, make_df(spark, (1, "kept", 1), (2, "old", 2)))
    warehouse.replace_partitions(
        PARTITIONED_TABLE, make_df(spark, (2, "new", 2), (3, "new", 3))
    )
    warehouse.append(
        PARTITIONED_TABLE, make_df(spark, (4, "added", 3), (5, "added", 5))
    )
    expected = [
        (1, "kept", 1),
        (2, "new", 2),
        (3, "new", 3),
        (4, "added", 3),
        (5, "added", 5),
    ]
    assert_same_rows(read_by_name(warehouse, PARTITIONED_TABLE), expected)

    drop_catalog_schemas(warehouse)
    assert_same_rows(reopen_warehouse(warehouse).read(PARTITIONED_TABLE), expected)
    assert values(reopen_warehouse(warehouse).read(TABLE_WITH_VIEW)) == [(1, "a", 1)]


def test_replaced_partitions_are_listed_for_retention(spark, warehouse):
    warehouse.replace(
        PARTITIONED_TABLE, make_df(spark, (1, "kept", 1), (2, "first", 2))
    )
    warehouse.replace_partitions(
        PARTITIONED_TABLE, make_df(spark, (2, "second", 2), (3, "kept", 3))
    )
    warehouse.replace_partitions(PARTITIONED_TABLE, make_df(spark, (2, "kept", 2)))
    data_dirs = [
        path for path in warehouse.superseded_paths() if not path.endswith(".json")
    ]
    assert sorted(values(spark.read.parquet(path), "value") for path in data_dirs) == [
        [("first",)],
        [("second",)],
    ]


@pytest.mark.parametrize(
    "table",
    [PLAIN_TABLE, TABLE_WITH_VIEW, PARTITIONED_TABLE],
    ids=lambda table: table.name,
)
def test_replace_is_atomic_for_readers(spark, warehouse, monkeypatch, table):
    def execute_and_read_table(statement):
        result = original_sql(statement)
        snapshots.append(
            values(original_sql(f"SELECT value FROM {warehouse.name(table)}"))
        )
        return result

    original_sql, snapshots = spark.sql, []
    for value in ("older", "old"):
        warehouse.replace(table, make_df(spark, (1, value, 1)))
    monkeypatch.setattr(spark, "sql", execute_and_read_table)
    warehouse.replace(table, make_df(spark, (2, "new", 2)))
    assert set(map(tuple, snapshots)) == {(("old",),), (("new",),)}


def test_replace_rejects_table_owned_by_another_warehouse(spark, warehouse, tmp_path):
    warehouse.replace(PLAIN_TABLE, make_df(spark, (1, "ours", 1)))
    with pytest.raises(WarehouseError, match="another warehouse"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).replace(
            PLAIN_TABLE, make_df(spark)
        )
    assert values(read_by_name(warehouse, PLAIN_TABLE)) == [(1, "ours", 1)]


def test_stale_writer_fails_after_concurrent_commit(spark, warehouse):
    warehouse.replace(PLAIN_TABLE, make_df(spark, (1, "first", 1)))
    reopen_warehouse(warehouse).replace(PLAIN_TABLE, make_df(spark, (2, "second", 1)))
    with pytest.raises(FileExistsError):
        warehouse.replace(PLAIN_TABLE, make_df(spark, (3, "stale", 1)))
    assert values(warehouse.read(PLAIN_TABLE)) == [(2, "second", 1)]


def test_read_raises_for_unbuilt_table(warehouse):
    with pytest.raises(WarehouseError, match="has not been built"):
        warehouse.read(PLAIN_TABLE)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark, "conf", {"spark.checkpoint.dir": str(tmp_path)})
    df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        tmp_path in Path(urlparse(path).path).parents for path in df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
