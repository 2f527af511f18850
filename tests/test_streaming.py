"""Tests for streaming jobs against row-by-row reference implementations, including crash recovery."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stockloom import tables
from stockloom.operators.gold import category_trends
from stockloom.schema import EXPORT_HEADER, FEED_SCHEMA
from stockloom.sources import files
from stockloom.sources.landing import stream_export_lines, stream_feed
from stockloom.streaming import exports, stock, weekly
from tests.helpers import (
    MONDAY,
    CrashingWarehouse,
    make_arrow_table,
    assert_same_rows,
    make_csv_line,
    make_feed_record,
    reopen_warehouse,
    values,
    week_start,
)
from tests.odd_data import make_edge_case_records

RECORDS = make_edge_case_records(400)
SHUFFLED_RECORDS = random.Random(0).sample(RECORDS, len(RECORDS))
ORDERED_RECORDS = sorted(
    RECORDS, key=lambda row: (row["received_at"], row["record_id"])
)


def write_feed_batches(feed_dir, batches):
    for batch_index, rows in enumerate(batches):
        path = feed_dir / f"{batch_index}.parquet"
        pq.write_table(make_arrow_table(rows, FEED_SCHEMA), path)
        os.utime(path, (batch_index + 1, batch_index + 1))


def run_with_crash_and_restart(job, crashing_warehouse, feed_dir, rows):
    """Run the job over three micro-batches, restarting it after an injected crash."""
    write_feed_batches(feed_dir, [rows[:150], rows[150:330], rows[330:]])
    feed_df = stream_feed(crashing_warehouse.spark, str(feed_dir), files_per_batch=1)
    with pytest.raises(StreamingQueryException, match="Stop"):
        job(crashing_warehouse, feed_df)
    reopened_warehouse = reopen_warehouse(crashing_warehouse)
    job(reopened_warehouse, feed_df)
    return reopened_warehouse


def test_each_export_is_loaded_exactly_once_across_restarts(spark, warehouse, tmp_path):
    def run_load():
        reopened_warehouse = reopen_warehouse(warehouse)
        exports.load_exports(
            reopened_warehouse,
            stream_export_lines(spark, str(tmp_path), files_per_batch=1),
        )
        return exports.build_load_report(reopened_warehouse)

    # The last line is deliberately malformed.
    csv_text = "\n".join(
        [
            EXPORT_HEADER,
            make_csv_line(),
            make_csv_line(obs_date=week_start(1)),
            "cut,short",
        ]
    )
    (tmp_path / "a.csv").write_text(csv_text)
    first_report_row = ("a.csv", 2, 1, MONDAY, week_start(1), 100)
    assert_same_rows(run_load(), [first_report_row])

    # A file moved into the landing directory may have an old modification time.
    (tmp_path / "a_resent.csv").write_text(csv_text)
    os.utime(tmp_path / "a_resent.csv", (1, 1))
    (tmp_path / "bad.csv").write_text("cut,short")
    (tmp_path / "header_only.csv").write_text(EXPORT_HEADER)
    expected = [
        first_report_row,
        ("a_resent.csv", *first_report_row[1:]),
        ("bad.csv", 0, 1, None, None, None),
    ]
    assert_same_rows(run_load(), expected)
    assert_same_rows(run_load(), expected)


@pytest.mark.parametrize("stopped_midway", [False, True])
def test_weekly_totals_count_each_record_once_after_checkpoint_reset(
    spark, warehouse, tmp_path_factory, monkeypatch, stopped_midway
):
    def make_feed_stream(*record_ids):
        feed_dir = tmp_path_factory.mktemp("feed")
        write_feed_batches(
            feed_dir, [[make_feed_record(record_id) for record_id in record_ids]]
        )
        return stream_feed(spark, str(feed_dir))

    if stopped_midway:
        crashing_warehouse = CrashingWarehouse(
            warehouse, tables.CATEGORY_WEEKS, after=True
        )
        with pytest.raises(StreamingQueryException, match="Stop"):
            weekly.track_category_weeks(crashing_warehouse, make_feed_stream(1))
    else:
        weekly.track_category_weeks(warehouse, make_feed_stream(1))
    reopened_warehouse = reopen_warehouse(warehouse)
    monkeypatch.setattr(
        reopened_warehouse, "stream_checkpoint", lambda _: f"{warehouse.root}/_fresh"
    )
    weekly.track_category_weeks(reopened_warehouse, make_feed_stream(1, 2, 3))
    assert values(weekly.read_category_weeks(reopened_warehouse), "record_count") == [
        (3,)
    ]


def test_single_store_batch_touches_one_partition_and_leaves_no_temp_files(
    spark, warehouse, tmp_path, monkeypatch
):
    def spy(table, df):
        partitions_read.append({path.split("/")[-2] for path in df.inputFiles()})
        replace_partitions(table, df)
        partition_versions.append(warehouse.version(table).moved)

    partitions_read = []
    partition_versions = []
    replace_partitions = warehouse.replace_partitions
    monkeypatch.setattr(warehouse, "replace_partitions", spy)
    all_stores_batch = [make_feed_record(n, store_id=f"S{n}") for n in range(30)]
    write_feed_batches(
        tmp_path, [all_stores_batch, [make_feed_record(30, inventory_level=0)]]
    )
    scratch_dir = warehouse.root.rpartition("/")[0]
    entries_before = files.list_names(spark, scratch_dir)
    feed_df = stream_feed(spark, str(tmp_path), files_per_batch=1)
    stock.raise_stockout_alerts(warehouse, feed_df, store_groups=4)

    rewritten = {
        partition
        for partition, _ in partition_versions[1].items()
        - partition_versions[0].items()
    }
    assert (
        len(partition_versions[0]) == 4
        and len(rewritten) == 1
        and partitions_read[1] == rewritten
    )
    assert values(warehouse.read(tables.STOCKOUT_ALERTS), "record_id") == [(30,)]
    assert files.list_names(spark, scratch_dir) == entries_before


def compute_expected_alerts(rows):
    state_by_key = {}
    for row in rows:
        prev_date, prev_status = state_by_key.get(
            (row.store_id, row.product_id), (row.sale_date, None)
        )
        if row.sale_date >= prev_date:
            state_by_key[row.store_id, row.product_id] = (
                row.sale_date,
                row.inventory_status,
            )
            if (row.inventory_status == "Stockout") != (prev_status == "Stockout"):
                yield row.record_id, (
                    "recovered" if prev_status == "Stockout" else "stockout"
                ), prev_status


def test_long_running_job_propagates_failure_and_stops(spark, warehouse, tmp_path):
    write_feed_batches(tmp_path, [[make_feed_record(1)], [make_feed_record(2)]])
    crashing_warehouse = CrashingWarehouse(warehouse, tables.CATEGORY_WEEKS, nth=2)
    feed_df = stream_feed(spark, str(tmp_path), files_per_batch=1)
    with pytest.raises(StreamingQueryException, match="Stop"):
        weekly.track_category_weeks(crashing_warehouse, feed_df, every="1 second")
    assert spark.streams.active == []
    assert values(weekly.read_category_weeks(warehouse), "record_count") == [(1,)]
