"""Test data builders and assertion helpers."""

import math
from datetime import date, datetime, timedelta
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from stockloom.operators.silver import to_silver
from stockloom.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, FEED_SCHEMA
from stockloom.sources.warehouse import Warehouse

INPUT_TABLES = ("raw_inventory", "landing_lines", "inventory_feed", "slicer_selections")
MONDAY = date(2024, 1, 1)


def week_start(week_offset):
    return MONDAY + timedelta(weeks=week_offset)


def make_observation(**overrides):
    """Build a bronze row as a dict, applying any overrides to the default values."""
    defaults = {
        "obs_date": MONDAY,
        "store_id": "S1",
        "product_id": "P1",
        "category": "Toys",
        "region": "East",
        "inventory_level": 50,
        "units_sold": 50,
        "units_ordered": 20,
        "demand_forecast": 50.0,
        "price": 1.0,
        "discount": 0,
        "weather_condition": "Clear",
        "holiday_promotion": 0,
        "competitor_pricing": 1.0,
        "seasonality": "Winter",
    }
    assert overrides.keys() <= defaults.keys()
    return defaults | overrides


def make_feed_record(record_id, hour=None, **overrides):
    """Build a feed record received ``hour`` hours (default: ``record_id``) after the feed starts."""
    received_at = datetime(2024, 7, 1) + timedelta(
        hours=record_id if hour is None else hour
    )
    return {
        "record_id": record_id,
        "received_at": received_at,
        **make_observation(**overrides),
    }


def make_csv_line(**overrides):
    """Build a CSV export line without quoting or escaping its fields."""
    row = make_observation(**overrides)
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in BRONZE_COLUMNS
    )


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_bronze_df(spark, rows):
    return spark.createDataFrame(make_arrow_table(rows, BRONZE_SCHEMA), BRONZE_SCHEMA)


def make_feed_df(spark, rows):
    return spark.createDataFrame(make_arrow_table(rows, FEED_SCHEMA), FEED_SCHEMA)


def make_silver_df(spark, rows):
    return to_silver(make_bronze_df(spark, rows))


def values(df, *columns):
    """Collect the rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _sort_key(row):
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else values(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def query_duckdb(data_dir, sql):
    """Return a DuckDB relation for a query over the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(sql)


def assert_matches_sql(df, data_dir, sql):
    expected = query_duckdb(data_dir, sql)
    assert df.columns == list(expected.columns)
    assert_same_rows(df, expected.fetchall())


def count_scanned_rows(df):
    """Execute the DataFrame and return each Parquet scan's output row count, excluding subqueries."""

    def iter_scan_counts(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_scan_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_scan_counts(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            yield node.metrics().apply("numOutputRows").value()
        for index in range(node.children().size()):
            yield from iter_scan_counts(node.children().apply(index))

    df.collect()
    return list(iter_scan_counts(df._jdf.queryExecution().executedPlan()))


def reopen_warehouse(warehouse):
    """Return a new ``Warehouse`` over the same tables to simulate a job restart."""
    return Warehouse(
        warehouse.spark, warehouse.root, warehouse.prefix, warehouse.file_format
    )


class Stop(Exception):
    """Raised to simulate a job being killed."""


class CrashingWarehouse(Warehouse):
    """A warehouse that simulates a crash just before or after the nth write to a given table."""

    def __init__(self, warehouse, table, after=False, nth=1):
        super().__init__(warehouse.spark, warehouse.root, warehouse.prefix)
        self._table = table
        self._after = after
        self._writes_left = nth

    def _guarded(self, write_fn, table, *args, **kwargs):
        if table == self._table:
            self._writes_left -= 1
        should_crash = table == self._table and self._writes_left == 0
        if self._after or not should_crash:
            write_fn(table, *args, **kwargs)
        if should_crash:
            raise Stop

    def replace(self, table, *args, **kwargs):
        self._guarded(super().replace, table, *args, **kwargs)

    def replace_partitions(self, table, df):
        self._guarded(super().replace_partitions, table, df)

    def append(self, table, df):
        self._guarded(super().append, table, df)


def count_shuffled_rows(spark, action):
    """Run the action and return the shuffle write record count for each stage."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = filter(
        sc.statusTracker().getStageInfo, {s for j in jobs for s in j.stageIds}
    )
    return [
        jvm_sc.statusStore().lastStageAttempt(s).shuffleWriteRecords()
        for s in stage_ids
    ]
