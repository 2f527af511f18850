"""Track live stock positions per store and product, and emit stockout and recovery alerts.

Each job keeps its state in a table rather than in per-key streaming state, so a batch can be
aggregated and sorted across many tasks even when it is heavily skewed towards one key.
A store uploads its records together, so the tables are partitioned by store group, and each batch
reads and overwrites only the affected partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom import tables
from stockloom.operators.corrections import clean_feed
from stockloom.operators.keyed import (
    filter_to_affected_partitions,
    get_latest_per_key,
    prefilter_by_key,
)
from stockloom.operators.ordered import with_preceding_maxima
from stockloom.operators.silver import filter_complete_keys
from stockloom.rules import DEFAULT_RULES, Rules, Status
from stockloom.schema import STORE_PRODUCT_KEY, RECEIPT_ORDER
from stockloom.sources.scratch import materialize, scratch_scope
from stockloom.sources.warehouse import Table, Warehouse
from stockloom.streaming.records import filter_new_rows
from stockloom.streaming.runner import run_streams

# The latest sale date takes precedence; ties go to the last record received.
_RECENCY_ORDER = ("sale_date", *RECEIPT_ORDER)
_METRIC_COLUMNS = (
    "inventory_level",
    "units_sold",
    "units_ordered",
    "sell_through_rate",
    "days_of_supply",
)

NUM_STORE_GROUPS = 8


def read_live_positions(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by ``track_positions``, with one row per store and product."""
    return warehouse.read(tables.STOCK_POSITIONS).drop("store_group")


def _with_store_group(
    warehouse: Warehouse, table: Table, stream_df: DataFrame, num_groups: int
) -> DataFrame:
    """Add the ``store_group`` partition column by hashing ``store_id``.

    If the table does not exist, create it empty and save the group count in its tag for later runs.
    """
    is_new_table = not warehouse.has(table)
    num_groups = num_groups if is_new_table else int(warehouse.version(table).tag)
    with_group_df = stream_df.withColumn(
        "store_group", F.pmod(F.hash("store_id"), F.lit(num_groups))
    )
    if is_new_table:
        empty_df = warehouse.spark.range(0).select(
            *(
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in with_group_df.schema
            )
        )
        warehouse.replace(table, empty_df, tag=str(num_groups))
    return with_group_df


def _upsert_positions(
    warehouse: Warehouse, table: Table, existing_df: DataFrame, updates_df: DataFrame
) -> None:
    """Overwrite the affected partitions with the latest record per key. The upsert is idempotent."""
    warehouse.replace_partitions(
        table,
        get_latest_per_key(
            existing_df.unionByName(updates_df), STORE_PRODUCT_KEY, _RECENCY_ORDER
        ),
    )


def track_positions(
    warehouse: Warehouse,
    feed: DataFrame,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
    store_groups: int = NUM_STORE_GROUPS,
) -> None:
    """Upsert the latest valid record per store and product. Records may arrive out of order.

    ``store_groups`` only applies on the first run. Use about one group per million positions.
    """
    table = tables.STOCK_POSITIONS

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        existing_df = filter_to_affected_partitions(
            warehouse.read(table), batch, "store_group"
        )
        _upsert_positions(warehouse, table, existing_df, batch)

    valid_df = filter_complete_keys(clean_feed(feed, rules))
    stream_df = valid_df.select(
        *STORE_PRODUCT_KEY, *_RECENCY_ORDER, *_METRIC_COLUMNS, "inventory_status"
    )
    writer = _with_store_group(warehouse, table, stream_df, store_groups).writeStream
    run_streams(warehouse, {table.name: writer.foreachBatch(process_batch)}, every)


def detect_stockout_changes(updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return stockout and recovery transitions per store and product, evaluated in receipt order.

    ``existing_df`` holds each key's position before the updates. Each update is compared with the
    latest preceding position and applies only if it is more recent. This skips both duplicates
    and late-arriving records for earlier sale dates.
    """
    position = F.struct(*_RECENCY_ORDER, "inventory_status")
    previous = F.col("previous")
    # Duplicates do not affect the result, but share a sort key and cannot be split across tasks.
    combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
        updates_df.distinct().withColumn("is_new", F.lit(True))
    )
    with_previous_df = with_preceding_maxima(
        combined_df, STORE_PRODUCT_KEY, ["is_new", *RECEIPT_ORDER], previous=position
    )

    is_newer = F.col("is_new") & (previous.isNull() | (position > previous))
    is_stockout = F.col("inventory_status") == Status.STOCKOUT
    was_stockout = previous["inventory_status"].eqNullSafe(Status.STOCKOUT)
    return with_previous_df.filter(is_newer & (is_stockout != was_stockout)).select(
        "record_id",
        *STORE_PRODUCT_KEY,
        "sale_date",
        F.when(is_stockout, "stockout").otherwise("recovered").alias("alert"),
        previous["inventory_status"].alias("previous_status"),
        "inventory_status",
        "received_at",
    )


def raise_stockout_alerts(
    warehouse: Warehouse,
    feed: DataFrame,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
    store_groups: int = NUM_STORE_GROUPS,
) -> None:
    """Run ``detect_stockout_changes`` on a feed stream and append each alert exactly once.

    New records must arrive in receipt order; duplicates may arrive at any time. See
    ``track_positions`` for ``store_groups``.
    """
    alerts_table = tables.STOCKOUT_ALERTS
    positions_table = tables.ALERTED_POSITIONS

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        existing_df = filter_to_affected_partitions(
            warehouse.read(positions_table), batch, "store_group"
        )
        # Write alerts first: until positions are updated, a replayed batch yields the same alerts.
        with scratch_scope():
            alerts_df = detect_stockout_changes(
                batch,
                materialize(prefilter_by_key(existing_df, batch, STORE_PRODUCT_KEY)),
            )
            warehouse.append(
                alerts_table,
                filter_new_rows(warehouse, alerts_table, alerts_df, batch=batch),
            )
        _upsert_positions(warehouse, positions_table, existing_df, batch)

    stream_df = filter_complete_keys(clean_feed(feed, rules)).select(
        *STORE_PRODUCT_KEY, *_RECENCY_ORDER, "inventory_status"
    )
    writer = _with_store_group(
        warehouse, positions_table, stream_df, store_groups
    ).writeStream
    run_streams(
        warehouse, {alerts_table.name: writer.foreachBatch(process_batch)}, every
    )
