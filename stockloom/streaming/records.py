"""Deduplicate feed records on write, regardless of how often or how late they are delivered.

Stateful deduplication would need either a watermark, which misses late duplicates, or unbounded
state. Instead, each batch is anti-joined against the target table. Duplicates have the same
``received_at`` as the original, so the lookup only reads the batch's ``received_week`` partitions.
This also makes replaying a batch after a restart idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom import tables
from stockloom.functions.periods import trunc_to_week
from stockloom.operators.corrections import clean_feed
from stockloom.operators.keyed import filter_to_affected_partitions
from stockloom.rules import DEFAULT_RULES, Rules
from stockloom.sources.warehouse import Table, Warehouse
from stockloom.streaming.runner import run_streams


def _with_received_week(df: DataFrame) -> DataFrame:
    return df.withColumn("received_week", trunc_to_week(F.to_date("received_at")))


def filter_new_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, batch: DataFrame
) -> DataFrame:
    """Return rows whose ``record_id`` is not yet in the table, with ``received_week`` added.

    ``df`` must be derived from ``batch``, which determines the partitions to check.
    """
    if warehouse.has(table):
        batch_weeks_df = _with_received_week(batch)
        existing_df = filter_to_affected_partitions(
            warehouse.read(table), batch_weeks_df, "received_week"
        )
        df = df.join(existing_df, "record_id", "left_anti")
    return _with_received_week(df)


def clean_new_records(
    warehouse: Warehouse, table: Table, batch: DataFrame, rules: Rules
) -> DataFrame:
    """Deduplicate and clean a feed batch, returning the valid records not yet in the table."""
    cleaned_df = clean_feed(batch.dropDuplicates(["record_id"]), rules)
    return filter_new_rows(warehouse, table, cleaned_df, batch)


def append_silver(
    warehouse: Warehouse,
    feed: DataFrame,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> None:
    """Clean a feed stream and append new, valid records to the streamed silver table."""
    table = tables.STREAMED_SILVER

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        warehouse.append(table, clean_new_records(warehouse, table, batch, rules))

    run_streams(
        warehouse, {table.name: feed.writeStream.foreachBatch(process_batch)}, every
    )
