"""Streaming ingestion of CSV exports into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom import tables
from stockloom.operators.exports import malformed_lines, well_formed_rows
from stockloom.sources.warehouse import Warehouse
from stockloom.streaming.runner import run_streams


def load_exports(
    warehouse: Warehouse, lines_df: DataFrame, trigger_interval: str | None = None
) -> None:
    """Append valid export lines to the streamed bronze table and quarantine malformed lines.

    Spark's file source and sink both keep metadata logs, so each export is loaded exactly once.
    """
    outputs = {
        tables.STREAMED_BRONZE: well_formed_rows(lines_df, "file_name"),
        tables.STREAMED_MALFORMED_LINES: malformed_lines(lines_df),
    }
    writers = {
        table.name: df.writeStream.format(warehouse.file_format).option(
            "path", warehouse.sink_folder(table, df.schema)
        )
        for table, df in outputs.items()
    }
    run_streams(warehouse, writers, trigger_interval)
    for table in outputs:
        warehouse.spark.catalog.refreshTable(warehouse.name(table))


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Summarize rows loaded and quarantined by ``load_exports`` for each export with data lines."""
    loaded_df = warehouse.read(tables.STREAMED_BRONZE)
    malformed_df = warehouse.read(tables.STREAMED_MALFORMED_LINES)
    return (
        loaded_df.unionByName(malformed_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if(F.isnull("reason")).alias("rows_loaded"),
            F.count("reason").alias("rows_malformed"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.sum("units_sold").alias("total_units_sold"),
        )
    )
