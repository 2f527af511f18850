"""Full refresh pipeline: exports to bronze, bronze to silver, and silver to the three gold views.

Each step overwrites an entire table, so a run can be safely retried after stopping at any point.
Retrying with the same ``run_id`` skips the tables that run has already written.
"""

import logging
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom import tables
from stockloom.operators import gold
from stockloom.operators.exports import (
    malformed_lines,
    recover_fractional_discounts,
    well_formed_rows,
)
from stockloom.operators.layout import clustered, confirm_rewrite
from stockloom.operators.shapes import union_by_name
from stockloom.operators.silver import get_rejected_rows, to_silver
from stockloom.plans.parallel import run_together
from stockloom.rules import DEFAULT_RULES, Rules
from stockloom.sources.landing import read_export_lines
from stockloom.sources.warehouse import Table, Warehouse, WarehouseError

logger = logging.getLogger(__name__)

_REVENUE_COLUMNS = {
    tables.BRONZE: None,
    tables.SILVER: "revenue",
    tables.STORE_KPI: "total_revenue",
    tables.INVENTORY_EXCEPTIONS: "total_revenue",
    tables.CATEGORY_TRENDS: "weekly_revenue",
}


def _is_written_by_run(warehouse: Warehouse, table: Table, run_id: str | None) -> bool:
    return run_id is not None and warehouse.has(table, run_id)


def load_bronze(
    warehouse: Warehouse, rows: DataFrame, run_id: str | None = None
) -> None:
    """Overwrite the bronze table with rows that are already typed."""
    if not _is_written_by_run(warehouse, tables.BRONZE, run_id):
        warehouse.replace(tables.BRONZE, rows, run_id)


def quarantine_lines(
    warehouse: Warehouse, lines: DataFrame, run_id: str | None = None
) -> None:
    """Overwrite the malformed lines table with the malformed records in ``lines``."""
    if not _is_written_by_run(warehouse, tables.MALFORMED_LINES, run_id):
        warehouse.replace(tables.MALFORMED_LINES, malformed_lines(lines), run_id)


def ingest_lines(
    warehouse: Warehouse, lines: DataFrame, run_id: str | None = None
) -> None:
    """Overwrite bronze from export lines, quarantining malformed lines without failing the load."""
    run_together(
        warehouse.spark,
        partial(load_bronze, warehouse, well_formed_rows(lines), run_id),
        partial(quarantine_lines, warehouse, lines, run_id),
    )


def ingest_exports(
    warehouse: Warehouse, landing_dir: str, run_id: str | None = None
) -> int:
    """Ingest the CSV exports in a directory and return the number of rows loaded."""
    ingest_lines(warehouse, read_export_lines(warehouse.spark, landing_dir), run_id)
    row_count = warehouse.read(tables.BRONZE).count()
    logger.info("loaded %d rows into %s", row_count, warehouse.name(tables.BRONZE))
    return row_count


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Move quarantined lines into bronze if their only error is a discount written as a fraction.

    Returns the appended rows with their ``file_name``. Replay is idempotent, and rerunning it
    completes an interrupted attempt. The rows reach silver the next time it is rebuilt from
    bronze.
    """
    quarantine_version = warehouse.version(tables.MALFORMED_LINES)
    recovered, remaining = recover_fractional_discounts(
        warehouse.read(tables.MALFORMED_LINES)
    )
    if not recovered.isEmpty():
        warehouse.append_once(
            tables.BRONZE,
            recovered.drop("file_name"),
            delivery=quarantine_version.folder,
        )
        warehouse.replace(tables.MALFORMED_LINES, remaining, quarantine_version.tag)
    return recovered


def find_stale_gold_views(warehouse: Warehouse) -> tuple[Table, ...]:
    """Return the gold views that are missing or were not computed from the current silver table."""
    silver_tag = warehouse.version(tables.SILVER).tag
    return tuple(view for view in tables.GOLD if not warehouse.has(view, silver_tag))


def require_current_gold(
    warehouse: Warehouse, views: tuple[Table, ...] = tables.GOLD
) -> None:
    """Raise ``WarehouseError`` if any given gold view is missing or stale, e.g. after a failed job."""
    stale_names = [
        warehouse.name(view)
        for view in find_stale_gold_views(warehouse)
        if view in views
    ]
    if stale_names:
        raise WarehouseError(
            f"finish the refresh first: silver is ahead of {', '.join(stale_names)}"
        )


def replace_silver(
    warehouse: Warehouse,
    rows: DataFrame,
    rules: Rules = DEFAULT_RULES,
    run_id: str | None = None,
) -> None:
    """Overwrite silver with already transformed rows, then refresh the published gold views."""
    if not _is_written_by_run(warehouse, tables.SILVER, run_id):
        warehouse.replace(tables.SILVER, rows, run_id or uuid4().hex)
    publish_gold(
        warehouse, rules, tuple(filter(warehouse.has, find_stale_gold_views(warehouse)))
    )


def build_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    rules: Rules = DEFAULT_RULES,
    run_id: str | None = None,
    cluster: bool = False,
) -> None:
    """Rebuild silver from bronze rows. Clustering adds a shuffle but speeds up filtered reads."""
    silver = to_silver(bronze, rules, arrange=clustered if cluster else None)
    replace_silver(warehouse, silver, rules, run_id)


def quarantine_rows(
    warehouse: Warehouse,
    bronze: DataFrame,
    rules: Rules = DEFAULT_RULES,
    run_id: str | None = None,
) -> None:
    """Overwrite the rejected rows table with the bronze rows that fail silver validation."""
    if not _is_written_by_run(warehouse, tables.REJECTED_ROWS, run_id):
        warehouse.replace(
            tables.REJECTED_ROWS, get_rejected_rows(bronze, rules), run_id
        )


def cluster_silver(warehouse: Warehouse, file_count: int | None = None) -> None:
    """Rewrite silver with a clustered layout, committing the new version only if the audit passes."""
    silver = warehouse.read(tables.SILVER)
    warehouse.replace(
        tables.SILVER,
        clustered(silver, file_count),
        tag=warehouse.version(tables.SILVER).tag,
        audit=partial(confirm_rewrite, silver),
    )


def publish_gold(
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    views: tuple[Table, ...] = tables.GOLD,
) -> None:
    """Compute and publish the given gold views from the stored silver table.

    The views are materialized, so dashboard queries never rescan silver. Each result is written
    with silver's version tag so that stale views can be detected.
    """
    definitions = {
        tables.STORE_KPI: partial(gold.store_kpi, rules=rules),
        tables.INVENTORY_EXCEPTIONS: partial(gold.inventory_exceptions, rules=rules),
        tables.CATEGORY_TRENDS: gold.category_trends,
    }
    silver = warehouse.read(tables.SILVER)
    silver_tag = warehouse.version(tables.SILVER).tag

    def publish_view(view: Table) -> None:
        warehouse.replace(view, definitions[view](silver), silver_tag)

    run_together(warehouse.spark, *(partial(publish_view, view) for view in views))


def rebuild_from_bronze(
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    run_id: str | None = None,
    cluster: bool = True,
) -> None:
    """Rebuild silver, the rejected rows table and gold from the stored bronze table."""
    bronze = warehouse.read(tables.BRONZE)
    run_together(
        warehouse.spark,
        partial(build_silver, warehouse, bronze, rules, run_id, cluster),
        partial(quarantine_rows, warehouse, bronze, rules, run_id),
    )
    publish_gold(warehouse, rules, find_stale_gold_views(warehouse))


def build_layer_report(warehouse: Warehouse) -> DataFrame:
    """Return row count and revenue for bronze, silver and each gold view, read by published name."""

    def summarize_table(table: Table, revenue_column: str | None) -> DataFrame:
        return warehouse.read(table).agg(
            F.lit(table.public_name).alias("object_name"),
            F.lit(table.layer).alias("layer"),
            F.count("*").alias("row_count"),
            (F.sum(revenue_column) if revenue_column else F.lit(None)).alias(
                "total_revenue"
            ),
        )

    return union_by_name(
        summarize_table(table, column) for table, column in _REVENUE_COLUMNS.items()
    )


def summarize_gold_by_region(warehouse: Warehouse) -> DataFrame:
    """Return row count and revenue per region for each gold view, read by published name."""
    return union_by_name(
        warehouse.read(view)
        .groupBy(F.lit(view.public_name).alias("view_name"), "region")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(_REVENUE_COLUMNS[view]).alias("total_revenue"),
        )
        for view in tables.GOLD
    )


def full_refresh(
    warehouse: Warehouse,
    landing_dir: str,
    rules: Rules = DEFAULT_RULES,
    run_id: str | None = None,
    cluster: bool = True,
) -> DataFrame:
    """Rebuild all layers from the CSV exports in a directory and return the layer report."""
    ingest_exports(warehouse, landing_dir, run_id)
    rebuild_from_bronze(warehouse, rules, run_id, cluster)
    return build_layer_report(warehouse)


def reload_layers(
    warehouse: Warehouse,
    bronze: DataFrame,
    rules: Rules = DEFAULT_RULES,
    run_id: str | None = None,
    cluster: bool = True,
) -> DataFrame:
    """Rebuild all layers from typed bronze rows and return the layer report."""
    load_bronze(warehouse, bronze, run_id)
    rebuild_from_bronze(warehouse, rules, run_id, cluster)
    return build_layer_report(warehouse)
