"""Refresh the datasets used by the dashboard's five pages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom import tables
from stockloom.operators import reports
from stockloom.operators.profiling import count_rows
from stockloom.operators.shapes import union_by_name, cast_decimals_to_double
from stockloom.plans.parallel import run_together
from stockloom.plans.refresh import require_current_gold
from stockloom.sources.warehouse import Table, Warehouse

# Dataset name -> (report function, source table).
DATASETS = {
    "executive_summary": (reports.executive_summary, tables.STORE_KPI),
    "revenue_by_region": (reports.revenue_by_region, tables.STORE_KPI),
    "store_ranking": (reports.store_ranking, tables.STORE_KPI),
    "store_scatter": (reports.store_scatter, tables.STORE_KPI),
    "exception_worklist": (reports.exception_worklist, tables.INVENTORY_EXCEPTIONS),
    "store_allocation_ranking": (
        reports.store_allocation_ranking,
        tables.INVENTORY_EXCEPTIONS,
    ),
    "category_week_heatmap": (reports.category_week_heatmap, tables.CATEGORY_TRENDS),
    "promo_lift": (reports.promo_lift, tables.SILVER),
    "category_momentum": (reports.category_momentum, tables.CATEGORY_TRENDS),
    "declining_stores": (reports.declining_stores, tables.STORE_KPI),
}


def get_dataset_table(name: str) -> Table:
    """Return the table that backs the named dashboard dataset."""
    return Table("dashboard", name)


def refresh_dashboard(source: Warehouse, target: Warehouse) -> DataFrame:
    """Overwrite every dataset in ``target`` and return the row count of each written table.

    To keep the pages consistent, nothing is written unless all three gold views in ``source``
    were computed from its current silver table. ``source`` and ``target`` may be the same warehouse.
    """
    require_current_gold(source)
    silver_tag = source.version(tables.SILVER).tag
    inputs = {table: source.read(table) for table in (tables.SILVER, *tables.GOLD)}

    def write_dataset(name: str) -> None:
        report_fn, table = DATASETS[name]
        target.replace(
            get_dataset_table(name),
            cast_decimals_to_double(report_fn(inputs[table])),
            silver_tag,
        )

    def count_dataset_rows(name: str) -> DataFrame:
        dataset = target.read(get_dataset_table(name))
        return count_rows(dataset).select(F.lit(name).alias("dataset"), "row_count")

    run_together(target.spark, *(partial(write_dataset, name) for name in DATASETS))
    return union_by_name(map(count_dataset_rows, DATASETS))
