"""Incrementally aggregate weekly category totals, assigning late records to their sales week."""

from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom import tables
from stockloom.functions.arithmetic import mean_from_totals
from stockloom.functions.metrics import pooled_variance_pct
from stockloom.functions.periods import trunc_to_week
from stockloom.operators.gold import TREND_GRAIN, weekly_sums
from stockloom.rules import DEFAULT_RULES, Rules
from stockloom.sources.warehouse import Warehouse
from stockloom.streaming.records import filter_new_rows, clean_new_records
from stockloom.streaming.runner import run_streams

_STAGED_COLUMNS = (
    "record_id",
    "received_at",
    "sale_date",
    "category",
    "region",
    "seasonality",
    "units_sold",
    "demand_forecast",
    "is_promotion",
    "revenue",
    "sell_through_rate",
)


def _sum_aggregates() -> dict[str, Column]:
    """Return additive aggregates, so a batch can be merged without rereading earlier records."""
    return {
        "record_count": F.count("*"),
        "sell_through_total": F.sum("sell_through_rate"),
        "sell_through_count": F.count("sell_through_rate"),
        **weekly_sums(),
    }


def _add_to_totals(warehouse: Warehouse, staged_df: DataFrame, tag: str) -> None:
    aggregates = _sum_aggregates()
    batch_groups = staged_df.withColumn(
        "sales_week", trunc_to_week("sale_date")
    ).groupBy(*TREND_GRAIN)
    totals_df = batch_groups.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    if warehouse.has(tables.CATEGORY_WEEKS):
        combined_groups = totals_df.unionByName(
            warehouse.read(tables.CATEGORY_WEEKS)
        ).groupBy(*TREND_GRAIN)
        dtypes = dict(totals_df.dtypes)
        totals_df = combined_groups.agg(
            *(F.sum(name).cast(dtypes[name]).alias(name) for name in aggregates)
        )
    warehouse.replace(tables.CATEGORY_WEEKS, totals_df, tag)


def _commit_staged_batch(warehouse: Warehouse) -> None:
    """Merge the staged batch into the totals and record its IDs, skipping work already committed."""
    tag = warehouse.version(tables.STAGED_BATCH).tag
    staged_df = warehouse.read(tables.STAGED_BATCH)
    if not warehouse.has(tables.CATEGORY_WEEKS, tag):
        _add_to_totals(warehouse, staged_df, tag)
    new_records_df = filter_new_rows(
        warehouse, tables.COUNTED_RECORDS, staged_df, batch=staged_df
    )
    warehouse.append(
        tables.COUNTED_RECORDS, new_records_df.select("record_id", "received_week")
    )


def _process_batch(
    warehouse: Warehouse, rules: Rules, batch: DataFrame, _batch_id: int
) -> None:
    """Stage the batch's new records under a unique tag, then commit them to the totals.

    This does not rely on Spark's batch IDs, so the job can also restart with a fresh checkpoint.
    """
    new_records_df = clean_new_records(warehouse, tables.COUNTED_RECORDS, batch, rules)
    warehouse.replace(
        tables.STAGED_BATCH, new_records_df.select(*_STAGED_COLUMNS), tag=uuid4().hex
    )
    _commit_staged_batch(warehouse)


def track_category_weeks(
    warehouse: Warehouse,
    feed: DataFrame,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> None:
    """Add each valid feed record to its weekly totals exactly once.

    Corrections count as additional rows.
    """
    if warehouse.has(tables.STAGED_BATCH):
        _commit_staged_batch(warehouse)
    writer = feed.writeStream.foreachBatch(partial(_process_batch, warehouse, rules))
    run_streams(warehouse, {tables.CATEGORY_WEEKS.name: writer}, every)


def read_category_weeks(warehouse: Warehouse) -> DataFrame:
    """Read the weekly totals and derive rates using the gold category trend definitions."""
    avg_sell_through = mean_from_totals(
        F.col("sell_through_total"), F.col("sell_through_count")
    )
    variance_pct = pooled_variance_pct(
        F.col("weekly_units_sold"), F.col("weekly_demand_forecast")
    )
    return warehouse.read(tables.CATEGORY_WEEKS).select(
        *TREND_GRAIN,
        "record_count",
        "weekly_revenue",
        "weekly_units_sold",
        "weekly_demand_forecast",
        F.round(avg_sell_through, 2).alias("avg_sell_through"),
        "promo_units",
        "non_promo_units",
        variance_pct.alias("actual_vs_forecast_pct"),
    )
