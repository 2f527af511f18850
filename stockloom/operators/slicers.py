"""Compute measures for a batch of dashboard filter selections in one pass over silver.

Joining each selection to its rows would cost O(selections * rows). Instead, daily running totals
are computed for each requested filter combination, and a selection's result is the total through
its end date minus the total before its start date. This costs O(rows + selections), and even the
most skewed combination has a window partition bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.metrics import pooled_sell_through_rate
from stockloom.operators.keyed import null_safe_join
from stockloom.rules import Status

# A null in any of these columns means that filter is not set.
_FILTER_COLUMNS = ("store_id", "region", "category")
_TOTAL_COLUMNS = (
    "records",
    "stockouts",
    "units",
    "inventory",
    "revenue",
    "records_with_revenue",
)
# Sentinel for open-ended ranges, in days since the Unix epoch. Greater than any valid date.
_OPEN_END = 2**31
# Many users make identical selections, so salt the join key to reduce skew.
_NUM_SALT_BUCKETS = 64


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]


def _expand_with_unfiltered_rows(df: DataFrame, filter_column: str) -> DataFrame:
    """Add a copy of each row with the filter column set to null (unfiltered), unless already null."""
    value = F.col(filter_column)
    filter_values = F.when(value.isNull(), F.array(value)).otherwise(
        F.array(value, F.lit(None))
    )
    return df.withColumn(filter_column, F.explode(filter_values))


def _compute_partial_daily_totals(silver: DataFrame) -> DataFrame:
    """Compute partial daily aggregates for every filter combination that matches at least one row."""
    day = F.unix_date("sale_date").cast("long").alias("day")
    daily_totals = (
        _expand_with_unfiltered_rows(silver, "store_id")
        .groupBy(*_FILTER_COLUMNS, day)
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("inventory_status") == Status.STOCKOUT).alias("stockouts"),
            F.sum("units_sold").alias("units"),
            F.sum("inventory_level").alias("inventory"),
            F.sum("revenue").alias("revenue"),
            F.count("revenue").alias("records_with_revenue"),
        )
    )
    return _expand_with_unfiltered_rows(
        _expand_with_unfiltered_rows(daily_totals, "region"), "category"
    )


def _explode_date_bounds(selections: DataFrame) -> DataFrame:
    """Return two rows per selection: its end date (sign +1) and the day before its start (sign -1)."""
    lower_bound = F.coalesce(
        F.unix_date("date_from").cast("long") - 1, F.lit(-_OPEN_END)
    )
    # Treat a reversed date range as empty.
    upper_bound = F.greatest(
        lower_bound, F.coalesce(F.unix_date("date_to"), F.lit(_OPEN_END))
    )
    signed_bounds = F.stack(
        F.lit(2), upper_bound, F.lit(1), lower_bound, F.lit(-1)
    ).alias("day", "sign")
    salt = F.pmod(F.xxhash64("selection_id"), F.lit(_NUM_SALT_BUCKETS)).alias("salt")
    return selections.select("selection_id", *_FILTER_COLUMNS, salt, signed_bounds)


def slicer_measures(silver: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute row count, stockouts, units, revenue and pooled sell-through for each selection.

    A selection may filter on ``store_id``, ``region``, ``category``, ``date_from`` and ``date_to``;
    null filters are ignored. If no rows match, counts are 0 and the other measures are null.
    """
    bounds = _explode_date_bounds(selections)
    join_keys = [*_FILTER_COLUMNS, "day", "salt"]
    requested_filters = selections.select(*_FILTER_COLUMNS).distinct()
    # Daily totals have a null salt and sort first, so running sums on that day's salted rows include them.
    daily_series = (
        null_safe_join(
            _compute_partial_daily_totals(silver),
            requested_filters,
            _FILTER_COLUMNS,
            "left_semi",
        )
        .unionByName(bounds.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(*_sum_aggregates())
    )
    window = Window.partitionBy(*_FILTER_COLUMNS).orderBy("day", "salt")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = daily_series.withColumns(
        {name: F.sum(name).over(running_window) for name in _TOTAL_COLUMNS}
    )

    selection_totals = (
        null_safe_join(bounds, cumulative.filter("salt IS NOT NULL"), join_keys)
        .withColumns({name: F.col(name) * F.col("sign") for name in _TOTAL_COLUMNS})
        .groupBy("selection_id")
        .agg(*_sum_aggregates())
    )
    units = F.when(F.col("records") > 0, F.col("units"))
    return selection_totals.select(
        "selection_id",
        F.zeroifnull("records").alias("record_count"),
        F.zeroifnull("stockouts").alias("stockout_rows"),
        units.alias("total_units_sold"),
        F.when(F.col("records_with_revenue") > 0, F.col("revenue")).alias(
            "total_revenue"
        ),
        pooled_sell_through_rate(units, F.col("inventory")).alias("sell_through_rate"),
    )
