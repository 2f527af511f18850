"""Top-N and running aggregates that avoid shuffling an entire group into a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockloom.operators.keyed import null_safe_join
from stockloom.sources.scratch import materialize


def get_top_n_rows(df: DataFrame, n: int, *order_cols: Column | str) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based ``position`` column.

    Each task keeps its local top ``n``, and the window runs only over the final ``n`` rows.
    """
    position = F.row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(n).withColumn("position", position)


def _preceding_rows_window(
    group_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    values: Mapping[str, Column | str],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate each value over the preceding rows in its group, in two stages.

    Range partitioning splits the ordered rows into evenly sized partitions, so a large group spans
    many of them. One window runs within each partition, and a second over the partition totals
    supplies the carry-over from earlier partitions. The partitioned data is materialized because
    both windows must see the same partition boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    partition_key = [*group_cols, "slice"]
    totals = partitioned.groupBy(*partition_key).agg(
        *(aggregate(v).alias(name) for name, v in values.items())
    )
    carryover_window = _preceding_rows_window(group_cols, ["slice"])
    carryover = totals.select(
        *partition_key,
        *(aggregate(name).over(carryover_window).alias(name) for name in values)
    ).dropna(how="all", subset=list(values))

    local_window = _preceding_rows_window(partition_key, order_cols)
    running_aggregates = {
        name: combine(F.col(name), aggregate(value).over(local_window))
        for name, value in values.items()
    }
    # Safe to broadcast: only a partition's first group can carry over, so at most one row each.
    joined = null_safe_join(partitioned, F.broadcast(carryover), partition_key, "left")
    return joined.withColumns(running_aggregates).drop("slice")


def with_preceding_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **values: Column | str
) -> DataFrame:
    """Add one column per keyword with the sum over the group's preceding rows, or 0 if none."""

    def null_safe_add(carryover: Column, local_sum: Column) -> Column:
        return F.coalesce(carryover, F.lit(0)) + F.coalesce(local_sum, F.lit(0))

    return _with_running_aggregates(
        df, group_cols, order_cols, values, F.sum, null_safe_add
    )


def with_preceding_maxima(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **values: Column | str
) -> DataFrame:
    """Add one column per keyword with the max over the group's preceding rows, or null if none."""
    return _with_running_aggregates(
        df, group_cols, order_cols, values, F.max, F.greatest
    )
