"""Calendar period helpers. All use dates, so results are independent of the session time zone."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trunc_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def trunc_to_week(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def season_end(date_col: Column) -> Column:
    """Return the first February, May, August or November month-end on or after the date."""
    return F.last_day(F.add_months(date_col, F.pmod(2 - F.month(date_col), F.lit(3))))


def resolve_as_of_date(
    rows: DataFrame,
    column: str,
    as_of: date | None = None,
    shift: Callable[[Column], Column] = lambda day: day,
) -> Column:
    """Return ``as_of`` if given, else the latest date in the data. Never uses the system clock.

    ``shift`` is applied inside the subquery because only a bare subquery is pushed down to a file
    scan. Spark merges two subqueries over the same rows into one that cannot be pushed down.
    """
    return (
        rows.agg(shift(F.max(column))).scalar()
        if as_of is None
        else shift(F.lit(as_of))
    )


def latest_months(
    rows: DataFrame, column: str, count: int = 1, as_of: date | None = None
) -> DataFrame:
    """Filter to ``count`` full months ending with the as-of month, using predicate pushdown."""
    start_date = resolve_as_of_date(
        rows, column, as_of, lambda day: F.add_months(trunc_to_month(day), 1 - count)
    )
    recent_df = rows.filter(F.col(column) >= start_date)
    return (
        recent_df
        if as_of is None
        else recent_df.filter(F.col(column) <= F.last_day(F.lit(as_of)))
    )


def latest_weeks(
    rows: DataFrame, column: str, count: int = 1, as_of: date | None = None
) -> DataFrame:
    """Filter to ``count`` full weeks ending with the as-of week, using predicate pushdown."""
    start_date = resolve_as_of_date(
        rows, column, as_of, lambda day: F.date_sub(trunc_to_week(day), 7 * (count - 1))
    )
    recent_df = rows.filter(F.col(column) >= start_date)
    return (
        recent_df
        if as_of is None
        else recent_df.filter(F.col(column) < F.date_add(start_date, 7 * count))
    )
