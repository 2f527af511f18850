"""Exact arithmetic for money and rates. Ties round away from zero; division by zero returns null.

Decimal division in Spark costs about ten times as much as integer division, so per-row formulas
use fixed-point integers, such as hundredths, and convert to decimal at the end.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(10, 2)
# Smallest magnitude that overflows AMOUNT_TYPE after rounding.
AMOUNT_LIMIT = 99_999_999.995
# Means and growth ratios are rounded to this many decimal places before comparison or display.
WORKING_PLACES = 6


def _truncated_quotient(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)


def _round_from_half_units(half_units: Column) -> Column:
    """Convert a truncated count of half units to whole units, rounding half away from zero."""
    return half_units - _truncated_quotient(half_units, F.lit(2))


def to_amount(value: Column) -> Column:
    """Cast a double to a decimal with two places, returning null on NaN or overflow."""
    return value.try_cast(AMOUNT_TYPE)


def to_fixed_point(value: Column, places: int) -> Column:
    """Convert a double to integer units (``places`` 0) or cents (2); null on NaN or overflow."""
    if places == 0:
        # Doubling is exact in binary, so rounding to whole units needs no decimal cast.
        return F.when(
            F.abs(value) < AMOUNT_LIMIT,
            _round_from_half_units((value * 2).cast("long")),
        )
    return (to_amount(value) * 100).cast("long")


def from_fixed_point(value: Column, places: int) -> Column:
    """Convert a fixed-point integer to the decimal ``value * 10**-places``."""
    return value * F.lit(Decimal(1).scaleb(-places))


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two bigints or decimals and return a decimal, rounding only once."""
    half_units = _truncated_quotient(
        numerator * (2 * 10**places), F.nullifzero(denominator)
    )
    return from_fixed_point(_round_from_half_units(half_units), places)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``."""
    return F.try_divide(part.cast("double") * 100, total.cast("double"))


def growth_pct(current: Column, previous: Column) -> Column:
    """Return percentage growth between two decimal totals, to 2 places as in the gold views."""
    ratio = F.round(F.try_divide(current - previous, previous), WORKING_PLACES)
    return F.round(ratio * 100, 2)


def mean_from_totals(
    total: Column, count: Column, places: int = WORKING_PLACES
) -> Column:
    """Compute a rounded decimal mean from a sum and a count."""
    return F.round(F.try_divide(total, count), places)


def exact_mean(value: Column | str, places: int = WORKING_PLACES) -> Column:
    """Aggregate a decimal column to its mean.

    Avoids ``avg``, whose scale depends on the input and which sums low-precision decimals as doubles.
    """
    return mean_from_totals(F.sum(value), F.count(value), places)


def unrounded_mean(value: Column | str) -> Column:
    """Aggregate to a mean as a double, using an exact sum so it is independent of row order."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over rows matching ``condition``; all other rows contribute zero."""
    return F.sum(F.when(condition, value).otherwise(0))
