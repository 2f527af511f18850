"""Effects of promotion, discount depth and competitor-relative price on category sales."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import and_, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.operators.silver import filter_complete_keys
from stockloom.schema import STORE_PRODUCT_KEY

# Each regressor is named after its coefficient.
_REGRESSORS = ("promo_effect", "discount_effect", "price_elasticity")
_RESPONSE = "log_units"

# Minimum degrees of freedom after fitting one intercept per store-product pair.
MIN_RESIDUAL_DOF = 30
# Relative thresholds below which a regressor's within-pair variation, or the linear independence
# of the regressors, is indistinguishable from rounding error.
_MIN_VARIATION = 1e-24
_MIN_INDEPENDENCE = 1e-11


def _moment_name(first: str, second: str) -> str:
    return "_by_".join(sorted((first, second)))


def _determinant(columns: Sequence[str]) -> Column:
    """Return the determinant of the 3x3 moment matrix between the regressors and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [F.col(_moment_name(row, column)) for column in columns] for row in _REGRESSORS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _within_pair_moments(silver: DataFrame) -> DataFrame:
    """Sum the variables' cross products per category, demeaned within each store-product pair."""
    valid_rows = filter_complete_keys(silver).filter(
        "units_sold > 0 AND inventory_level > 0 AND competitor_price > 0"
        " AND is_promotion IN (0, 1) AND discount IS NOT NULL"
    )
    variables = valid_rows.select(
        "category",
        *STORE_PRODUCT_KEY,
        F.col("is_promotion").cast("double").alias("promo_effect"),
        (F.col("discount") / 100).alias("discount_effect"),
        F.log(F.col("price").cast("double") / F.col("competitor_price")).alias(
            "price_elasticity"
        ),
        F.log("units_sold").alias(_RESPONSE),
    )
    cross_terms = [*combinations_with_replacement(_REGRESSORS, 2)]
    cross_terms += [(name, _RESPONSE) for name in _REGRESSORS]
    moments = {
        _moment_name(x, y): F.covar_pop(x, y) * F.count("*") for x, y in cross_terms
    }
    squares = {
        f"{name}_squared": F.sum(F.col(name) * F.col(name)) for name in _REGRESSORS
    }
    sums = {"record_count": F.count("*"), **moments, **squares}
    pair_moments = variables.groupBy("category", *STORE_PRODUCT_KEY).agg(
        *(s.alias(name) for name, s in sums.items())
    )
    return pair_moments.groupBy("category").agg(
        F.count("*").alias("pair_count"), *(F.sum(name).alias(name) for name in sums)
    )


def promo_price_response(silver: DataFrame) -> DataFrame:
    """Regress log sales on promotion, discount and log relative price for each category.

    Each store-product pair has a fixed effect, so only within-pair variation is used. Rows without
    sales or stock carry little information about demand and are excluded. The least squares fit is
    one aggregation followed by Cramer's rule. Coefficients are null if there are too few rows or
    the solution is not unique.
    """
    variations = [F.col(_moment_name(name, name)) for name in _REGRESSORS]
    all_regressors_vary = reduce(
        and_,
        (
            variation > F.col(f"{name}_squared") * _MIN_VARIATION
            for name, variation in zip(_REGRESSORS, variations)
        ),
    )
    determinant = _determinant(_REGRESSORS)
    is_full_rank = determinant > reduce(mul, variations) * _MIN_INDEPENDENCE
    has_enough_rows = F.col("record_count") - F.col("pair_count") >= MIN_RESIDUAL_DOF

    def solve_coefficient(name: str) -> Column:
        numerator = _determinant(
            [_RESPONSE if other == name else other for other in _REGRESSORS]
        )
        solution = F.try_divide(numerator, determinant)
        return F.when(
            has_enough_rows & all_regressors_vary & is_full_rank, solution
        ).alias(name)

    return _within_pair_moments(silver).select(
        "category", "record_count", "pair_count", *map(solve_coefficient, _REGRESSORS)
    )
