"""A demand model that corrects the planners' forecast using history, price, weather and season.

The model is a ridge regression on log sales, evaluated on a holdout of the latest weeks. Holdout
sales are masked before feature engineering to prevent target leakage.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.operators.keyed import null_safe_join, with_group_aggregates
from stockloom.schema import OBSERVATION_KEY, STORE_PRODUCT_KEY
from stockloom.sources.scratch import materialize

HELD_OUT_DAYS = 56

_OUTPUT_COLUMNS = (*OBSERVATION_KEY, "units_sold", "demand_forecast")
# Forecasts below this threshold are placeholders and are treated as missing.
_MIN_FORECAST = 0.5
# Store-product means are smoothed toward the product mean, weighted as this many observations.
_PRIOR_ROWS = {"sales": 0.5, "miss": 8.0}
# Categorical values are free text, so they are hashed into a fixed number of indicator features.
_CATEGORICAL_HASH_BUCKETS = 256
_RIDGE_PENALTY = 1e-4


def _prepare_observations(silver: DataFrame, held_out_days: int) -> DataFrame:
    """Add ``held_out``, log ``sales``, the log forecast (``plan``) and its residual (``miss``).

    ``sales`` and ``miss`` are populated for training rows only.
    """
    units = F.col("units_sold")
    forecast = F.col("demand_forecast").cast("double")
    day = F.unix_date("sale_date")
    is_held_out = day + held_out_days > F.lit(silver.agg(F.max(day)).first()[0])
    log_sales = F.when(~is_held_out & (units >= 0), F.log1p(units))
    log_forecast = F.when(forecast >= _MIN_FORECAST, F.log1p(forecast))
    return silver.withColumns(
        {
            "held_out": is_held_out,
            "sales": log_sales,
            "plan": log_forecast,
            "miss": log_sales - log_forecast,
        }
    )


def _aggregate_pair_history(observations: DataFrame) -> DataFrame:
    """Sum and count non-null sales and residuals per store-product pair, adding product means."""
    pair_stats = observations.groupBy(*STORE_PRODUCT_KEY).agg(
        *(F.zeroifnull(F.sum(name)).alias(f"{name}_sum") for name in _PRIOR_ROWS),
        *(F.count(name).alias(f"{name}_count") for name in _PRIOR_ROWS),
    )
    priors = {
        f"{name}_prior": F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))
        for name in _PRIOR_ROWS
    }
    return with_group_aggregates(pair_stats, ["product_id"], **priors)


def _leave_one_out_mean(name: str, fallback: Column) -> Column:
    """Compute the smoothed store-product mean, excluding the current row as at inference time."""
    prior = F.coalesce(f"{name}_prior", fallback)
    total = F.col(f"{name}_sum") - F.zeroifnull(name)
    count = F.col(f"{name}_count") - F.isnotnull(name).cast("int")
    return (total + prior * _PRIOR_ROWS[name]) / (count + _PRIOR_ROWS[name])


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(F.zeroifnull(value), F.lit(low)), F.lit(high))


def _numeric_features() -> dict[str, Column]:
    mean_sales = _leave_one_out_mean("sales", F.zeroifnull("plan"))
    mean_residual = _leave_one_out_mean("miss", F.lit(0.0))
    forecast_change = F.zeroifnull(F.col("plan") + mean_residual - mean_sales)
    forecast_missing = F.isnull("plan").cast("double")
    promotion = F.col("is_promotion").eqNullSafe(1).cast("double")
    discount = _clamp(F.col("discount") / 100, 0.0, 0.6)
    price_ratio = F.try_divide(F.col("price").cast("double"), "competitor_price")
    return {
        "usual_sales": mean_sales,
        "usual_miss": mean_residual,
        "planned_change": forecast_change,
        "planned_change_if_new": forecast_change / (F.col("sales_count") + 1),
        "promotion": promotion,
        "discount_share": discount,
        "relative_price": _clamp(F.log(price_ratio), -0.5, 0.5),
        "unplanned": forecast_missing,
        "unplanned_promotion": forecast_missing * promotion,
        "unplanned_discount": forecast_missing * discount,
    }


def _categorical_features() -> dict[str, Column]:
    return {
        "category_weather": F.concat_ws("/", "category", "weather_condition"),
        "category_season": F.concat_ws("/", "category", "seasonality"),
    }


def predict_demand(silver: DataFrame, held_out_days: int = HELD_OUT_DAYS) -> DataFrame:
    """Return ``predicted_units`` for the last ``held_out_days`` days, training on all earlier rows.

    With no training data, predictions fall back to the planners' forecast, or zero if it is missing.
    """
    observations = _prepare_observations(silver, held_out_days)
    pair_history = materialize(_aggregate_pair_history(observations))
    numeric_cols = _numeric_features()
    categorical_cols = _categorical_features()
    # The history table grows with the retail chain; a shuffle hash join avoids sorting every row.
    joined = null_safe_join(
        observations, pair_history.hint("shuffle_hash"), STORE_PRODUCT_KEY
    )
    featurized = joined.withColumns(numeric_cols | categorical_cols)

    held_out = featurized.filter("held_out")
    if pair_history.filter("sales_count > 0").isEmpty():
        predictions = held_out.withColumn("prediction", F.col("plan"))
    else:
        stages = [
            FeatureHasher(
                inputCols=list(categorical_cols),
                outputCol="labels",
                numFeatures=_CATEGORICAL_HASH_BUCKETS,
            ),
            VectorAssembler(inputCols=[*numeric_cols, "labels"], outputCol="features"),
            # The default Gaussian family fits in one pass, whereas LinearRegression takes two.
            GeneralizedLinearRegression(labelCol="sales", regParam=_RIDGE_PENALTY),
        ]
        # Materialize first, or fit() runs the upstream shuffles twice, once without column pruning.
        training_data = materialize(
            featurized.filter("sales IS NOT NULL").select(
                "sales", *numeric_cols, *categorical_cols
            )
        )
        predictions = Pipeline(stages=stages).fit(training_data).transform(held_out)
    # The upper bound is slightly above the log of the largest possible unit count.
    units = F.expm1(_clamp(F.col("prediction"), 0.0, 22.0))
    return predictions.select(
        *_OUTPUT_COLUMNS, F.round(units, 2).alias("predicted_units")
    )


def evaluate_demand_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the root mean squared log error (RMSLE) of the model and the planners."""

    def rmsle(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.log1p(prediction_col) - F.log1p("units_sold")) ** 2))

    return predictions.filter("units_sold >= 0 AND demand_forecast >= 0").agg(
        F.count("*").alias("scored_rows"),
        rmsle("predicted_units").alias("model_error"),
        rmsle("demand_forecast").alias("planner_error"),
    )
