"""Logistic regression model for the probability of a stockout next week.

Each example is one store, product and week. To avoid data leakage, features use only that week and
earlier ones, and training uses only examples whose label was known before the scoring period.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.periods import resolve_as_of_date, trunc_to_week
from stockloom.operators.ordered import with_preceding_sums
from stockloom.operators.silver import filter_complete_keys
from stockloom.rules import Status
from stockloom.schema import STORE_PRODUCT_KEY
from stockloom.sources.scratch import materialize

SCORED_WEEKS = 9
# The fit usually converges within sixty iterations.
MAX_ITERATIONS = 1000

_RIDGE_PENALTY = 1e-4
# Floating-point sums vary slightly between runs, so coefficients are rounded for determinism.
_COEFFICIENT_PLACES = 5


def _build_weekly_examples(silver: DataFrame) -> DataFrame:
    """Build one row per store, product and week, with historical features and the label.

    Duplicate records do not affect the result. Records are aggregated by week first, so each window
    partition is bounded by the number of weeks.
    """

    def clip_at_zero(value: Column) -> Column:
        return F.greatest(value.cast("double"), F.lit(0.0))

    weekly = (
        filter_complete_keys(silver)
        .groupBy(*STORE_PRODUCT_KEY, trunc_to_week("sale_date").alias("sales_week"))
        .agg(
            F.bool_or(F.col("inventory_status") == Status.STOCKOUT).alias("out_now"),
            clip_at_zero(F.min("inventory_level")).alias("stock"),
            clip_at_zero(F.max("units_sold")).alias("sold"),
            clip_at_zero(F.max("units_ordered")).alias("ordered"),
        )
    )
    window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("sales_week")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    has_next_week = F.lead("sales_week").over(window) == F.date_add("sales_week", 7)
    return weekly.withColumns(
        {
            "out_next_week": F.when(has_next_week, F.lead("out_now").over(window)),
            "out_before": F.lag("out_now", 1, False).over(window),
            "weeks_seen": F.count("*").over(cumulative_window),
            "weeks_out": F.sum(F.col("out_now").cast("int")).over(cumulative_window),
            "usual_sold": F.avg("sold").over(cumulative_window),
            "usual_stock": F.avg("stock").over(cumulative_window),
        }
    )


def _build_features() -> list[Column]:
    def log_ratio_to_avg_sales(units: Column) -> Column:
        return F.log((units + 1) / (F.col("usual_sold") + 1))

    stockout = F.col("out_now").cast("double")
    prev_stockout = F.col("out_before").cast("double")
    stockout_rate = (F.col("weeks_out") + 0.25) / (F.col("weeks_seen") + 4)
    return [
        stockout,
        prev_stockout,
        stockout * prev_stockout,
        stockout * (F.col("sold") == 0).cast("double"),
        stockout * (F.col("ordered") == 0).cast("double"),
        stockout_rate,
        F.log(stockout_rate),
        log_ratio_to_avg_sales(F.col("stock")),
        log_ratio_to_avg_sales(F.col("stock") + F.col("ordered")),
        log_ratio_to_avg_sales(F.col("ordered")),
        log_ratio_to_avg_sales(F.col("sold")),
        log_ratio_to_avg_sales(F.col("usual_stock")),
        F.log1p("usual_sold"),
    ]


def _fit_risk_model(training: DataFrame, max_iterations: int) -> Column:
    """Fit the model to convergence and return the predicted probability as a column expression."""
    example_count, stockout_count = training.agg(
        F.count("*"), F.count_if("out_next_week")
    ).first()
    if stockout_count in (0, example_count):
        # A classifier needs both classes, so fall back to the Laplace-smoothed stockout rate.
        return F.lit((stockout_count + 1) / (example_count + 2))
    features = _build_features()
    examples = training.select(
        F.col("out_next_week").cast("double").alias("label"),
        array_to_vector(F.array(*features)).alias("features"),
    )
    model = LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=max_iterations).fit(
        examples
    )
    if model.summary.totalIterations >= max_iterations:
        raise RuntimeError(
            f"the stockout model did not converge in {max_iterations} iterations"
        )
    weights = model.coefficients.toArray().round(_COEFFICIENT_PLACES).tolist()
    terms = (feature * weight for feature, weight in zip(features, weights))
    return 1 / (1 + F.exp(-sum(terms, round(model.intercept, _COEFFICIENT_PLACES))))


def predict_stockouts(
    silver: DataFrame,
    scored_weeks: int = SCORED_WEEKS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict next week's stockout ``risk`` for each example in the last ``scored_weeks`` weeks.

    ``out_next_week`` is the observed outcome, or null if that week has no record. Raises
    ``RuntimeError`` if the fit does not converge within ``max_iterations``.
    """
    cutoff = F.date_sub(
        trunc_to_week(resolve_as_of_date(silver, "sale_date")), 7 * (scored_weeks - 1)
    )
    days_to_cutoff = F.datediff(cutoff, "sales_week")
    examples = materialize(
        _build_weekly_examples(silver).withColumn("days_early", days_to_cutoff)
    )
    risk = _fit_risk_model(
        examples.filter("days_early > 7 AND out_next_week IS NOT NULL"), max_iterations
    )
    return examples.filter("days_early <= 0").select(
        *STORE_PRODUCT_KEY, "sales_week", "out_now", "out_next_week", risk.alias("risk")
    )


def evaluate_stockout_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC of the model and of the baseline.

    The baseline predicts that this week's stockout status persists. Ties get half credit.
    """
    labelled_scores = predictions.filter("out_next_week IS NOT NULL").selectExpr(
        "out_next_week",
        "stack(2, 'model', risk, 'baseline', double(out_now)) AS (scorer, score)",
    )
    label = F.col("out_next_week")
    score_counts = labelled_scores.groupBy("scorer", "score").agg(
        F.count_if(label).alias("out"), F.count_if(~label).alias("stocked")
    )
    ranked = with_preceding_sums(
        score_counts, ["scorer"], ["score"], stocked_below="stocked"
    )
    u_statistic = F.sum(F.col("out") * (F.col("stocked_below") + F.col("stocked") / 2))
    auc_by_scorer = ranked.groupBy("scorer").agg(
        (F.sum("out") + F.sum("stocked")).alias("rows"),
        F.try_divide(u_statistic, F.sum("out").cast("double") * F.sum("stocked")).alias(
            "area"
        ),
    )
    return auc_by_scorer.agg(
        F.zeroifnull(F.max("rows")).alias("scored_rows"),
        *(
            F.max(F.when(F.col("scorer") == scorer, F.col("area"))).alias(
                f"{scorer}_auc"
            )
            for scorer in ("model", "baseline")
        ),
    )
