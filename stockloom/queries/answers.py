"""Top-N rankings and answers to planners' recurring questions, for the latest period in the data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.functions.periods import latest_months, latest_weeks
from stockloom.operators import gold, questions
from stockloom.operators.shapes import union_by_name
from stockloom.plans.questions import answer_question
from stockloom.plans.refresh import publish_gold
from stockloom.queries.common import (
    exceptions_of,
    kpi_of,
    returns_doubles,
    silver_of,
    trends_of,
    create_silver_warehouse,
)

# Recurring question name -> (dimension column, primary metric column).
_HEADLINE_COLUMNS = {
    "lowest_sell_through_stores": ("store_id", "avg_sell_through"),
    "declining_categories": ("category", "growth_pct"),
    "overstock_stores": ("store_id", "overstock_count"),
    "top_allocation_stores": ("store_id", "avg_priority_score"),
    "actual_vs_forecast_by_category": ("category", "actual_vs_forecast_pct"),
    "regions_by_days_of_supply": ("region", "avg_days_of_supply"),
}
_REQUESTS = {1: {}, 2: {"as_of": date(2023, 12, 15), "n": 25}}


@returns_doubles
def top_store_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten store-months that earned most, with all their KPIs."""
    return questions.top_store_months(kpi_of(spark, data_dir))


@returns_doubles
def top_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen inventory exceptions with the highest allocation priority."""
    return questions.top_exceptions(exceptions_of(spark, data_dir))


@returns_doubles
def top_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten category trend rows with the highest revenue growth."""
    return questions.top_category_growth(trends_of(spark, data_dir))


@returns_doubles
def lowest_sell_through_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stores with the lowest sell-through in the latest month."""
    latest_month = latest_months(silver_of(spark, data_dir), "sale_date")
    return questions.lowest_sell_through_stores(gold.store_kpi(latest_month))


@returns_doubles
def top_allocation_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stores with the highest mean allocation priority."""
    return questions.top_allocation_stores(exceptions_of(spark, data_dir))


@returns_doubles
def declining_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories whose revenue fell week over week in the latest week."""
    latest_two_weeks = latest_weeks(silver_of(spark, data_dir), "sale_date", 2)
    return questions.declining_categories(gold.category_trends(latest_two_weeks))


@returns_doubles
def actual_vs_forecast_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units sold with the forecast for each category."""
    return questions.actual_vs_forecast_by_category(trends_of(spark, data_dir))


def overstock_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores with overstock risk in the latest month."""
    return questions.overstock_stores(silver_of(spark, data_dir))


def regions_by_days_of_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by mean days of supply, highest first."""
    return questions.regions_by_days_of_supply(kpi_of(spark, data_dir))


def published_gold_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six recurring questions on a published warehouse, for the latest period and 2023-12-15."""
    warehouse = create_silver_warehouse(spark, data_dir)
    publish_gold(warehouse)

    def summarize_answer(request_no: int, question: str) -> DataFrame:
        answer = answer_question(warehouse, question, **_REQUESTS[request_no])
        dimension_column, metric_column = _HEADLINE_COLUMNS[question]
        position = (
            F.col("position")
            if "position" in answer.columns
            else F.lit(None).cast("int")
        )
        return answer.select(
            F.lit(request_no).alias("request_no"),
            F.lit(question).alias("question"),
            F.col(dimension_column).alias("subject"),
            position.alias("position"),
            F.col(metric_column).cast("double").alias("value"),
        )

    return union_by_name(
        summarize_answer(number, name)
        for number in _REQUESTS
        for name in _HEADLINE_COLUMNS
    )
