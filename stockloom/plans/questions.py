"""Read-only queries that answer planners' questions from a published warehouse."""

import inspect
from datetime import date

from pyspark.sql import DataFrame

from stockloom import tables
from stockloom.operators import questions, reports
from stockloom.plans.refresh import require_current_gold
from stockloom.sources.warehouse import Warehouse

# Question name -> (operator function, source table).
QUESTIONS = {
    "lowest_sell_through_stores": (
        questions.lowest_sell_through_stores,
        tables.STORE_KPI,
    ),
    "declining_categories": (questions.declining_categories, tables.CATEGORY_TRENDS),
    "overstock_stores": (questions.overstock_stores, tables.SILVER),
    "top_allocation_stores": (
        questions.top_allocation_stores,
        tables.INVENTORY_EXCEPTIONS,
    ),
    "actual_vs_forecast_by_category": (
        questions.actual_vs_forecast_by_category,
        tables.CATEGORY_TRENDS,
    ),
    "regions_by_days_of_supply": (
        questions.regions_by_days_of_supply,
        tables.STORE_KPI,
    ),
    "declining_stores": (reports.declining_stores, tables.STORE_KPI),
    "top_store_months": (questions.top_store_months, tables.STORE_KPI),
    "top_exceptions": (questions.top_exceptions, tables.INVENTORY_EXCEPTIONS),
    "top_category_growth": (questions.top_category_growth, tables.CATEGORY_TRENDS),
}


def answer_question(
    warehouse: Warehouse, question: str, as_of: date | None = None, n: int | None = None
) -> DataFrame:
    """Answer one of ``QUESTIONS``, or raise if the gold view it reads is stale.

    ``as_of`` selects the month or week for single-period questions, and ``n`` limits ranked
    results. Each is ignored if the question's operator does not accept it.
    """
    operator_fn, table = QUESTIONS[question]
    require_current_gold(warehouse, (table,))
    accepted_params = inspect.signature(operator_fn).parameters
    provided_args = {"as_of": as_of, "n": n}.items()
    kwargs = {
        name: value
        for name, value in provided_args
        if name in accepted_params and value is not None
    }
    return operator_fn(warehouse.read(table), **kwargs)
