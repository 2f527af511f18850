"""Jobs that compute and persist assortment sketches, predictions and evaluation scores from silver."""

import logging

from pyspark.sql import DataFrame

from stockloom import tables
from stockloom.models.demand import evaluate_demand_predictions, predict_demand
from stockloom.models.stockout_risk import (
    predict_stockouts,
    evaluate_stockout_predictions,
)
from stockloom.operators.sketches import (
    build_assortment_rollup,
    build_assortment_sketches,
)
from stockloom.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)


def refresh_assortment(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Write a product sketch per store, region and month, and return the rollup of those sketches."""
    warehouse.replace(tables.ASSORTMENT_SKETCHES, build_assortment_sketches(silver))
    return build_assortment_rollup(warehouse.read(tables.ASSORTMENT_SKETCHES))


def _log_scores(warehouse: Warehouse, table: Table, scores: DataFrame) -> None:
    warehouse.replace(table, scores)
    logger.info("%s: %s", warehouse.name(table), warehouse.read(table).first().asDict())


def refresh_demand_forecast(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Write and return demand predictions for the holdout weeks; write and log evaluation scores."""
    warehouse.replace(tables.DEMAND_PREDICTIONS, predict_demand(silver))
    predictions = warehouse.read(tables.DEMAND_PREDICTIONS)
    _log_scores(
        warehouse, tables.DEMAND_SCORES, evaluate_demand_predictions(predictions)
    )
    return predictions


def refresh_stockout_risk(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Write and return stockout risks for the latest weeks; write and log evaluation scores."""
    warehouse.replace(tables.STOCKOUT_RISKS, predict_stockouts(silver))
    risks = warehouse.read(tables.STOCKOUT_RISKS)
    _log_scores(
        warehouse, tables.STOCKOUT_RISK_SCORES, evaluate_stockout_predictions(risks)
    )
    return risks
