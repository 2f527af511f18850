"""Store and product effects on sell-through, estimated by ridge regression.

The mean sell-through of a store-product pair is modelled as the global mean plus a store effect
plus a product effect. The ridge penalty shrinks effects with few observations toward zero. Given
the store effects, each optimal product effect is a shrunken mean, which reduces the problem to a
linear system in the store effects. This is solved by the conjugate gradient method. Its vectors are
columns of a DataFrame with one row per store, so the driver collects only a few scalars per
iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.arithmetic import unrounded_mean
from stockloom.operators.keyed import with_group_aggregates
from stockloom.operators.shapes import union_by_name
from stockloom.operators.silver import filter_complete_keys
from stockloom.schema import STORE_PRODUCT_KEY
from stockloom.sources.scratch import materialize

_MAX_ITERATIONS = 500


def _shrunken_mean(value: Column, penalty: float) -> Column:
    return F.sum(value) / (F.count("*") + penalty)


def _with_product_residuals(
    pairs: DataFrame, value: Column, penalty: float
) -> DataFrame:
    """Add the fitted product effect (``fit``) and the residual of ``value`` (``left``)."""
    fitted = with_group_aggregates(
        pairs, ["product_id"], fit=_shrunken_mean(value, penalty)
    )
    return fitted.withColumn("left", value - F.col("fit"))


def _fit_store_effects(
    pairs: DataFrame, deviation: Column, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for each store's ``effect`` by conjugate gradients, preconditioned by store size."""
    effect = F.col("effect")
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    preconditioned = residual / F.col("size")
    stores = materialize(
        _with_product_residuals(pairs, deviation, penalty)
        .groupBy("store_id")
        .agg((F.count("*") + penalty).alias("size"), F.sum("left").alias("residual"))
        .withColumns({"effect": F.lit(0.0), "direction": F.lit(0.0)})
    )
    previous_norm = float("inf")
    for _ in range(_MAX_ITERATIONS):
        norm, max_residual = stores.agg(
            F.sum(residual * preconditioned), F.max(F.abs(residual))
        ).first()
        # The full system is diagonally dominant by the penalty, which bounds every effect's error.
        if max_residual is None or max_residual / penalty <= tolerance:
            return stores.select("store_id", "effect")
        stores = stores.withColumn(
            "direction", preconditioned + direction * (norm / previous_norm)
        )
        pair_directions = pairs.join(stores.select("store_id", "direction"), "store_id")
        matvec_by_store = (
            _with_product_residuals(pair_directions, direction, penalty)
            .groupBy("store_id")
            .agg((F.sum("left") + F.max(direction) * penalty).alias("image"))
        )
        stores = materialize(stores.join(matvec_by_store, "store_id"))
        step = norm / stores.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "effect": effect + direction * step,
            "residual": residual - matvec * step,
        }
        stores = stores.withColumns(updates).drop("image")
        previous_norm = norm
    raise RuntimeError(
        f"store effects did not settle within {_MAX_ITERATIONS} iterations"
    )


def store_product_effects(
    silver: DataFrame, penalty: float = 5.0, tolerance: float = 1e-4
) -> DataFrame:
    """Return sell-through per store adjusted for product mix, and per product for store mix.

    Every adjusted value is within ``tolerance`` percentage points of the exact solution.
    """
    pairs = materialize(
        filter_complete_keys(silver)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(unrounded_mean("sell_through_rate").alias("rate"))
        .filter("rate IS NOT NULL")
    )
    global_mean = F.lit(pairs.agg(F.avg("rate")).first()[0]).cast("double")
    deviation = F.col("rate") - global_mean
    store_effects = _fit_store_effects(pairs, deviation, penalty, tolerance)

    raw_metrics = F.count("*").alias("pair_count"), F.avg("rate").alias(
        "raw_sell_through"
    )
    product_effect = _shrunken_mean(deviation - F.col("effect"), penalty).alias(
        "effect"
    )
    by_product = pairs.join(store_effects, "store_id").groupBy("product_id")
    effects_by_entity = {
        "store": pairs.groupBy("store_id")
        .agg(*raw_metrics)
        .join(store_effects, "store_id"),
        "product": by_product.agg(*raw_metrics, product_effect),
    }
    return union_by_name(
        df.select(
            F.lit(entity).alias("entity"),
            F.col(f"{entity}_id").alias("entity_id"),
            "pair_count",
            "raw_sell_through",
            (global_mean + F.col("effect")).alias("adjusted_sell_through"),
        )
        for entity, df in effects_by_entity.items()
    )
