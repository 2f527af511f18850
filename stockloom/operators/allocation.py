"""Inventory allocation: transfers between stores and distribution of supplier orders.

Both plans take the output of ``get_current_positions`` and rank the stores of each product. A
product may be in every store, so cumulative sums are computed in slices (see ``ordered``) and
stores are never cross joined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.functions.arithmetic import unrounded_mean
from stockloom.operators.keyed import with_group_aggregates
from stockloom.operators.ordered import with_preceding_maxima, with_preceding_sums
from stockloom.rules import DEFAULT_RULES, Rules
from stockloom.schema import STORE_PRODUCT_KEY
from stockloom.sources.scratch import materialize


def _compute_surplus_and_deficit(positions: DataFrame, rules: Rules) -> DataFrame:
    """Compute units above target stock in slow-selling stores and below it in fast-selling ones."""
    rate = F.col("sell_through_rate")
    stock = F.col("inventory_level")
    sold = F.col("units_sold").cast("long")
    is_donor = rate < rules.slow_moving_rate
    is_receiver = rate >= rules.high_tier_rate
    target = F.ceil(sold * (100 - rules.slow_moving_rate) / rules.slow_moving_rate)
    candidates = positions.filter((sold >= 0) & (stock >= 0) & (is_donor | is_receiver))
    return candidates.select(
        *STORE_PRODUCT_KEY,
        is_donor.alias("is_donor"),
        F.when(is_donor, rate).otherwise(-rate).alias("turn"),
        F.when(is_donor, stock - target).otherwise(target - stock).alias("units"),
    ).filter("units > 0")


def stock_reallocation_plan(
    positions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Plan transfers of each product from its slowest-selling to its fastest-selling stores.

    A store's target is the stock level at the slow-moving threshold. Per product, surplus units are
    matched to deficit units in rank order. Each store covers an interval of the cumulative surplus
    or deficit, and a transfer is the overlap of a donor interval and a receiver interval.
    """
    intervals = with_preceding_sums(
        _compute_surplus_and_deficit(positions, rules),
        ["product_id", "is_donor"],
        ["turn", "store_id"],
        start="units",
    ).withColumn("end", F.col("start") + F.col("units"))

    # Sweep line: each overlap begins at an interval's start, in the other side's latest interval.
    is_donor = F.col("is_donor")
    interval = F.struct("end", "store_id")
    candidates = with_preceding_maxima(
        intervals,
        ["product_id"],
        ["start", "is_donor"],
        last_donor=F.when(is_donor, interval),
        last_receiver=F.when(~is_donor, interval),
    )
    donor = F.when(is_donor, interval).otherwise(F.col("last_donor"))
    receiver = F.when(~is_donor, interval).otherwise(F.col("last_receiver"))
    start = F.col("start")
    return candidates.filter((donor["end"] > start) & (receiver["end"] > start)).select(
        "product_id",
        donor["store_id"].alias("from_store_id"),
        receiver["store_id"].alias("to_store_id"),
        (F.least(donor["end"], receiver["end"]) - start).alias("units"),
    )


def priority_capped_allocation(
    positions: DataFrame, exceptions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Allocate each product's open orders to its stores in proportion to their priority score.

    Allocations are capped at the overstock limit and the excess is redistributed (water-filling).
    Each store receives ``min(cap, weight * factor)``, with one scaling factor per product.

    The factor is computed without iteration. Stores reach their caps in order of ``cap / weight``.
    Each position in that order gives a candidate factor, assuming that earlier stores are capped
    and the rest share the remainder. Every candidate is a lower bound and one is exact, so the
    factor is their maximum.
    """
    weight, cap = F.col("weight"), F.col("cap_units")
    weights = exceptions.groupBy(*STORE_PRODUCT_KEY).agg(
        unrounded_mean("allocation_priority_score").alias("weight")
    )
    overstock_limit = (
        F.col("units_sold").cast("long") * rules.overstock_days / rules.period_days
    )
    allocation_inputs = positions.join(weights, list(STORE_PRODUCT_KEY), "left").select(
        *STORE_PRODUCT_KEY,
        F.zeroifnull(weight).alias("weight"),
        F.greatest(overstock_limit - F.col("inventory_level"), F.lit(0.0)).alias(
            "cap_units"
        ),
        F.greatest("units_ordered", F.lit(0)).alias("on_order"),
    )

    is_eligible = weight > 0
    product_key = ["product_id"]
    with_totals = with_group_aggregates(
        materialize(allocation_inputs),
        product_key,
        pool=F.sum("on_order"),
        total_weight=F.sum(F.when(is_eligible, weight)),
    )
    ranked = with_preceding_sums(
        with_totals.withColumn("full_at", F.when(is_eligible, cap / weight)),
        product_key,
        ["full_at", "store_id"],
        caps_before=F.when(is_eligible, cap),
        weight_before=F.when(is_eligible, weight),
    )
    candidate_factor = F.try_divide(
        F.col("pool") - F.col("caps_before"),
        F.col("total_weight") - F.col("weight_before"),
    )
    solved = with_group_aggregates(
        ranked, product_key, factor=F.max(F.when(is_eligible, candidate_factor))
    )
    allocated = F.when(is_eligible, F.least(cap, weight * F.col("factor"))).otherwise(
        0.0
    )
    return solved.select(
        "product_id", "store_id", weight, cap, allocated.alias("allocated_units")
    )
