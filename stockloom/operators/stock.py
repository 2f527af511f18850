"""Stock positions, season-end projections and stockout history per store and product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.arithmetic import percentage
from stockloom.functions.periods import (
    resolve_as_of_date,
    latest_months,
    trunc_to_month,
    season_end,
    trunc_to_week,
)
from stockloom.operators.keyed import get_latest_per_key, prefilter_by_key
from stockloom.operators.silver import filter_complete_keys
from stockloom.rules import DEFAULT_RULES, Rules, Status
from stockloom.schema import STORE_PRODUCT_KEY
from stockloom.sources.scratch import materialize

# Ties on the latest date are broken by the highest values in the remaining columns.
_REPORT_ORDER = ("sale_date", "inventory_level", "units_sold", "units_ordered", "price")


def _get_latest_reports(silver: DataFrame) -> DataFrame:
    reports = filter_complete_keys(silver).select(
        *STORE_PRODUCT_KEY,
        *_REPORT_ORDER,
        "sell_through_rate",
        "days_of_supply",
        "inventory_status",
    )
    return get_latest_per_key(reports, STORE_PRODUCT_KEY, _REPORT_ORDER)


def get_stock_positions(silver: DataFrame) -> DataFrame:
    """Return the latest report for each store and product, with its age in days.

    ``is_current`` is true if the position was reported in the latest month of the data.
    """
    as_of_date = resolve_as_of_date(silver, "sale_date")
    return _get_latest_reports(silver).withColumns(
        {
            "age_days": F.datediff(as_of_date, "sale_date"),
            "is_current": F.col("sale_date") >= trunc_to_month(as_of_date),
        }
    )


def get_current_positions(silver: DataFrame) -> DataFrame:
    """Return current positions (see ``get_stock_positions``), with the data's latest date as ``today``.

    Only the latest month can contain current positions, so older rows are pruned at the scan.
    """
    latest_month = latest_months(silver, "sale_date")
    return _get_latest_reports(latest_month).withColumn(
        "today", resolve_as_of_date(latest_month, "sale_date")
    )


def _season_end_stock(stock: Column, rules: Rules) -> Column:
    units_per_period = F.greatest(F.col("units_sold").cast("long"), F.lit(0))
    days_left = F.datediff(season_end(F.col("today")), "today")
    return F.greatest(
        stock - F.floor(units_per_period * days_left / rules.period_days), F.lit(0)
    )


def markdown_exposure(positions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Project each store's unsold season-end stock from the output of ``get_current_positions``.

    Assumes sales continue at the latest rate and no orders arrive. Stock is valued at full
    price, the base to which a markdown would apply.
    """
    leftover = _season_end_stock(F.col("inventory_level"), rules)
    return positions.groupBy(
        "store_id", season_end(F.col("today")).alias("season_end")
    ).agg(
        F.count("*").alias("positions"),
        F.count_if(leftover > 0).alias("exposed_positions"),
        F.sum(leftover).alias("leftover_units"),
        F.sum(leftover * F.col("price")).alias("leftover_value"),
    )


def compute_reallocation_impact(
    positions: DataFrame, transfers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each store's units sent and received, and markdown exposure before and after transfers.

    Assumes transfers are free and immediate, and units sell at the receiving store's rate and price.
    """
    transfer_legs = transfers.selectExpr(
        "product_id",
        "stack(2, from_store_id, units, 0L, to_store_id, 0L, units) AS (store_id, sent, received)",
    )
    totals = transfer_legs.groupBy(*STORE_PRODUCT_KEY).agg(
        *(F.sum(name).alias(name) for name in ("sent", "received"))
    )
    sent = F.zeroifnull("sent")
    received = F.zeroifnull("received")
    leftover_before = _season_end_stock(F.col("inventory_level"), rules)
    leftover_after = _season_end_stock(
        F.col("inventory_level") - sent + received, rules
    )
    return (
        positions.join(totals, list(STORE_PRODUCT_KEY), "left")
        .groupBy("store_id")
        .agg(
            F.sum(sent).alias("units_sent"),
            F.sum(received).alias("units_received"),
            F.sum(leftover_before).alias("leftover_units_before"),
            F.sum(leftover_after).alias("leftover_units_after"),
            F.sum(leftover_before * F.col("price")).alias("leftover_value_before"),
            F.sum(leftover_after * F.col("price")).alias("leftover_value_after"),
        )
    )


def find_stockout_episodes(silver: DataFrame) -> DataFrame:
    """Find stockout episodes per store and product, with their unmet forecast demand.

    An episode lasts until the next date reported as in stock, regardless of reporting gaps.
    Reports are aggregated by date first, so each window partition has at most one row per day.
    """
    is_stockout = F.col("inventory_status") == Status.STOCKOUT
    unmet_demand = F.greatest(F.col("demand_forecast") - F.col("units_sold"), F.lit(0))
    # ``missed`` is null if and only if none of that day's reports is a stockout.
    daily_reports = (
        filter_complete_keys(silver)
        .groupBy(*STORE_PRODUCT_KEY, "sale_date")
        .agg(F.max(F.when(is_stockout, unmet_demand)).alias("missed"))
    )
    descending_window = (
        Window.partitionBy(*STORE_PRODUCT_KEY)
        .orderBy(F.desc("sale_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_in_stock_date = F.min(F.when(F.isnull("missed"), F.col("sale_date"))).over(
        descending_window
    )
    episodes = (
        daily_reports.withColumn("recovered_date", next_in_stock_date)
        .filter("missed IS NOT NULL")
        .groupBy(*STORE_PRODUCT_KEY, "recovered_date")
        .agg(
            F.min("sale_date").alias("start_date"),
            F.max("sale_date").alias("end_date"),
            F.count("*").alias("observed_dates"),
            F.sum("missed").alias("missed_units"),
        )
    )
    return episodes.select(
        *STORE_PRODUCT_KEY,
        "start_date",
        "end_date",
        "observed_dates",
        "recovered_date",
        "missed_units",
    )


def compute_dead_stock_aging(silver: DataFrame) -> DataFrame:
    """Compute the stock value and idle days of each current dead stock position.

    Idle days are counted from the last sale (or the first report, if never sold) to the data's latest
    date. Only that lookup scans older months, and it is prefiltered by key to reduce the shuffle.
    """
    is_dead_stock = F.col("inventory_status") == Status.DEAD_STOCK
    dead_stock = materialize(get_current_positions(silver).filter(is_dead_stock))
    sales_history = (
        prefilter_by_key(silver, dead_stock, STORE_PRODUCT_KEY)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max(F.when(F.col("units_sold") > 0, F.col("sale_date"))).alias(
                "last_sold_date"
            ),
        )
    )
    return dead_stock.join(sales_history, list(STORE_PRODUCT_KEY)).select(
        *STORE_PRODUCT_KEY,
        "sale_date",
        "inventory_level",
        (F.col("inventory_level") * F.col("price")).alias("stock_value"),
        "last_sold_date",
        F.datediff("today", F.coalesce("last_sold_date", "first_date")).alias(
            "idle_days"
        ),
    )


def _pair_consecutive_weeks(silver: DataFrame) -> DataFrame:
    """Pair each store-product's last report of a week with the next calendar week's, as struct ``later``.

    Reports are deduplicated by week first, so each window partition has at most one row per week.
    """
    reports = filter_complete_keys(silver).select(
        *STORE_PRODUCT_KEY,
        trunc_to_week("sale_date").alias("week"),
        *_REPORT_ORDER,
        "inventory_status",
    )
    report = F.struct("week", "inventory_level", "units_sold", "inventory_status")
    next_report = F.lead(report).over(
        Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("week")
    )
    weekly = get_latest_per_key(
        reports, [*STORE_PRODUCT_KEY, "week"], _REPORT_ORDER
    ).withColumn("later", next_report)
    return weekly.filter(F.col("later.week") == F.date_add("week", 7))


def compute_order_fill_rates(silver: DataFrame) -> DataFrame:
    """Compute the share of ordered units received by the following week, per product and month.

    Deliveries are not reported, so they are inferred as the change in stock plus that week's sales,
    clamped between zero and the order quantity. Weeks with negative stock are unreliable and excluded.
    """
    ordered = F.col("units_ordered")
    stock = F.col("inventory_level")
    next_week_stock = F.col("later.inventory_level").cast("long")
    inflow = next_week_stock + F.col("later.units_sold") - stock
    received = F.least(F.greatest(inflow, F.lit(0)), ordered)
    is_stockout_next_week = F.col("later.inventory_status") == Status.STOCKOUT
    return (
        _pair_consecutive_weeks(silver)
        .filter((ordered > 0) & (stock >= 0) & (next_week_stock >= 0))
        .groupBy("product_id", trunc_to_month("sale_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum(ordered).alias("units_ordered"),
            F.sum(received).alias("units_received"),
            percentage(F.sum(received), F.sum(ordered)).alias("fill_rate_pct"),
            F.count_if(received < ordered).alias("short_orders"),
            F.count_if((received < ordered) & is_stockout_next_week).alias(
                "short_stockouts"
            ),
        )
    )


def compute_status_transitions(silver: DataFrame) -> DataFrame:
    """Compute the count and share of each week-over-week transition in end-of-week inventory status.

    This shows which statuses are early warnings, such as how often low stock ends in a stockout.
    """
    transitions = _pair_consecutive_weeks(silver).select(
        F.col("inventory_status").alias("from_status"),
        F.col("later.inventory_status").alias("to_status"),
    )
    count = F.count("*")
    share = percentage(count, F.sum(count).over(Window.partitionBy("from_status")))
    return transitions.groupBy("from_status", "to_status").agg(
        count.alias("transitions"), share.alias("pct_of_from_status")
    )
