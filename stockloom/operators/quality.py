"""Data quality checks for issues that would make gold metrics incorrect or misleading."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions import metrics
from stockloom.functions.arithmetic import percentage
from stockloom.functions.periods import trunc_to_week
from stockloom.operators.shapes import union_by_name
from stockloom.operators.silver import filter_complete_keys, to_silver
from stockloom.rules import CENT_RULES, DEFAULT_RULES, Rules
from stockloom.schema import OBSERVATION_KEY, STORE_PRODUCT_KEY, SILVER_COLUMNS
from stockloom.sources.scratch import materialize

_STORED_METRICS = (
    "revenue",
    "sell_through_rate",
    "days_of_supply",
    "actual_vs_forecast_pct",
)


def sample_metrics(silver: DataFrame, n: int = 5) -> DataFrame:
    """Return ``n`` arbitrary rows with their metrics and input columns, for spot checks."""
    input_cols = ("units_sold", "inventory_level", "price", "discount")
    return silver.select(
        *STORE_PRODUCT_KEY, *input_cols, *_STORED_METRICS, "inventory_status"
    ).limit(n)


def audit_metrics(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare stored metrics with values recomputed from stored inputs, for every row with sales.

    ``corrected_revenue_check`` uses cent-precision prices, so ``revenue_difference`` shows the
    impact of price rounding. ``manual_revenue_check`` treats the discount as a fraction instead of
    a percentage, so it only matches on undiscounted rows.
    """
    units = F.col("units_sold")
    inventory = F.col("inventory_level")
    price = F.col("price")
    discount = F.col("discount")
    corrected_revenue = metrics.revenue(units, price, discount, CENT_RULES)
    return silver.filter(units > 0).select(
        *STORE_PRODUCT_KEY,
        units,
        price,
        discount,
        inventory,
        "demand_forecast",
        *_STORED_METRICS,
        (units * (1 - discount.cast("long")) * price).alias("manual_revenue_check"),
        metrics.sell_through_rate(units, inventory).alias("manual_str_check"),
        metrics.days_of_supply(inventory, units, rules).alias("manual_dos_check"),
        corrected_revenue.alias("corrected_revenue_check"),
        (F.col("revenue") - corrected_revenue).alias("revenue_difference"),
    )


def compute_price_rounding_impact(bronze: DataFrame) -> DataFrame:
    """Compute how much rounding prices to whole units overstates published revenue, per category.

    Prices below 0.50 round to zero, so those rows only contribute to ``cent_revenue``.
    """
    rounded_revenue = metrics.revenue(
        F.col("units_sold"), F.col("price"), F.col("discount")
    )
    silver = to_silver(
        bronze.withColumn("published", rounded_revenue), CENT_RULES, keep=["published"]
    )
    published_revenue = F.sum("published")
    cent_revenue = F.sum("revenue")
    return silver.groupBy("category").agg(
        published_revenue.alias("published_revenue"),
        cent_revenue.alias("cent_revenue"),
        (published_revenue - cent_revenue).alias("overstatement"),
        percentage(published_revenue - cent_revenue, cent_revenue).alias(
            "overstatement_pct"
        ),
    )


def reconcile_revenue(
    silver: DataFrame, kpi: DataFrame, exceptions: DataFrame, trends: DataFrame
) -> DataFrame:
    """Total revenue per region in silver and each gold view, and flag whether the totals match."""
    sources = {
        "silver_revenue": (silver, "revenue"),
        "store_kpi_revenue": (kpi, "total_revenue"),
        "exceptions_revenue": (exceptions, "total_revenue"),
        "trends_revenue": (trends, "weekly_revenue"),
    }
    # A union with one column per source avoids joins and treats a null region like any other.
    unioned = union_by_name(
        df.select("region", F.col(revenue_col).alias(name))
        for name, (df, revenue_col) in sources.items()
    )
    totals = unioned.groupBy("region").agg(
        *(F.sum(name).alias(name) for name in sources)
    )
    silver_col, *gold_cols = sources
    match_conditions = (F.col(name).eqNullSafe(F.col(silver_col)) for name in gold_cols)
    return totals.withColumn("balanced", reduce(and_, match_conditions))


def find_duplicate_observations(silver: DataFrame) -> DataFrame:
    """Find duplicate rows for the same store, product and date. Gold does not deduplicate them.

    A ``version_count`` of 1 means exact duplicates, and a higher count means conflicting rows.
    Duplicate keys are found first with a key-only count, so few full rows need to be compared.
    """
    key_cols = list(OBSERVATION_KEY)
    duplicate_keys = materialize(
        filter_complete_keys(silver)
        .groupBy(*key_cols)
        .count()
        .filter("count > 1")
        .select(*key_cols)
    )
    # Rebalance after the join so that a hot key's rows are not skewed into a single task.
    duplicate_rows = silver.join(duplicate_keys, key_cols, "left_semi").hint(
        "rebalance"
    )
    versions = duplicate_rows.groupBy(*SILVER_COLUMNS).agg(F.count("*").alias("copies"))
    return versions.groupBy(*key_cols).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("version_count"),
        F.min("inventory_level").alias("min_inventory"),
        F.max("inventory_level").alias("max_inventory"),
        F.sum(F.col("revenue") * F.col("copies")).alias("total_revenue"),
    )


def find_attribute_conflicts(silver: DataFrame) -> DataFrame:
    """Find stores mapped to multiple regions and products mapped to multiple categories.

    These entities are split across multiple gold rows. ``is_main`` marks the most frequent value.
    """
    entity_attributes = silver.selectExpr(
        "stack(2, 'store', store_id, region, 'product', product_id, category)"
        " AS (entity, entity_id, attribute_value)",
        "sale_date",
    ).filter("entity_id IS NOT NULL AND attribute_value IS NOT NULL")
    attribute_counts = entity_attributes.groupBy(
        "entity", "entity_id", "attribute_value"
    ).agg(
        F.count("*").alias("record_count"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    entity_window = Window.partitionBy("entity", "entity_id")
    frequency_window = entity_window.orderBy(F.desc("record_count"), "attribute_value")
    return (
        attribute_counts.withColumn(
            "is_main", F.row_number().over(frequency_window) == 1
        )
        .withColumn("value_count", F.count("*").over(entity_window))
        .filter("value_count > 1")
        .drop("value_count")
    )


def find_reporting_gaps(silver: DataFrame) -> DataFrame:
    """Find consecutive weeks with no valid rows between two reported weeks, per store and product.

    Rows are deduplicated to one per week first, which bounds the size of each window partition.
    """
    reported_weeks = (
        filter_complete_keys(silver)
        .select(*STORE_PRODUCT_KEY, trunc_to_week("sale_date").alias("week"))
        .distinct()
    )
    previous_week = F.lag("week").over(
        Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("week")
    )
    with_previous = reported_weeks.withColumn("previous_week", previous_week)
    return with_previous.select(
        *STORE_PRODUCT_KEY,
        F.date_add("previous_week", 7).alias("first_missing_week"),
        F.date_sub("week", 7).alias("last_missing_week"),
        (F.datediff("week", "previous_week") / 7 - 1)
        .cast("int")
        .alias("missing_weeks"),
    ).filter("missing_weeks > 0")


def compute_feed_timeliness(feed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Compute record counts, redeliveries and arrival delays per store.

    Delay is the number of days from a record's observation date to its first receipt. Invalid
    records are included. The maximum delay indicates how long late-arriving data may still change
    a period's metrics.
    """
    store_id = F.trim("store_id").alias("store_id")
    delay = F.datediff(F.to_date("received_at"), "obs_date").alias("delay")
    delivery_counts = feed.groupBy("record_id", store_id, delay).agg(
        F.count("*").alias("deliveries")
    )
    return delivery_counts.groupBy("store_id").agg(
        F.count("*").alias("records"),
        F.sum(F.col("deliveries") - 1).alias("redeliveries"),
        F.count_if(F.col("delay") > late_after_days).alias("late_records"),
        F.avg("delay").alias("avg_delay_days"),
        F.max("delay").alias("max_delay_days"),
    )
