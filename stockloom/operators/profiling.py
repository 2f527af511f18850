"""Post-load data profiling for each layer: row counts, coverage and distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.functions.arithmetic import exact_mean, rounded_ratio, sum_if
from stockloom.functions.classify import performance_tier, tier_with_range
from stockloom.rules import DEFAULT_RULES, Rules


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the ``row_count`` of any layer or view."""
    return df.agg(F.count("*").alias("row_count"))


def with_share_of_total(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``pct_of_total``, each row's share of the ``value_col`` total, to 1 decimal place."""
    total = df.agg(F.sum(value_col)).scalar()
    return df.withColumn(
        "pct_of_total", rounded_ratio(F.col(value_col) * 100, total, 1)
    )


def profile_bronze(bronze: DataFrame) -> DataFrame:
    """Profile bronze in one row: row count, distinct keys, date range, nulls and value ranges."""
    distinct_counts = {
        "unique_stores": "store_id",
        "unique_products": "product_id",
        "unique_categories": "category",
        "unique_regions": "region",
    }
    null_counts = {
        "null_units_sold": "units_sold",
        "null_inventory": "inventory_level",
        "null_price": "price",
        "null_forecast": "demand_forecast",
    }
    return bronze.agg(
        F.count("*").alias("total_records"),
        *(
            F.count_distinct(column).alias(name)
            for name, column in distinct_counts.items()
        ),
        F.min("obs_date").alias("earliest_date"),
        F.max("obs_date").alias("latest_date"),
        *(
            sum_if(F.isnull(column), F.lit(1)).alias(name)
            for name, column in null_counts.items()
        ),
        F.min("units_sold").alias("min_units_sold"),
        F.max("units_sold").alias("max_units_sold"),
        F.avg("units_sold").alias("avg_units_sold"),
        F.min("inventory_level").alias("min_inventory"),
        F.max("inventory_level").alias("max_inventory"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def region_coverage(bronze: DataFrame) -> DataFrame:
    """Count stores, categories and records per raw region value, highest record count first."""
    region_counts = bronze.groupBy("region").agg(
        F.count_distinct("store_id").alias("stores_in_region"),
        F.count_distinct("category").alias("categories"),
        F.count("*").alias("total_records"),
    )
    return region_counts.orderBy(F.desc("total_records"), "region")


def layer_row_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count bronze and silver rows. The difference is the number of rows dropped by validation."""
    bronze_count = count_rows(bronze).select(
        F.lit("bronze").alias("layer"), "row_count"
    )
    silver_count = count_rows(silver).select(
        F.lit("silver").alias("layer"), "row_count"
    )
    return bronze_count.unionByName(silver_count)


def compute_control_totals(silver: DataFrame) -> DataFrame:
    """Compute control totals per store and category, for reconciling two copies of silver."""
    return silver.groupBy("store_id", "category").agg(
        F.count("*").alias("row_count"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.sum("units_sold").alias("total_units_sold"),
        F.sum("revenue").alias("total_revenue"),
    )


def status_distribution(silver: DataFrame) -> DataFrame:
    """Compute the row count and share of total per inventory status, highest count first."""
    status_counts = silver.groupBy("inventory_status").agg(
        F.count("*").alias("record_count")
    )
    distribution = with_share_of_total(status_counts, "record_count")
    return distribution.orderBy(F.desc("record_count"), "inventory_status")


def sell_through_bands(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bucket individual rows by the performance tier thresholds, highest sell-through first."""
    tier = performance_tier(F.col("sell_through_rate"), rules).alias("performance_tier")
    bands = silver.groupBy(tier).agg(
        F.count("*").alias("record_count"),
        F.round(exact_mean("sell_through_rate"), 1).alias("avg_sell_through"),
    )
    labeled = bands.withColumn(
        "performance_tier", tier_with_range(F.col("performance_tier"), rules)
    )
    return labeled.orderBy(F.desc("avg_sell_through"))


def summarize_store_kpis(kpi: DataFrame) -> DataFrame:
    """Summarize the store KPIs in one row: row count, coverage and store-month revenue range."""
    return kpi.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("store_id").alias("unique_stores"),
        F.count_distinct("sales_month").alias("months_covered"),
        F.min("total_revenue").alias("min_store_revenue"),
        F.max("total_revenue").alias("max_store_revenue"),
        exact_mean("avg_sell_through_rate").alias("overall_avg_sell_through"),
    )


def exception_distribution(exceptions: DataFrame) -> DataFrame:
    """Compute row count and mean allocation priority per exception flag, highest count first."""
    flag_stats = exceptions.groupBy("exception_flag").agg(
        F.count("*").alias("count"),
        F.round(F.avg("allocation_priority_score"), 1).alias("avg_priority_score"),
    )
    return flag_stats.orderBy(F.desc("count"), "exception_flag")


def category_summary(trends: DataFrame) -> DataFrame:
    """Summarize trend row count, revenue and mean growth per category, highest revenue first.

    ``weeks_of_data`` counts a week once for each region and season in which it appears.
    """
    category_stats = trends.groupBy("category").agg(
        F.count("*").alias("weeks_of_data"),
        F.sum("weekly_revenue").alias("total_revenue"),
        exact_mean("wow_revenue_growth_pct").alias("avg_wow_growth"),
    )
    return category_stats.orderBy(F.desc("total_revenue"), "category")
