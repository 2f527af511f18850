"""Warehouse table definitions."""

from stockloom.sources.warehouse import Table

# Fully overwritten on each refresh.
BRONZE = Table("bronze", "raw_inventory")
MALFORMED_LINES = Table("bronze", "malformed_lines")
SILVER = Table("silver", "inventory_cleaned")
REJECTED_ROWS = Table("silver", "rejected_rows")
STORE_KPI = Table("gold", "store_kpi", view="vw_store_kpi")
INVENTORY_EXCEPTIONS = Table(
    "gold", "inventory_exceptions", view="vw_inventory_exceptions"
)
CATEGORY_TRENDS = Table("gold", "category_trends", view="vw_category_trends")
GOLD = (STORE_KPI, INVENTORY_EXCEPTIONS, CATEGORY_TRENDS)

# Fully overwritten by dedicated jobs.
ASSORTMENT_SKETCHES = Table("gold", "assortment_sketches")
DEMAND_PREDICTIONS = Table("models", "demand_predictions")
DEMAND_SCORES = Table("models", "demand_scores")
STOCKOUT_RISKS = Table("models", "stockout_risks")
STOCKOUT_RISK_SCORES = Table("models", "stockout_risk_scores")

# Updated incrementally by merging feed batches.
MERGED_SILVER = Table("silver", "inventory_merged", partition_by="sales_month")
MERGED_STORE_KPI = Table("gold", "store_kpi_merged")
STALE_STORE_MONTHS = Table("gold", "store_kpi_merged_stale")

# Maintained by the streaming jobs.
STREAMED_BRONZE = Table("bronze", "raw_inventory_streamed")
STREAMED_MALFORMED_LINES = Table("bronze", "malformed_lines_streamed")
STREAMED_SILVER = Table("silver", "inventory_streamed", partition_by="received_week")
CATEGORY_WEEKS = Table("live", "category_weeks")
COUNTED_RECORDS = Table("live", "category_weeks_records", partition_by="received_week")
STAGED_BATCH = Table("live", "category_weeks_batch")
STOCK_POSITIONS = Table("live", "stock_positions", partition_by="store_group")
STOCKOUT_ALERTS = Table("live", "stockout_alerts", partition_by="received_week")
ALERTED_POSITIONS = Table(
    "live", "stockout_alerts_positions", partition_by="store_group"
)
