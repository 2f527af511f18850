SELECT
    store_id, region, product_id, category, seasonality,
    exception_flag,
    list_position(
        ['Stockout', 'Overstock Risk', 'Slow Moving', 'Under Forecast', 'Outperforming Forecast'],
        exception_flag
    ) AS severity,
    avg_inventory, avg_sell_through, avg_days_supply, avg_forecast_variance, allocation_priority_score
FROM $gold_inventory_exceptions
WHERE severity IS NOT NULL
