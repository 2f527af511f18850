-- The inventory exceptions of a relation named silver, with exact decimals.
WITH histories AS (
    SELECT
        store_id, region, product_id, category, seasonality,
        sum(COLUMNS('^(revenue|inventory_level)$')) AS 'sum_\1',
        (sum(COLUMNS('^(inventory_level|units_.*)$')) * 100
            // count(COLUMNS('^(inventory_level|units_.*)$')))::BIGINT * 0.01 AS 'mean_\1',
        round(((sum(days_of_supply) * 1000000)::HUGEINT // count(days_of_supply))::BIGINT * 0.000001, 5)
            AS mean_days_of_supply,
        round(
            ((sum(COLUMNS('^(.*forecast.*|.*price|sell_through_rate)$')) * 10000000)::HUGEINT
                // count(COLUMNS('^(.*forecast.*|.*price|sell_through_rate)$')))::BIGINT
                * 0.0000001,
            6
        ) AS 'mean_\1'
    FROM silver
    GROUP BY ALL
)
SELECT
    store_id, region, product_id, category, seasonality,
    round(mean_inventory_level) AS avg_inventory,
    round(mean_units_sold, 1) AS avg_units_sold,
    round(mean_units_ordered, 1) AS avg_units_ordered,
    round(mean_demand_forecast, 1) AS avg_demand_forecast,
    round(mean_sell_through_rate, 2) AS avg_sell_through,
    round(mean_days_of_supply, 1) AS avg_days_supply,
    round(mean_actual_vs_forecast_pct, 2) AS avg_forecast_variance,
    round(mean_price, 2) AS avg_price,
    round(mean_competitor_price, 2) AS avg_competitor_price,
    sum_revenue AS total_revenue,
    CASE
        WHEN sum_inventory_level = 0 THEN 'Stockout'
        WHEN mean_sell_through_rate < 20 AND mean_days_of_supply > 60 THEN 'Overstock Risk'
        WHEN mean_sell_through_rate < 35 THEN 'Slow Moving'
        WHEN mean_actual_vs_forecast_pct < -20 THEN 'Under Forecast'
        WHEN mean_actual_vs_forecast_pct > 20 THEN 'Outperforming Forecast'
        ELSE 'Healthy'
    END AS exception_flag,
    round(round(
        least(40, 0.4 * mean_sell_through_rate)
            + least(35, 0.0035 * mean_demand_forecast)
            + least(25, round(0.000025 * sum_revenue, 6)),
        6
    ), 1) AS allocation_priority_score
FROM histories
