-- The store KPIs of a relation named silver, with exact decimals.
WITH months AS (
    SELECT
        store_id,
        region,
        date_trunc('month', sale_date)::DATE AS sales_month,
        count(DISTINCT product_id) AS products,
        sum(COLUMNS('^(revenue|units_sold|units_ordered)$')) AS 'sum_\1',
        (sum(inventory_level) * 10 // count(*))::BIGINT * 0.1 AS mean_stock,
        round(((sum(days_of_supply) * 1000000)::HUGEINT // count(days_of_supply))::BIGINT * 0.000001, 5)
            AS mean_days_of_supply,
        round(
            ((sum(COLUMNS('^(sell_through_rate|actual_vs_forecast_pct)$')) * 10000000)::HUGEINT
                // count(COLUMNS('^(sell_through_rate|actual_vs_forecast_pct)$')))::BIGINT
                * 0.0000001,
            6
        ) AS 'mean_\1',
        histogram(inventory_status) AS statuses,
        sum(if(is_promotion = 1, revenue, 0)) AS promo_revenue,
        sum(if(is_promotion = 0, revenue, 0)) AS non_promo_revenue
    FROM silver
    GROUP BY store_id, region, sales_month
),
compared AS (
    SELECT
        *,
        lag(sum_revenue) OVER (PARTITION BY store_id ORDER BY sales_month, region NULLS FIRST) AS previous
    FROM months
)
SELECT
    store_id,
    region,
    sales_month,
    products AS products_carried,
    sum_revenue AS total_revenue,
    sum_units_sold::BIGINT AS total_units_sold,
    sum_units_ordered::BIGINT AS total_units_ordered,
    round(mean_stock) AS avg_inventory,
    round(mean_sell_through_rate, 2) AS avg_sell_through_rate,
    round(mean_days_of_supply, 1) AS avg_days_of_supply,
    round(mean_actual_vs_forecast_pct, 2) AS avg_forecast_variance_pct,
    coalesce(statuses['Stockout'], 0)::BIGINT AS stockout_count,
    coalesce(statuses['Overstock Risk'], 0)::BIGINT AS overstock_count,
    coalesce(statuses['Dead Stock'], 0)::BIGINT AS dead_stock_count,
    promo_revenue,
    non_promo_revenue,
    round(100 * round(
        (((sum_revenue - previous) * 100)::HUGEINT * 10000000
            // nullif((previous * 100)::HUGEINT, 0))::DECIMAL(30, 0) * 0.0000001,
        6
    ), 2) AS mom_revenue_growth_pct,
    CASE
        WHEN mean_sell_through_rate >= 65 THEN 'High Performer'
        WHEN mean_sell_through_rate >= 45 THEN 'On Track'
        WHEN mean_sell_through_rate >= 25 THEN 'Monitor'
        ELSE 'Underperforming'
    END AS performance_tier
FROM compared
