WITH silver AS $silver
SELECT
    sum(total_revenue)::DOUBLE AS total_revenue,
    sum(total_units_sold)::BIGINT AS total_units_sold,
    count(DISTINCT store_id) AS stores,
    sum(avg_sell_through_rate)::DOUBLE / count(avg_sell_through_rate) AS avg_sell_through,
    sum(avg_forecast_variance_pct)::DOUBLE / count(avg_forecast_variance_pct) AS avg_forecast_variance_pct,
    count(DISTINCT store_id) FILTER (performance_tier IN ('Monitor', 'Underperforming'))
        AS stores_need_attention
FROM $store_kpi
