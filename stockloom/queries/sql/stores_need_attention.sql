WITH silver AS $silver
SELECT
    region,
    sales_month,
    count(DISTINCT store_id) AS stores_need_attention,
    count(DISTINCT store_id) FILTER (performance_tier IN ('Monitor', 'Underperforming')) AS stores_below_track
FROM $store_kpi
GROUP BY ALL
