-- Rows and revenue per region of the three gold views of a relation named silver.
SELECT view_name, region, count(*) AS row_count, sum(revenue)::DOUBLE AS total_revenue
FROM (
    SELECT 'vw_store_kpi' AS view_name, region, total_revenue AS revenue FROM $store_kpi
    UNION ALL
    SELECT 'vw_inventory_exceptions', region, total_revenue FROM $inventory_exceptions
    UNION ALL
    SELECT 'vw_category_trends', region, weekly_revenue FROM $category_trends
)
GROUP BY ALL
