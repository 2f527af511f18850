WITH silver AS $silver
SELECT
    store_id,
    sum(total_revenue)::DOUBLE AS total_revenue,
    sum(avg_sell_through_rate)::DOUBLE / count(avg_sell_through_rate) AS avg_sell_through,
    sum(avg_inventory)::DOUBLE / count(avg_inventory) AS avg_inventory
FROM $store_kpi
WHERE store_id IS NOT NULL
GROUP BY ALL
