WITH silver AS $silver
SELECT
    sale_date, store_id, product_id,
    count(*) AS row_count,
    count(DISTINCT silver) AS version_count,
    min(inventory_level) AS min_inventory,
    max(inventory_level) AS max_inventory,
    sum(revenue)::DOUBLE AS total_revenue
FROM silver
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
