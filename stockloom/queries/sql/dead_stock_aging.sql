WITH silver AS $silver
SELECT
    store_id,
    product_id,
    dead.sale_date,
    dead.inventory_level,
    (dead.inventory_level * dead.price::DECIMAL(20, 2))::DOUBLE AS stock_value,
    max(silver.sale_date) FILTER (silver.units_sold > 0) AS last_sold_date,
    (max(dead.sale_date + dead.age_days) - coalesce(last_sold_date, min(silver.sale_date)))::INT AS idle_days
FROM $current_stock_position AS dead
JOIN silver USING (store_id, product_id)
WHERE is_current AND dead.inventory_status = 'Dead Stock'
GROUP BY store_id, product_id, dead.sale_date, dead.inventory_level, dead.price
