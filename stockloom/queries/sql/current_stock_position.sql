SELECT
    store_id, product_id, sale_date, inventory_level, units_sold, units_ordered,
    COLUMNS('^(price|sell_through_rate|days_of_supply)$')::DOUBLE AS '\1',
    inventory_status,
    (today - sale_date)::INT AS age_days,
    last_day(today) = last_day(sale_date) AS is_current
FROM (SELECT *, max(sale_date) OVER () AS today FROM $silver)
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id
    ORDER BY sale_date DESC, inventory_level DESC, units_sold DESC, units_ordered DESC NULLS LAST, price DESC
) = 1
