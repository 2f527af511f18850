WITH transfers AS $stock_reallocation_plan,
positions AS (
    SELECT
        store_id,
        price::DECIMAL(10, 2) AS price,
        sale_date + age_days AS today,
        (date_trunc('quarter', today + INTERVAL 1 MONTH) + INTERVAL 2 MONTH)::DATE - 1 - today AS days_left,
        inventory_level - greatest(units_sold, 0) * days_left // 7 AS unsold,
        (SELECT coalesce(sum(units), 0) FROM transfers
            WHERE from_store_id = held.store_id AND product_id = held.product_id)::BIGINT AS sent,
        (SELECT coalesce(sum(units), 0) FROM transfers
            WHERE to_store_id = held.store_id AND product_id = held.product_id)::BIGINT AS received
    FROM $current_stock_position AS held
    WHERE is_current
)
SELECT
    store_id,
    sum(sent)::BIGINT AS units_sent,
    sum(received)::BIGINT AS units_received,
    sum(greatest(unsold, 0))::BIGINT AS leftover_units_before,
    sum(greatest(unsold - sent + received, 0))::BIGINT AS leftover_units_after,
    sum(greatest(unsold, 0) * price)::DOUBLE AS leftover_value_before,
    sum(greatest(unsold - sent + received, 0) * price)::DOUBLE AS leftover_value_after
FROM positions
GROUP BY ALL
