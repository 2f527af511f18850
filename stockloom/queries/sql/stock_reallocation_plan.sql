-- By brute force: every donor of a product against every receiver.
WITH positions AS (
    SELECT *, inventory_level - (units_sold::BIGINT * 65 + 34) // 35 AS surplus
    FROM $current_stock_position
    WHERE is_current AND units_sold >= 0 AND inventory_level >= 0
),
donors AS (
    SELECT *, sum(surplus) OVER (PARTITION BY product_id ORDER BY sell_through_rate, store_id) AS last_unit
    FROM positions
    WHERE sell_through_rate < 35 AND surplus > 0
),
receivers AS (
    SELECT
        *,
        sum(-surplus) OVER (PARTITION BY product_id ORDER BY sell_through_rate DESC, store_id) AS last_unit
    FROM positions
    WHERE sell_through_rate >= 65 AND surplus < 0
)
SELECT
    product_id,
    donors.store_id AS from_store_id,
    receivers.store_id AS to_store_id,
    (least(donors.last_unit, receivers.last_unit)
        - greatest(donors.last_unit - donors.surplus, receivers.last_unit + receivers.surplus))::BIGINT AS units
FROM donors JOIN receivers USING (product_id)
WHERE units > 0
