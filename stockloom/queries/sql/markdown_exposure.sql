WITH positions AS (
    SELECT
        *,
        sale_date + age_days AS today,
        (date_trunc('quarter', today + INTERVAL 1 MONTH) + INTERVAL 2 MONTH)::DATE - 1 AS season_end,
        greatest(inventory_level - greatest(units_sold, 0) * (season_end - today) // 7, 0) AS leftover
    FROM $current_stock_position
    WHERE is_current
)
SELECT
    store_id,
    season_end,
    count(*) AS positions,
    count(*) FILTER (leftover > 0) AS exposed_positions,
    sum(leftover)::BIGINT AS leftover_units,
    sum(leftover * price::DECIMAL(10, 2))::DOUBLE AS leftover_value
FROM positions
GROUP BY ALL
