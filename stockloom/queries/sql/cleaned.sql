-- The valid rows of a relation named priced, cleaned, with exact decimals. Besides the bronze or
-- feed columns, priced holds each amount in cents as it is to enter the metrics.
-- DuckDB divides decimals as doubles, so each quotient is cut off one place further in integers
-- and then rounded.
WITH typed AS (
    SELECT
        *,
        units_sold::HUGEINT AS sold,
        inventory_level::HUGEINT AS stock,
        array_to_string(
            [upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(category, ' ')), ' ')], ' '
        ) AS category_title,
        array_to_string(
            [upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(region, ' ')), ' ')], ' '
        ) AS region_title
    FROM priced
)
SELECT
    obs_date AS sale_date,
    trim(store_id, ' ') AS store_id,
    trim(product_id, ' ') AS product_id,
    category_title AS category,
    region_title AS region,
    inventory_level,
    units_sold,
    units_ordered,
    try_cast(demand_forecast::VARCHAR AS DECIMAL(10, 2)) AS demand_forecast,
    try_cast(price::VARCHAR AS DECIMAL(10, 2)) AS price,
    COLUMNS('^(discount|record_id|received_at)$'),
    trim(weather_condition, ' ') AS weather_condition,
    holiday_promotion AS is_promotion,
    try_cast(competitor_pricing::VARCHAR AS DECIMAL(10, 2)) AS competitor_price,
    trim(seasonality, ' ') AS seasonality,
    round((sold * price_cents * (100 - discount::HUGEINT))::DECIMAL(30, 0) * 0.0001, 2) AS revenue,
    round((sold * 100000 // nullif(sold + stock, 0))::BIGINT * 0.001, 2) AS sell_through_rate,
    round(7 * round((stock * 1000000000000 // nullif(sold, 0))::DECIMAL(23, 0) * 0.000000000001, 11), 1)
        AS days_of_supply,
    round(((100 * sold - demand_forecast_cents) * 100000 // nullif(demand_forecast_cents, 0))::BIGINT * 0.001, 2)
        AS actual_vs_forecast_pct,
    (price_cents - competitor_pricing_cents)::BIGINT * 0.01 AS price_vs_competitor,
    CASE
        WHEN stock = 0 THEN 'Stockout'
        WHEN sold = 0 AND stock > 50 THEN 'Dead Stock'
        WHEN stock < 10 THEN 'Low Stock'
        WHEN sell_through_rate < 25 THEN 'Overstock Risk'
        ELSE 'Healthy'
    END AS inventory_status
FROM typed
WHERE obs_date IS NOT NULL AND sold + stock IS NOT NULL AND price_cents > 0
