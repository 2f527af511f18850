-- The origin and the bronze row of each well-formed line of landing_lines.
SELECT
    file_name,
    (max(value) FILTER (place = 1))::DATE AS obs_date,
    (max(value) FILTER (place = 2))::VARCHAR AS store_id,
    (max(value) FILTER (place = 3))::VARCHAR AS product_id,
    (max(value) FILTER (place = 4))::VARCHAR AS category,
    (max(value) FILTER (place = 5))::VARCHAR AS region,
    (max(value) FILTER (place = 6))::INT AS inventory_level,
    (max(value) FILTER (place = 7))::INT AS units_sold,
    (max(value) FILTER (place = 8))::INT AS units_ordered,
    (max(value) FILTER (place = 9))::DOUBLE AS demand_forecast,
    (max(value) FILTER (place = 10))::DOUBLE AS price,
    (max(value) FILTER (place = 11))::INT AS discount,
    (max(value) FILTER (place = 12))::VARCHAR AS weather_condition,
    (max(value) FILTER (place = 13))::INT AS holiday_promotion,
    (max(value) FILTER (place = 14))::DOUBLE AS competitor_pricing,
    (max(value) FILTER (place = 15))::VARCHAR AS seasonality
FROM (
    SELECT * FROM $export_fields
    QUALIFY splits AND NOT bool_or(misfit) OVER (PARTITION BY line_id)
)
GROUP BY line_id, file_name
