WITH reports AS (
    SELECT *, avg(units_sold) OVER (PARTITION BY store_id, product_id, category, seasonality) AS usual
    FROM $silver
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND units_sold >= 0
)
SELECT
    category,
    weather_condition,
    count(*) AS record_count,
    sum(units_sold)::BIGINT AS total_units_sold,
    fsum(usual) AS usual_units,
    100 * total_units_sold / nullif(usual_units, 0) AS sales_index
FROM reports
GROUP BY category, weather_condition
