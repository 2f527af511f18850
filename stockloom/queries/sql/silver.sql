-- Silver from raw_inventory: amounts enter the metrics as whole units. Doubles go through text to
-- be read in their shortest printed form.
WITH priced AS (
    SELECT
        *,
        CASE WHEN try_cast(COLUMNS('^(price|demand_forecast|competitor_pricing)$')::VARCHAR AS DECIMAL(10, 2)) IS NOT NULL
            THEN try_cast(COLUMNS('^(price|demand_forecast|competitor_pricing)$')::VARCHAR AS DECIMAL(10, 0))::BIGINT * 100
        END AS '\1_cents'
    FROM raw_inventory
)
SELECT * FROM $cleaned
