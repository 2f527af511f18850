-- Silver from raw_inventory when amounts keep their cents inside the metrics.
WITH priced AS (
    SELECT
        *,
        (try_cast(COLUMNS('^(price|demand_forecast|competitor_pricing)$')::VARCHAR AS DECIMAL(10, 2)) * 100)::BIGINT
            AS '\1_cents'
    FROM raw_inventory
)
SELECT * FROM $cleaned
