WITH deliveries AS (
    SELECT
        trim(store_id, ' ') AS store_id,
        received_at::DATE - obs_date AS delay,
        row_number() OVER (PARTITION BY record_id) = 1 AS is_first
    FROM inventory_feed
)
SELECT
    store_id,
    count(*) FILTER (is_first) AS records,
    count(*) FILTER (NOT is_first) AS redeliveries,
    count(*) FILTER (is_first AND delay > 7) AS late_records,
    avg(delay) FILTER (is_first) AS avg_delay_days,
    max(delay)::INT AS max_delay_days
FROM deliveries
GROUP BY ALL
