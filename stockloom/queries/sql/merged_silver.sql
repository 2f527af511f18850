-- Silver after the last record received for each day, store and product has replaced its rows.
WITH winners AS (
    SELECT * EXCLUDE (received_at)
    FROM $feed_silver
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sale_date, store_id, product_id ORDER BY received_at DESC, record_id DESC
    ) = 1
)
SELECT * FROM $silver ANTI JOIN winners USING (sale_date, store_id, product_id)
UNION ALL BY NAME
SELECT * FROM winners
