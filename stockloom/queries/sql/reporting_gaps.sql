WITH weeks AS (
    SELECT DISTINCT store_id, product_id, date_trunc('week', sale_date)::DATE AS week
    FROM $silver
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT
    store_id,
    product_id,
    week + 7 AS first_missing_week,
    next_week - 7 AS last_missing_week,
    ((next_week - week) // 7 - 1)::INT AS missing_weeks
FROM (SELECT *, lead(week) OVER (PARTITION BY store_id, product_id ORDER BY week) AS next_week FROM weeks)
WHERE next_week > week + 7
