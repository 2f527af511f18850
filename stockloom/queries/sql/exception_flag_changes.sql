WITH sides AS (
    (WITH silver AS $silver SELECT 'old' AS side, * FROM $inventory_exceptions)
    UNION ALL
    (WITH silver AS $merged_silver SELECT 'new' AS side, * FROM $inventory_exceptions)
),
paired AS (
    SELECT
        store_id, region, product_id, category, seasonality,
        max(exception_flag) FILTER (side = 'old') AS old_flag,
        max(exception_flag) FILTER (side = 'new') AS new_flag,
        max(allocation_priority_score::DOUBLE) FILTER (side = 'old') AS old_score,
        max(allocation_priority_score::DOUBLE) FILTER (side = 'new') AS new_score
    FROM sides
    GROUP BY ALL
)
SELECT
    store_id, region, product_id, category, seasonality,
    CASE
        WHEN coalesce(old_flag, 'Healthy') = 'Healthy' THEN 'raised'
        WHEN coalesce(new_flag, 'Healthy') = 'Healthy' THEN 'cleared'
        ELSE 'changed'
    END AS change_type,
    old_flag, new_flag, old_score, new_score
FROM paired
WHERE coalesce(old_flag, 'Healthy') <> coalesce(new_flag, 'Healthy')
