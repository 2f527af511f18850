WITH silver AS $silver,
claims AS (
    SELECT 'store' AS entity, store_id AS entity_id, region AS attribute_value, sale_date FROM silver
    UNION ALL
    SELECT 'product', product_id, category, sale_date FROM silver
),
counted AS (
    SELECT
        entity, entity_id, attribute_value,
        count(*) AS record_count,
        min(sale_date) AS first_date,
        max(sale_date) AS last_date
    FROM claims
    WHERE entity_id IS NOT NULL AND attribute_value IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER (PARTITION BY entity, entity_id ORDER BY record_count DESC, attribute_value) = 1 AS is_main
FROM counted
QUALIFY count(*) OVER (PARTITION BY entity, entity_id) > 1
