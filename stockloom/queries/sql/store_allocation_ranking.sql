WITH silver AS $silver,
stores AS (
    SELECT
        store_id,
        count(*) AS group_count,
        round(((sum(score) * 1000000)::HUGEINT // count(*))::DECIMAL(30, 0) * 0.000001, 5)::DOUBLE
            AS avg_priority_score
    FROM (SELECT store_id, allocation_priority_score AS score FROM $inventory_exceptions)
    WHERE store_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY avg_priority_score DESC)::INT AS priority_rank FROM stores
