SELECT
    side,
    row_number() OVER (
        PARTITION BY side ORDER BY if(side = 'top', -total_revenue, total_revenue), store_id
    )::INT AS position,
    store_id,
    total_revenue
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM $store_scatter)
WHERE total_revenue IS NOT NULL
QUALIFY position <= 10
