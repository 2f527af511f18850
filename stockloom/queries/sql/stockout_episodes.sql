WITH days AS (
    SELECT
        store_id, product_id, sale_date,
        bool_or(inventory_status = 'Stockout') AS is_out,
        greatest(max(demand_forecast - units_sold) FILTER (inventory_status = 'Stockout'), 0) AS missed
    FROM $silver
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (NOT is_out) OVER series AS spell, lead(sale_date) OVER series AS next_date
    FROM days
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY sale_date)
)
SELECT
    store_id,
    product_id,
    min(sale_date) AS start_date,
    max(sale_date) AS end_date,
    count(*) AS observed_dates,
    arg_max_null(next_date, sale_date) AS recovered_date,
    sum(missed)::DOUBLE AS missed_units
FROM numbered
WHERE is_out
GROUP BY store_id, product_id, spell
