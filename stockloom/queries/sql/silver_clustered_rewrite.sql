WITH silver AS $silver
SELECT
    store_id,
    category,
    count(*) AS row_count,
    min(sale_date) AS first_date,
    max(sale_date) AS last_date,
    sum(units_sold)::BIGINT AS total_units_sold,
    sum(revenue)::DOUBLE AS total_revenue
FROM silver
GROUP BY ALL
