WITH all_silver AS $silver,
latest AS (SELECT date_trunc('month', max(sale_date))::DATE FROM all_silver),
silver AS (SELECT * FROM all_silver WHERE sale_date >= (SELECT * FROM latest))
SELECT
    store_id,
    (SELECT * FROM latest) AS sales_month,
    count(*) AS overstock_count,
    count(DISTINCT product_id) AS overstock_products
FROM $inventory_exceptions
WHERE store_id IS NOT NULL AND exception_flag = 'Overstock Risk'
GROUP BY store_id
