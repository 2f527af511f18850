WITH silver AS $silver
SELECT
    CASE grouping(region, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'region' ELSE 'total' END AS level,
    region,
    store_id,
    count(*) FILTER (exception_flag = 'Overstock Risk') AS overstock_count,
    count(*) FILTER (exception_flag = 'Slow Moving') AS slow_mover_count,
    count(*) FILTER (exception_flag = 'Stockout') AS stockout_count
FROM $inventory_exceptions
GROUP BY ROLLUP (region, store_id)
HAVING count(*) > 0
