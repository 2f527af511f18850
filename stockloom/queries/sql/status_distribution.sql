WITH silver AS $silver
SELECT
    inventory_status,
    record_count,
    round(record_count * 10000 // (SELECT count(*) FROM silver) * 0.01, 1)::DOUBLE AS pct_of_total
FROM (SELECT inventory_status, count(*) AS record_count FROM silver GROUP BY ALL)
