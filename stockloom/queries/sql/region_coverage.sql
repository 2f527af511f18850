SELECT
    region,
    count(DISTINCT store_id) AS stores_in_region,
    count(DISTINCT category) AS categories,
    count(*) AS total_records
FROM raw_inventory
GROUP BY ALL
