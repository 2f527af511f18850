WITH profile AS (
    SELECT
        count(*) AS total_records,
        count(DISTINCT COLUMNS('^(store_id|product_id|category|region)$')) AS 'distinct_\1',
        nullif(count(*), 0) - count(COLUMNS('^(.+)$')) AS 'missing_\1',
        min(COLUMNS('^(.+)$')) AS 'min_\1',
        max(COLUMNS('^(.+)$')) AS 'max_\1',
        avg(units_sold) AS avg_units_sold
    FROM raw_inventory
)
SELECT
    total_records,
    distinct_store_id AS unique_stores,
    distinct_product_id AS unique_products,
    distinct_category AS unique_categories,
    distinct_region AS unique_regions,
    min_obs_date AS earliest_date,
    max_obs_date AS latest_date,
    missing_units_sold AS null_units_sold,
    missing_inventory_level AS null_inventory,
    missing_price AS null_price,
    missing_demand_forecast AS null_forecast,
    min_units_sold,
    max_units_sold,
    avg_units_sold,
    min_inventory_level AS min_inventory,
    max_inventory_level AS max_inventory,
    min_price,
    max_price
FROM profile
