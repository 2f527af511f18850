WITH silver AS $silver
SELECT
    store_id, region, product_id, category, seasonality,
    COLUMNS('^(avg_.*|total_revenue)$')::DOUBLE AS '\1',
    exception_flag,
    allocation_priority_score::DOUBLE AS allocation_priority_score
FROM $inventory_exceptions
