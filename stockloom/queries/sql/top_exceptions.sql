SELECT store_id, category, exception_flag, avg_sell_through, avg_days_supply, allocation_priority_score
FROM $exception_worklist
ORDER BY
    allocation_priority_score DESC,
    store_id NULLS FIRST,
    region NULLS FIRST,
    product_id NULLS FIRST,
    category NULLS FIRST,
    seasonality NULLS FIRST
LIMIT 15
