SELECT * FROM $gold_store_kpi
ORDER BY total_revenue DESC NULLS LAST, store_id NULLS FIRST, region NULLS FIRST, sales_month
LIMIT 10
