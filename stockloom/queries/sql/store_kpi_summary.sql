WITH silver AS $silver,
kpi AS (SELECT *, avg_sell_through_rate AS rate FROM $store_kpi)
SELECT
    count(*) AS total_rows,
    count(DISTINCT store_id) AS unique_stores,
    count(DISTINCT sales_month) AS months_covered,
    min(total_revenue)::DOUBLE AS min_store_revenue,
    max(total_revenue)::DOUBLE AS max_store_revenue,
    round(((sum(rate) * 10000000)::HUGEINT // count(rate))::DECIMAL(30, 0) * 0.0000001, 6)::DOUBLE
        AS overall_avg_sell_through
FROM kpi
