WITH silver AS $silver,
kpi AS $store_kpi,
stores AS (
    SELECT
        store_id,
        sales_month,
        round((sum(avg_sell_through_rate) * 1000)::BIGINT // count(*) * 0.001, 2)::DOUBLE AS avg_sell_through
    FROM kpi
    WHERE sales_month = (SELECT max(sales_month) FROM kpi)
        AND store_id IS NOT NULL
        AND avg_sell_through_rate IS NOT NULL
    GROUP BY ALL
)
SELECT
    store_id,
    row_number() OVER (ORDER BY avg_sell_through, store_id)::INT AS position,
    sales_month,
    avg_sell_through
FROM stores
QUALIFY position <= 10
