WITH silver AS $silver,
compared AS (
    SELECT *, lag(sales_month) OVER series AS previous_month, lag(total_revenue) OVER series AS previous
    FROM $store_kpi
    WINDOW series AS (PARTITION BY store_id, region ORDER BY sales_month)
)
SELECT
    store_id, region, sales_month,
    total_revenue::DOUBLE AS total_revenue,
    previous_month,
    previous::DOUBLE AS previous_revenue,
    round(100 * round(
        (((total_revenue - previous) * 100)::HUGEINT * 10000000
            // nullif((previous * 100)::HUGEINT, 0))::DECIMAL(30, 0) * 0.0000001,
        6
    ), 2)::DOUBLE AS mom_revenue_growth_pct
FROM compared
