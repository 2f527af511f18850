WITH months AS (
    SELECT store_id, date_trunc('month', sale_date)::DATE AS sales_month, sum(revenue) AS revenue
    FROM $silver
    GROUP BY ALL
)
SELECT
    this.store_id,
    this.sales_month,
    this.revenue::DOUBLE AS revenue,
    earlier.revenue::DOUBLE AS previous_revenue,
    (this.revenue - earlier.revenue)::DOUBLE * 100 / nullif(earlier.revenue, 0)::DOUBLE AS growth_pct
FROM months AS this
JOIN months AS earlier
    ON this.store_id = earlier.store_id AND this.sales_month = earlier.sales_month + INTERVAL 1 MONTH
WHERE this.sales_month = (SELECT max(sales_month) FROM months) AND this.revenue < earlier.revenue
