WITH weeks AS (
    SELECT category, date_trunc('week', sale_date)::DATE AS sales_week, sum(revenue) AS revenue
    FROM $silver
    GROUP BY ALL
)
SELECT
    this.category,
    this.sales_week,
    this.revenue::DOUBLE AS revenue,
    earlier.revenue::DOUBLE AS previous_revenue,
    (this.revenue - earlier.revenue)::DOUBLE * 100 / nullif(earlier.revenue, 0)::DOUBLE AS growth_pct,
    ['declining', 'flat', 'growing'][2 + sign(this.revenue - earlier.revenue)] AS trend
FROM weeks AS this
LEFT JOIN weeks AS earlier
    ON this.category IS NOT DISTINCT FROM earlier.category AND this.sales_week = earlier.sales_week + 7
