WITH silver AS $silver,
earning AS (SELECT * FROM $store_kpi WHERE total_revenue > 0)
SELECT
    this.region,
    this.sales_month,
    count(*) AS comparable_stores,
    sum(this.total_revenue)::DOUBLE AS revenue,
    sum(earlier.total_revenue)::DOUBLE AS previous_revenue,
    sum(this.total_revenue - earlier.total_revenue)::DOUBLE * 100 / previous_revenue AS growth_pct
FROM earning AS this
JOIN earning AS earlier
    ON this.store_id = earlier.store_id
    AND this.region IS NOT DISTINCT FROM earlier.region
    AND this.sales_month = earlier.sales_month + INTERVAL 1 YEAR
GROUP BY this.region, this.sales_month
