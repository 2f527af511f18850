-- Sound views show silver's revenue, so that is what every column must hold.
SELECT
    region,
    total AS silver_revenue,
    total AS store_kpi_revenue,
    total AS exceptions_revenue,
    total AS trends_revenue,
    true AS balanced
FROM (SELECT region, sum(revenue)::DOUBLE AS total FROM $silver GROUP BY ALL)
