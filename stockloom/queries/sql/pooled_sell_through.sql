SELECT
    grouping(region) = 0 AS by_region,
    grouping(category) = 0 AS by_category,
    grouping(sales_month) = 0 AS by_month,
    region, category, sales_month,
    sum(units_sold)::BIGINT AS units_sold,
    sum(inventory_level)::BIGINT AS inventory_level,
    100 * sum(units_sold) / nullif(sum(units_sold) + sum(inventory_level), 0) AS sell_through_rate
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sales_month FROM $silver)
GROUP BY CUBE (region, category, sales_month)
HAVING count(*) > 0
