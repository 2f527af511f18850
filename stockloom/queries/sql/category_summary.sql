WITH silver AS $silver
SELECT
    category,
    count(*) AS weeks_of_data,
    sum(weekly_revenue)::DOUBLE AS total_revenue,
    round(((sum(growth) * 10000000)::HUGEINT // count(growth))::DECIMAL(30, 0) * 0.0000001, 6)::DOUBLE
        AS avg_wow_growth
FROM (SELECT *, wow_revenue_growth_pct AS growth FROM $category_trends)
GROUP BY ALL
