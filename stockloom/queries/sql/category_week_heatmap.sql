WITH silver AS $silver
SELECT category, sales_week, sum(avg_sell_through)::DOUBLE / count(avg_sell_through) AS avg_sell_through
FROM $category_trends
GROUP BY ALL
