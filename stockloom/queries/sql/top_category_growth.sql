SELECT category, sales_week, weekly_revenue, wow_revenue_growth_pct, actual_vs_forecast_pct
FROM $gold_category_trends
WHERE wow_revenue_growth_pct IS NOT NULL
ORDER BY
    wow_revenue_growth_pct DESC,
    category NULLS FIRST,
    region NULLS FIRST,
    seasonality NULLS FIRST,
    sales_week
LIMIT 10
