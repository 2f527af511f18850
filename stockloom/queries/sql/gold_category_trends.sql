WITH silver AS $silver
SELECT * EXCLUDE (record_count) REPLACE (
    weekly_revenue::DOUBLE AS weekly_revenue,
    weekly_demand_forecast::DOUBLE AS weekly_demand_forecast,
    avg_sell_through::DOUBLE AS avg_sell_through,
    avg_our_price::DOUBLE AS avg_our_price,
    avg_competitor_price::DOUBLE AS avg_competitor_price,
    avg_price_gap::DOUBLE AS avg_price_gap,
    cumulative_revenue::DOUBLE AS cumulative_revenue,
    wow_revenue_growth_pct::DOUBLE AS wow_revenue_growth_pct,
    actual_vs_forecast_pct::DOUBLE AS actual_vs_forecast_pct
)
FROM $category_trends
