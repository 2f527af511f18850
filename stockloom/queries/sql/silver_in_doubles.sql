-- The rows of a relation named silver, with doubles for decimals.
SELECT * REPLACE (
    demand_forecast::DOUBLE AS demand_forecast,
    price::DOUBLE AS price,
    competitor_price::DOUBLE AS competitor_price,
    revenue::DOUBLE AS revenue,
    sell_through_rate::DOUBLE AS sell_through_rate,
    days_of_supply::DOUBLE AS days_of_supply,
    actual_vs_forecast_pct::DOUBLE AS actual_vs_forecast_pct,
    price_vs_competitor::DOUBLE AS price_vs_competitor
)
FROM silver
