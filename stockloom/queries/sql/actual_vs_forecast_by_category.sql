SELECT
    category,
    sum(units_sold)::BIGINT AS total_units_sold,
    sum(demand_forecast)::DOUBLE AS total_demand_forecast,
    round(
        (((sum(units_sold) - sum(demand_forecast)) * 100)::HUGEINT * 100000
            // nullif((sum(demand_forecast) * 100)::HUGEINT, 0))::BIGINT * 0.001,
        2
    )::DOUBLE AS actual_vs_forecast_pct
FROM $silver
GROUP BY ALL
