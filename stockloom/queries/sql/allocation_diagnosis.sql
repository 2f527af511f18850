WITH slices AS (
    SELECT
        store_id,
        category,
        round(((sum(rate) * 10000000)::HUGEINT // count(rate))::DECIMAL(30, 0) * 0.0000001, 6)::DOUBLE
            AS avg_sell_through,
        round(
            (((sum(units_sold) - sum(demand_forecast)) * 100)::HUGEINT * 100000
                // nullif((sum(demand_forecast) * 100)::HUGEINT, 0))::BIGINT * 0.001,
            2
        )::DOUBLE AS actual_vs_forecast_pct
    FROM (SELECT *, sell_through_rate AS rate FROM $silver)
    GROUP BY ALL
)
SELECT
    *,
    coalesce(avg_sell_through < 35 AND actual_vs_forecast_pct BETWEEN -5 AND 5, false) AS allocation_problem
FROM slices
