SELECT
    product_id,
    date_trunc('month', sale_date)::DATE AS sales_month,
    count(*) AS record_count,
    sum(demand_forecast)::DOUBLE AS total_demand_forecast,
    sum(units_sold - demand_forecast)::DOUBLE * 100 / total_demand_forecast AS bias_pct,
    sum(abs(units_sold - demand_forecast))::DOUBLE * 100 / total_demand_forecast AS abs_error_pct,
    count(*) FILTER (actual_vs_forecast_pct < -20) AS under_forecast_rows,
    count(*) FILTER (actual_vs_forecast_pct > 20) AS over_forecast_rows
FROM $silver
WHERE demand_forecast > 0
GROUP BY product_id, sales_month
