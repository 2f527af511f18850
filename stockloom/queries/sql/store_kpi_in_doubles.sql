-- The store KPIs of a relation named silver, with doubles for decimals.
SELECT * REPLACE (
    total_revenue::DOUBLE AS total_revenue,
    avg_inventory::DOUBLE AS avg_inventory,
    avg_sell_through_rate::DOUBLE AS avg_sell_through_rate,
    avg_days_of_supply::DOUBLE AS avg_days_of_supply,
    avg_forecast_variance_pct::DOUBLE AS avg_forecast_variance_pct,
    promo_revenue::DOUBLE AS promo_revenue,
    non_promo_revenue::DOUBLE AS non_promo_revenue,
    mom_revenue_growth_pct::DOUBLE AS mom_revenue_growth_pct
)
FROM $store_kpi
