-- The category trends of a relation named silver, with exact decimals and each row's record_count.
WITH weeks AS (
    SELECT
        category, region, seasonality,
        sale_date - (isodow(sale_date) - 1)::INT AS sales_week,
        count(*) AS record_count,
        sum(COLUMNS('^(revenue|units_sold|demand_forecast)$')) AS 'sum_\1',
        round(
            ((sum(COLUMNS('^(sell_through_rate|price|competitor_price|gap)$')) * 10000000)::HUGEINT
                // count(COLUMNS('^(sell_through_rate|price|competitor_price|gap)$')))::BIGINT
                * 0.0000001,
            6
        ) AS 'mean_\1',
        sum(if(is_promotion = 1, units_sold, 0))::BIGINT AS promo_units,
        sum(if(is_promotion = 0, units_sold, 0))::BIGINT AS non_promo_units
    FROM (SELECT *, price - competitor_price AS gap FROM silver)
    GROUP BY category, region, seasonality, sales_week
),
compared AS (
    SELECT *, lag(sum_revenue) OVER series AS previous, sum(sum_revenue) OVER series AS so_far
    FROM weeks
    WINDOW series AS (PARTITION BY category ORDER BY sales_week, region NULLS FIRST, seasonality NULLS FIRST)
)
SELECT
    category, region, seasonality, sales_week,
    record_count,
    sum_revenue AS weekly_revenue,
    sum_units_sold::BIGINT AS weekly_units_sold,
    sum_demand_forecast AS weekly_demand_forecast,
    round(mean_sell_through_rate, 2) AS avg_sell_through,
    round(mean_price, 2) AS avg_our_price,
    round(mean_competitor_price, 2) AS avg_competitor_price,
    round(mean_gap, 2) AS avg_price_gap,
    promo_units,
    non_promo_units,
    so_far AS cumulative_revenue,
    round(100 * round(
        (((sum_revenue - previous) * 100)::HUGEINT * 10000000
            // nullif((previous * 100)::HUGEINT, 0))::DECIMAL(30, 0) * 0.0000001,
        6
    ), 2) AS wow_revenue_growth_pct,
    round(
        (((sum_units_sold - sum_demand_forecast) * 100)::HUGEINT * 100000
            // nullif((sum_demand_forecast * 100)::HUGEINT, 0))::BIGINT * 0.001,
        2
    ) AS actual_vs_forecast_pct
FROM compared
