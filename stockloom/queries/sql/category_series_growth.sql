WITH silver AS $silver,
compared AS (
    SELECT
        *,
        sum(weekly_revenue) OVER series AS so_far,
        lag(sales_week) OVER series AS previous_week,
        lag(weekly_revenue) OVER series AS previous
    FROM $category_trends
    WINDOW series AS (PARTITION BY category, region, seasonality ORDER BY sales_week)
)
SELECT
    category, region, seasonality, sales_week,
    weekly_revenue::DOUBLE AS weekly_revenue,
    so_far::DOUBLE AS cumulative_revenue,
    previous_week,
    round(100 * round(
        (((weekly_revenue - previous) * 100)::HUGEINT * 10000000
            // nullif((previous * 100)::HUGEINT, 0))::DECIMAL(30, 0) * 0.0000001,
        6
    ), 2)::DOUBLE AS wow_revenue_growth_pct
FROM compared
