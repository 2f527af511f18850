SELECT
    category,
    region,
    coalesce(['below', 'level', 'above'][2 + sign(price_vs_competitor)], 'unknown') AS price_position,
    count(*) AS record_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY category, region) AS pct_of_records,
    sum(revenue)::DOUBLE AS total_revenue,
    sum(price - competitor_price)::DOUBLE / count(competitor_price) AS avg_price_gap,
    sum(sell_through_rate)::DOUBLE / count(sell_through_rate) AS avg_sell_through
FROM $silver
GROUP BY category, region, price_position
