WITH silver AS $silver
SELECT
    CASE
        WHEN rate >= 65 THEN 'High Performer (65%+)'
        WHEN rate >= 45 THEN 'On Track (45-64%)'
        WHEN rate >= 25 THEN 'Monitor (25-44%)'
        ELSE 'Underperforming (<25%)'
    END AS performance_tier,
    count(*) AS record_count,
    round(round(((sum(rate) * 10000000)::HUGEINT // count(rate))::DECIMAL(30, 0) * 0.0000001, 6), 1)::DOUBLE
        AS avg_sell_through
FROM (SELECT sell_through_rate AS rate FROM silver)
GROUP BY ALL
