WITH regions AS (SELECT region, sum(revenue) AS revenue FROM $silver GROUP BY ALL)
SELECT
    region,
    revenue::DOUBLE AS total_revenue,
    round(
        ((revenue * 1000000)::HUGEINT // nullif((sum(revenue) OVER () * 100)::HUGEINT, 0))::BIGINT * 0.01,
        1
    )::DOUBLE AS pct_of_total
FROM regions
