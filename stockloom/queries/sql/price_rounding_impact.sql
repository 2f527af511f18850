WITH whole AS (SELECT category, sum(revenue) AS total FROM $silver GROUP BY ALL),
cents AS (
    SELECT category, sum(revenue) AS exact FROM $silver_with_cents GROUP BY ALL
),
categories AS (
    SELECT cents.*, coalesce(whole.total, exact * 0) AS published
    FROM cents LEFT JOIN whole ON cents.category IS NOT DISTINCT FROM whole.category
)
SELECT
    category,
    published::DOUBLE AS published_revenue,
    exact::DOUBLE AS cent_revenue,
    (published - exact)::DOUBLE AS overstatement,
    overstatement * 100 / nullif(cent_revenue, 0) AS overstatement_pct
FROM categories
