WITH products AS (
    SELECT product_id, sum(revenue) AS total, greatest(sum(revenue), 0) AS earned
    FROM $silver
    WHERE product_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, sum(earned) OVER (ORDER BY earned DESC, product_id) AS so_far, sum(earned) OVER () AS whole
    FROM products
)
SELECT
    product_id,
    total::DOUBLE AS total_revenue,
    so_far::DOUBLE * 100 / nullif(whole, 0)::DOUBLE AS cumulative_pct,
    CASE
        WHEN so_far - earned < 0.80 * whole THEN 'A'
        WHEN so_far - earned < 0.95 * whole THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
