SELECT
    category,
    date_trunc('week', sale_date)::DATE AS sales_week,
    count(*) FILTER (is_promotion = 1) AS promo_rows,
    count(*) FILTER (is_promotion = 0) AS non_promo_rows,
    coalesce(sum(units_sold) FILTER (is_promotion = 1), 0)::BIGINT AS promo_units,
    coalesce(sum(units_sold) FILTER (is_promotion = 0), 0)::BIGINT AS non_promo_units,
    100 * ((promo_units / nullif(promo_rows, 0)) / (nullif(non_promo_units, 0) / non_promo_rows) - 1)
        AS lift_pct
FROM $silver
GROUP BY category, sales_week
