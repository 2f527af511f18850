WITH silver AS $silver,
products AS (
    SELECT
        category,
        product_id,
        date_trunc('month', sale_date) AS month,
        sum(units_sold) AS units,
        (sum(revenue) * 100)::HUGEINT AS cents
    FROM silver
    WHERE revenue IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        coalesce(this.category, earlier.category) AS category,
        coalesce(this.month, earlier.month + INTERVAL 1 MONTH)::DATE AS sales_month,
        coalesce(this.cents, 0) AS cents_now,
        coalesce(earlier.cents, 0) AS cents_before,
        coalesce(this.product_id = earlier.product_id AND this.units > 0 AND earlier.units > 0, false)
            AS continued,
        if(continued, (this.units - earlier.units) * earlier.cents * 100000 // earlier.units, 0) AS cut_off,
        round(round(cut_off::DECIMAL(32, 0) * 0.00001, 4))::HUGEINT AS volume
    FROM products AS this
    FULL JOIN products AS earlier
        ON this.category IS NOT DISTINCT FROM earlier.category
        AND this.product_id IS NOT DISTINCT FROM earlier.product_id
        AND this.month = earlier.month + INTERVAL 1 MONTH
)
SELECT
    category,
    sales_month,
    sum(cents_now) / 100 AS revenue,
    sum(cents_before) / 100 AS previous_revenue,
    sum(volume) / 100 AS volume_effect,
    sum(if(continued, cents_now - cents_before - volume, 0)) / 100 AS price_effect,
    sum(if(continued, 0, cents_now - cents_before)) / 100 AS assortment_effect
FROM compared
WHERE sales_month > (SELECT min(sale_date) FROM silver)
    AND sales_month <= (SELECT max(sale_date) FROM silver)
GROUP BY ALL
