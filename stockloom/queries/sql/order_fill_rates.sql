WITH weeks AS (
    SELECT *, date_trunc('week', sale_date)::DATE AS monday
    FROM $silver
    QUALIFY row_number() OVER (
        PARTITION BY store_id, product_id, monday
        ORDER BY sale_date DESC, inventory_level DESC, units_sold DESC, units_ordered DESC NULLS LAST
    ) = 1
),
orders AS (
    SELECT
        product_id,
        date_trunc('month', earlier.sale_date)::DATE AS order_month,
        earlier.units_ordered AS wanted,
        least(greatest(later.inventory_level::BIGINT + later.units_sold - earlier.inventory_level, 0), wanted)
            AS arrived,
        later.inventory_status = 'Stockout' AS ran_out
    FROM weeks AS earlier JOIN weeks AS later USING (store_id, product_id)
    WHERE later.monday = earlier.monday + 7
        AND earlier.units_ordered > 0
        AND least(earlier.inventory_level, later.inventory_level) >= 0
)
SELECT
    product_id,
    order_month,
    count(*) AS order_count,
    sum(wanted)::BIGINT AS units_ordered,
    sum(arrived)::BIGINT AS units_received,
    100 * units_received / units_ordered AS fill_rate_pct,
    count(*) FILTER (arrived < wanted) AS short_orders,
    count(*) FILTER (arrived < wanted AND ran_out) AS short_stockouts
FROM orders
GROUP BY product_id, order_month
