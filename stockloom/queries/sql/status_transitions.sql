WITH weeks AS (
    SELECT
        store_id,
        product_id,
        date_trunc('week', sale_date)::DATE AS week,
        last(inventory_status ORDER BY sale_date, inventory_level, units_sold) AS status
    FROM $silver
    GROUP BY ALL
)
SELECT
    this.status AS from_status,
    later.status AS to_status,
    count(*) AS transitions,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY this.status) AS pct_of_from_status
FROM weeks AS this
JOIN weeks AS later
    ON this.store_id = later.store_id AND this.product_id = later.product_id AND this.week + 7 = later.week
GROUP BY this.status, later.status
