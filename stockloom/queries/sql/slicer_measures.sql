-- By brute force: every selection against every row.
WITH matched AS (
    SELECT
        selection_id,
        count(*) AS records,
        count(*) FILTER (inventory_status = 'Stockout') AS stockouts,
        sum(units_sold) AS units,
        sum(inventory_level) AS stock,
        sum(revenue) AS revenue
    FROM slicer_selections AS chosen
    JOIN $silver AS seen
        ON (chosen.store_id IS NULL OR chosen.store_id = seen.store_id)
        AND (chosen.region IS NULL OR chosen.region = seen.region)
        AND (chosen.category IS NULL OR chosen.category = seen.category)
        AND sale_date BETWEEN coalesce(date_from, sale_date) AND coalesce(date_to, sale_date)
    GROUP BY ALL
)
SELECT
    selection_id,
    coalesce(records, 0) AS record_count,
    coalesce(stockouts, 0) AS stockout_rows,
    units::BIGINT AS total_units_sold,
    revenue::DOUBLE AS total_revenue,
    100 * units / nullif(units + stock, 0) AS sell_through_rate
FROM slicer_selections LEFT JOIN matched USING (selection_id)
