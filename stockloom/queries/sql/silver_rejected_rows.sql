SELECT
    *,
    concat_ws(
        ',',
        if(units_sold IS NULL, 'null_units_sold', NULL),
        if(inventory_level IS NULL, 'null_inventory', NULL),
        if(obs_date IS NULL, 'null_date', NULL),
        if(try_cast(price::VARCHAR AS DECIMAL(10, 2)) IS NULL OR price < 0.5, 'bad_price', NULL)
    ) AS reasons
FROM raw_inventory
WHERE reasons <> ''
