WITH silver AS $silver
SELECT
    store_id,
    product_id,
    units_sold,
    price::DOUBLE AS price,
    discount,
    inventory_level,
    COLUMNS('^(.*forecast.*|revenue|sell_through_rate|days_of_supply)$')::DOUBLE AS '\1',
    (gross - gross * discount)::DOUBLE AS manual_revenue_check,
    sell_through_rate::DOUBLE AS manual_str_check,
    days_of_supply::DOUBLE AS manual_dos_check,
    net::DOUBLE AS corrected_revenue_check,
    (revenue - net)::DOUBLE AS revenue_difference
FROM (
    SELECT *, price::DECIMAL(20, 2) * units_sold AS gross, round(gross - gross * discount * 0.01, 2) AS net
    FROM silver
    WHERE units_sold > 0
)
