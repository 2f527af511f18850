-- The fields of an export, in file order.
SELECT * FROM (VALUES
    (1, 'Date', 'obs_date', 'date'),
    (2, 'Store ID', 'store_id', 'string'),
    (3, 'Product ID', 'product_id', 'string'),
    (4, 'Category', 'category', 'string'),
    (5, 'Region', 'region', 'string'),
    (6, 'Inventory Level', 'inventory_level', 'int'),
    (7, 'Units Sold', 'units_sold', 'int'),
    (8, 'Units Ordered', 'units_ordered', 'int'),
    (9, 'Demand Forecast', 'demand_forecast', 'double'),
    (10, 'Price', 'price', 'double'),
    (11, 'Discount', 'discount', 'int'),
    (12, 'Weather Condition', 'weather_condition', 'string'),
    (13, 'Holiday/Promotion', 'holiday_promotion', 'int'),
    (14, 'Competitor Pricing', 'competitor_pricing', 'double'),
    (15, 'Seasonality', 'seasonality', 'string')
) AS columns(place, header, bronze_name, bronze_type)
