WITH momentum AS $category_momentum
SELECT * EXCLUDE (trend)
FROM momentum
WHERE trend = 'declining' AND sales_week = (SELECT max(sales_week) FROM momentum)
