WITH silver AS $silver
SELECT
    region,
    sum(avg_days_of_supply)::DOUBLE / count(avg_days_of_supply) AS avg_days_of_supply,
    count(avg_days_of_supply) AS store_months
FROM $store_kpi
GROUP BY ALL
