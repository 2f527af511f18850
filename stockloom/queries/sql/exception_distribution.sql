WITH silver AS $silver
SELECT
    exception_flag,
    count(*) AS count,
    round(round(((sum(score) * 1000000)::HUGEINT // count(*))::DECIMAL(30, 0) * 0.000001, 5), 1)::DOUBLE
        AS avg_priority_score
FROM (SELECT exception_flag, allocation_priority_score AS score FROM $inventory_exceptions)
GROUP BY ALL
