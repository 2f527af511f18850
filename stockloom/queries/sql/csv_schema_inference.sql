WITH seen AS (
    SELECT
        file_name,
        place,
        CASE
            WHEN bool_and(fits_int) THEN 'int'
            WHEN bool_and(fits_bigint) THEN 'bigint'
            WHEN bool_and(fits_double) THEN 'double'
            WHEN bool_and(fits_date) THEN 'date'
        END AS narrowest,
        count(*) AS value_count,
        count(*) FILTER (misfit) AS misfit_count
    FROM $export_fields
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT
    file_name,
    header AS column_name,
    coalesce(narrowest, 'string') AS inferred_type,
    coalesce(value_count, 0) AS value_count,
    coalesce(misfit_count, 0) AS misfit_count
FROM (SELECT file_name, unnest(range(1, 16)) AS place FROM (SELECT DISTINCT file_name FROM landing_lines))
JOIN $export_columns USING (place)
LEFT JOIN seen USING (file_name, place)
