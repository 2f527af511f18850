-- Fifteen rows per data line of landing_lines: each field's value and the types that it fits.
WITH export_columns AS $export_columns,
data_lines AS (
    SELECT
        *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){15}') AS splits,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS fields
    FROM landing_lines
    WHERE trim(line_text, ' ') <> ''
        AND line_text <> (SELECT string_agg(header, ',' ORDER BY place) FROM export_columns)
),
spread AS (
    SELECT * EXCLUDE (fields), if(splits, fields[place], NULL) AS field
    FROM (SELECT *, unnest(range(1, 16)) AS place FROM data_lines)
)
SELECT
    * EXCLUDE (field),
    nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') AS value,
    regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL AS fits_bigint,
    fits_bigint AND try_cast(value AS INT) IS NOT NULL AS fits_int,
    regexp_full_match(value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND coalesce(isfinite(try_cast(value AS DOUBLE)), false) AS fits_double,
    regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND coalesce(try_cast(value AS DATE) >= DATE '0001-01-01', false) AS fits_date,
    value IS NOT NULL AND NOT CASE bronze_type
        WHEN 'int' THEN fits_int WHEN 'double' THEN fits_double WHEN 'date' THEN fits_date ELSE true
    END AS misfit
FROM spread JOIN export_columns USING (place)
