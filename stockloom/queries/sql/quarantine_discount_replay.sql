-- Every line with a fraction as its discount is written anew, field by field, and loaded.
WITH fields AS (
    SELECT
        *,
        if(place = 11 AND regexp_full_match(value, '[0-9]*[.][0-9]*'), try_cast(value AS DECIMAL(34, 30)) * 100, NULL)
            AS percent
    FROM $export_fields
),
landing_lines AS (
    SELECT
        line_id,
        file_name,
        line_no,
        string_agg('"' || replace(coalesce(percent::INT::VARCHAR, value, ''), '"', '""') || '"', ',' ORDER BY place)
            AS line_text
    FROM fields
    GROUP BY line_id, file_name, line_no
    HAVING bool_or(percent <= 100 AND percent = floor(percent))
)
SELECT * FROM $loaded_lines
