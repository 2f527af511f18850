SELECT
    line_id, file_name, line_no, line_text,
    if(splits, 'bad_value', 'field_count') AS reason,
    arg_min(bronze_name, place) FILTER (misfit) AS bad_column
FROM $export_fields
WHERE misfit OR NOT splits
GROUP BY ALL
