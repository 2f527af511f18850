SELECT * FROM (VALUES
    ('bronze', (SELECT count(*) FROM raw_inventory)),
    ('silver', (SELECT count(*) FROM $silver))
) AS layers(layer, row_count)
