WITH silver AS $merged_silver
SELECT * FROM $silver_in_doubles
