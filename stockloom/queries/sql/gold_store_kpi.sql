WITH silver AS $silver
SELECT * FROM $store_kpi_in_doubles
