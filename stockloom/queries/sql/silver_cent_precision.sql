WITH silver AS $silver_with_cents
SELECT * FROM $silver_in_doubles
