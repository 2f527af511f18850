-- The valid feed records as silver rows, each once, with record_id and received_at.
WITH raw_inventory AS (SELECT DISTINCT * FROM inventory_feed)
SELECT * FROM $silver
