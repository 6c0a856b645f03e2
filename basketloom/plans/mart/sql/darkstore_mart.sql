WITH registry AS $first_orders, pairs AS (SELECT * REPLACE ('' AS store_id) FROM $darkstore_pairs)
SELECT * FROM $darkstore_rows
