WITH registry AS $first_orders, pairs AS $darkstore_pairs
SELECT * FROM $darkstore_rows
