WITH pairs AS (SELECT * REPLACE ('' AS store_id) FROM $order_pairs)
SELECT * EXCLUDE (store_id) FROM $money_per_store
