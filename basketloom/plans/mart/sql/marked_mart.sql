-- The daily mart with its flags as a list, and whether each row has activity and orders.
SELECT *, list_value(*COLUMNS('_flg')) AS flags, list_contains(flags, 1) AS active, len(order_arr) > 0 AS ordered
FROM $daily_mart
