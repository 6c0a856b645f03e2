SELECT * FROM $first_orders WHERE first_order_dt <= DATE '2023-09-30'
