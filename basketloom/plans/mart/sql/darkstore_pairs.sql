SELECT * FROM $order_pairs WHERE store_id IN $open_darkstores
