SELECT order_id, event_date, user_id, os_name, city, service_name, delivery_type, order_price FROM $own_orders
