SELECT user_id, service_name, delivery_type, event_date AS first_order_dt,
       list_sort(list_distinct(list(order_id))) AS first_order_id_arr
FROM $own_orders
GROUP BY user_id, service_name, delivery_type, event_date
QUALIFY event_date = min(event_date) OVER (PARTITION BY user_id, service_name, delivery_type)
