WITH registry AS $registry_bootstrap, user_activity AS $funnel_activity
SELECT event_date, user_id, service_name, delivery_type, os_name, order_arr, m.first_order_dt,
       m.first_order_id_arr,
       CASE WHEN r.first_order_dt IS NOT NULL THEN 'registry' WHEN len(order_arr) > 0 THEN 'own'
            ELSE 'none' END AS origin
FROM $daily_rows m
LEFT JOIN registry r USING (user_id, service_name, delivery_type)
