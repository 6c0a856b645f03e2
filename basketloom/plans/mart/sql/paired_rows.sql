-- Mart rows from `money`, `activity` and `registry`, which the enclosing statement defines.
-- Money with the store '' pairs with the activity at every store.
SELECT event_date, user_id, appmetrica_device_id_arr, service_name, delivery_type,
       paired.* EXCLUDE (event_date, user_id, appmetrica_device_id_arr, service_name, delivery_type),
       coalesce(r.first_order_id_arr, order_arr) AS first_order_id_arr,
       coalesce(r.first_order_dt, if(len(order_arr) > 0, event_date, NULL)) AS first_order_dt,
       n.first_date AS min_date_overall
FROM (
    SELECT coalesce(m.event_date, a.event_date) AS event_date,
           coalesce(m.user_id, a.user_id) AS user_id,
           coalesce(a.appmetrica_device_id_arr, []) AS appmetrica_device_id_arr,
           coalesce(m.service_name, a.service_name) AS service_name,
           coalesce(m.delivery_type, a.delivery_type) AS delivery_type,
           coalesce(a.store_id, m.store_id) AS store_id,
           coalesce(m.os_name, a.os_name, '') AS os_name,
           coalesce(m.city, a.city, '') AS city,
           coalesce(m.app_version_name, a.app_version_name, '') AS app_version_name,
           coalesce(a.appsflyer_id, '') AS appsflyer_id,
           coalesce(a.ab_arr, []) AS ab_arr,
           list_sort(list_distinct(coalesce(m.loyalty_card_id_arr, []) || coalesce(a.loyalty_card_id_arr, [])))
               AS loyalty_card_id_arr,
           ifnull(COLUMNS('_paid|_amt|net_revenue'), 0)::DECIMAL(18, 3),
           coalesce(m.order_arr, []) AS order_arr,
           coalesce(m.coupon_arr, []) AS coupon_arr,
           coalesce(m.product_arr, []) AS product_arr,
           ifnull(COLUMNS('_flg'), 0),
           coalesce(a.order_id_app_arr, []) AS order_id_app_arr
    FROM money m
    FULL JOIN activity a
      ON m.event_date = a.event_date AND m.user_id = a.user_id AND m.os_name = a.os_name
     AND m.service_name = a.service_name AND m.delivery_type = a.delivery_type
     AND m.store_id IN ('', a.store_id)
) paired
LEFT JOIN registry r USING (user_id, service_name, delivery_type)
LEFT JOIN newcomers n USING (user_id)
