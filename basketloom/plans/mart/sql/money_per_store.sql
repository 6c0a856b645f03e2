-- Money of the rows in `pairs`, which the enclosing statement defines.
SELECT event_date, user_id, os_name, city, service_name, delivery_type, store_id,
       first(app_version ORDER BY created_date DESC, app_version DESC)
           FILTER (app_version IS NOT NULL AND created_date IS NOT NULL) AS app_version_name,
       coalesce(sum(order_price), 0)::DECIMAL(18, 3) AS money_paid,
       coalesce(sum(cm_net_amt), 0)::DECIMAL(18, 3) AS margin_paid,
       coalesce(sum(cm2_amt), 0)::DECIMAL(18, 3) AS cm2_amt,
       coalesce(sum(dct_amt), 0)::DECIMAL(18, 3) AS dct_amt,
       coalesce(sum(dct_promo_amt), 0)::DECIMAL(18, 3) AS dct_promo_amt,
       coalesce(sum(net_revenue), 0)::DECIMAL(18, 3) AS net_revenue,
       list_sort(list_distinct(list(loyalty_card_id::VARCHAR))) AS loyalty_card_id_arr,
       list_sort(list_distinct(list(order_id))) AS order_arr,
       coalesce(list_sort(list(coupon_name) FILTER (coupon_name IS NOT NULL)), []) AS coupon_arr,
       list_sort(list_distinct(flatten(list(coalesce(list_sku, []))))) AS product_arr
FROM pairs
GROUP BY event_date, user_id, os_name, city, service_name, delivery_type, store_id
