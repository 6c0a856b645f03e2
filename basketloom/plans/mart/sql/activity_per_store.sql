-- Activity of the rows in `tracked`, which the enclosing statement defines.
SELECT event_date, user_id, os_name, service_name, delivery_type, store_id,
       min(city) FILTER (city NOT IN ('', 'unknown')) AS city,
       min(appsflyer_id) FILTER (appsflyer_id NOT IN ('', 'unknown')) AS appsflyer_id,
       first(app_version_name ORDER BY ts DESC, app_version_name DESC)
           FILTER (app_version_name NOT IN ('', 'unknown')) AS app_version_name,
       list_sort(list_distinct(list(appmetrica_device_id))) AS appmetrica_device_id_arr,
       list_sort(list_distinct(list(card_number))) AS loyalty_card_id_arr,
       list_sort(list_distinct(flatten(list(coalesce(ab, []))))) AS ab_arr,
       list_sort(list_distinct(list(if(step = 'purchase', order_id, NULL)))) AS order_id_app_arr,
       bool_or(step = 'app_launch')::INT AS app_launch_flg,
       bool_or(step = 'catalog_main')::INT AS catalog_main_flg,
       bool_or(step = 'catalog_listing')::INT AS catalog_listing_flg,
       bool_or(step = 'search_main')::INT AS search_main_flg,
       bool_or(step = 'search_result')::INT AS search_result_flg,
       bool_or(step = 'product_screen')::INT AS product_screen_flg,
       bool_or(step = 'product_screen_to_cart')::INT AS product_screen_to_cart_flg,
       bool_or(step = 'listing_to_cart')::INT AS listing_to_cart_flg,
       bool_or(step = 'listing_to_item')::INT AS listing_to_item_flg,
       bool_or(step = 'search_screen_to_cart')::INT AS search_screen_to_cart_flg,
       bool_or(step = 'cart_visit')::INT AS cart_visit_flg,
       bool_or(step = 'cart_2_checkout')::INT AS cart_2_checkout_flg,
       bool_or(step = 'checkout_visit')::INT AS checkout_visit_flg,
       bool_or(step = 'pay_button_pushed')::INT AS pay_button_pushed_flg,
       bool_or(step = 'purchase')::INT AS purchase_flg
FROM tracked
GROUP BY event_date, user_id, os_name, service_name, delivery_type, store_id
