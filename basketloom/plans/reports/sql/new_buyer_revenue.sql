SELECT event_date, service_name, delivery_type,
       CASE WHEN min_date_overall = event_date THEN 'new_overall'
            WHEN first_order_dt = event_date THEN 'new_to_service' ELSE 'returning' END AS buyer_type,
       count(DISTINCT user_id) AS buyer_count, len(list_distinct(flatten(list(order_arr)))) AS order_count,
       sum(money_paid) AS money_paid, sum(margin_paid) AS margin_paid, sum(dct_promo_amt) AS dct_promo_amt
FROM $daily_mart
WHERE len(order_arr) > 0
GROUP BY event_date, service_name, delivery_type, buyer_type
