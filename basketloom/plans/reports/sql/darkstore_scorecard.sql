SELECT date_trunc('week', event_date)::DATE AS week_start, store_id,
       count(DISTINCT user_id) FILTER (active) AS visitors,
       count(DISTINCT user_id) FILTER (cart_visit_flg = 1) AS cart_users,
       count(DISTINCT user_id) FILTER (len(order_arr) > 0) AS buyers,
       len(list_distinct(flatten(list(order_arr)))) AS order_count,
       sum(money_paid) AS money_paid, sum(margin_paid) AS margin_paid,
       (rank() OVER (PARTITION BY week_start ORDER BY sum(money_paid) DESC))::INT AS place
FROM (SELECT *, greatest(*COLUMNS('_flg')) = 1 AS active FROM $darkstore_store_mart)
GROUP BY week_start, store_id
