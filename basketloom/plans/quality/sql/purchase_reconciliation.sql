WITH mart AS MATERIALIZED $daily_mart,
     placed AS (
         SELECT order_id, min(event_date) AS order_date, bool_or(list_contains(order_id_app_arr, order_id)) AS met
         FROM (SELECT *, unnest(order_arr) AS order_id FROM mart) GROUP BY order_id),
     reported AS (
         SELECT order_id, min(event_date) AS app_date
         FROM (SELECT *, unnest(order_id_app_arr) AS order_id FROM mart) GROUP BY order_id)
SELECT order_id, order_date, app_date,
       CASE WHEN met THEN 'matched' WHEN order_date IS NULL THEN 'not_in_orders'
            WHEN app_date IS NULL THEN 'not_in_app' ELSE 'other_row' END AS outcome
FROM placed FULL JOIN reported USING (order_id)
WHERE order_id <> ''
