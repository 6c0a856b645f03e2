WITH money AS (
         SELECT date_trunc('week', event_date)::DATE AS week_start, service_name, user_id, product_arr
         FROM $order_money ANTI JOIN fraud_users USING (user_id)),
     everyone AS (SELECT week_start, service_name, count(DISTINCT user_id) AS all_buyers FROM money GROUP BY ALL),
     products AS (
         SELECT week_start, service_name, sku, count(DISTINCT user_id) AS buyers
         FROM (SELECT *, unnest(product_arr) AS sku FROM money) WHERE sku <> '' GROUP BY ALL)
SELECT week_start, service_name,
       (row_number() OVER (PARTITION BY week_start, service_name ORDER BY buyers DESC, sku))::INT AS place,
       sku, buyers, buyers / all_buyers AS penetration
FROM products JOIN everyone USING (week_start, service_name)
QUALIFY place <= 10
