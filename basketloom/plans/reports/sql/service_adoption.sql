WITH starts AS (
    SELECT user_id, service_name, min(first_order_dt) AS started,
           count(*) OVER (PARTITION BY service_name) AS users
    FROM $first_orders ANTI JOIN fraud_users USING (user_id)
    GROUP BY user_id, service_name)
SELECT a.service_name AS from_service, b.service_name AS to_service, count(*) AS adopters, a.users AS from_users,
       count(*) / a.users AS adoption, median(b.started - a.started)::DOUBLE AS median_days
FROM starts a JOIN starts b ON a.user_id = b.user_id AND a.started < b.started
GROUP BY from_service, to_service, a.users
