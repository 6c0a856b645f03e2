WITH members AS (
    SELECT *, date_trunc('week', first_order_dt)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY service_name, delivery_type, cohort_week) AS cohort_size
    FROM $first_orders ANTI JOIN fraud_users USING (user_id))
SELECT service_name, delivery_type, cohort_week, ((event_date - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(DISTINCT user_id) AS retained_users, retained_users / cohort_size AS retention
FROM members JOIN $valid_orders USING (user_id, service_name, delivery_type)
GROUP BY service_name, delivery_type, cohort_week, week_offset, cohort_size
