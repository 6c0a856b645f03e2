WITH mart AS MATERIALIZED $marked_mart,
     buyers AS (
         SELECT DISTINCT event_date, service_name, delivery_type, user_id, true AS buyer FROM mart WHERE ordered),
     visits AS (SELECT *, unnest(flags) AS flag, generate_subscripts(flags, 1) AS step_no FROM mart WHERE active)
SELECT event_date, service_name, delivery_type, step_no::INT AS step_no, step,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (flag = 1) AS step_users,
       count(DISTINCT user_id) FILTER (flag = 1 AND buyer) AS step_buyers,
       step_users / active_users AS reach,
       step_buyers / nullif(step_users, 0) AS conversion
FROM visits
JOIN $funnel_steps USING (step_no)
LEFT JOIN buyers USING (event_date, service_name, delivery_type, user_id)
GROUP BY event_date, service_name, delivery_type, step_no, step
