SELECT * FROM $daily_mart WHERE event_date NOT BETWEEN DATE '2025-07-01' AND DATE '2025-08-13'
UNION ALL
SELECT * FROM (
    WITH registry AS $first_orders,
         group_activity AS (WITH app_events AS (FROM app_events_wide) FROM $funnel_activity),
         user_activity AS $user_launch_activity
    FROM $daily_rows)
WHERE event_date BETWEEN DATE '2025-07-01' AND DATE '2025-08-13'
