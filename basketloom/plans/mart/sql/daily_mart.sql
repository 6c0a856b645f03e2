WITH registry AS $first_orders, user_activity AS $funnel_activity
SELECT * FROM $daily_rows
