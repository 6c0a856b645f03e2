WITH registry AS $first_orders, group_activity AS $funnel_activity, user_activity AS $user_launch_activity
SELECT * FROM $daily_rows
