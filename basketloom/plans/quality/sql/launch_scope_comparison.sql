SELECT event_date, service_name, count(*) FILTER (NOT per_user) AS mart_rows,
       count(*) FILTER (NOT per_user AND app_launch_flg = 1) AS group_launch_rows,
       count(*) FILTER (per_user AND app_launch_flg = 1) AS user_launch_rows,
       count(DISTINCT user_id) FILTER (NOT per_user AND app_launch_flg = 1) AS group_launch_users,
       count(DISTINCT user_id) FILTER (per_user AND app_launch_flg = 1) AS user_launch_users,
       (user_launch_rows - group_launch_rows) / mart_rows AS changed_share
FROM (SELECT *, false AS per_user FROM $daily_mart UNION ALL SELECT *, true FROM $daily_mart_user_launch)
GROUP BY event_date, service_name
