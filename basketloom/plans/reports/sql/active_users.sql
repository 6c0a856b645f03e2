WITH visits AS MATERIALIZED (
    SELECT event_date, unnest([service_name, 'all']) AS service_name, user_id, ordered FROM $marked_mart)
SELECT d.event_date, service_name,
       count(DISTINCT user_id) FILTER (v.event_date = d.event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (v.event_date > d.event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       count(DISTINCT user_id) FILTER (ordered) AS buyers_30d,
       users_1d / users_30d AS stickiness
FROM (SELECT DISTINCT event_date, service_name FROM visits) d
JOIN visits v USING (service_name)
WHERE v.event_date BETWEEN d.event_date - 29 AND d.event_date
GROUP BY d.event_date, service_name
