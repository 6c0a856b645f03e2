SELECT event_date, user_id, service_name, count(*) AS event_count,
       list_sort(list_distinct(list(event_name))) AS event_names
FROM app_events
WHERE event_date >= DATE '2025-07-21'
GROUP BY event_date, user_id, service_name
