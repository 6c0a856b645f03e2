WITH mart AS (SELECT DISTINCT event_date, user_id, service_name, delivery_type, active, ordered FROM $marked_mart)
SELECT today.event_date, user_id, service_name, delivery_type,
       min(past.event_date) AS reg_dt,
       list_sort(list_distinct(list(if(past.active, past.event_date, NULL)))) AS active_days_arr,
       list_sort(list_distinct(list(if(past.ordered, past.event_date, NULL)))) AS order_days_arr
FROM mart today
JOIN mart past USING (user_id, service_name, delivery_type)
WHERE past.event_date <= today.event_date
GROUP BY today.event_date, user_id, service_name, delivery_type
