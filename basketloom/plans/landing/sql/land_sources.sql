WITH facts(source_table, stored_day, id, loaded_at) AS (
         SELECT 'order_facts', created_dt, order_id, loaded_at FROM order_facts
         UNION ALL SELECT 'order_economics', create_date, order_id, loaded_at FROM order_economics
         UNION ALL SELECT 'app_events', event_date, event_id::VARCHAR, loaded_at FROM app_events
         UNION ALL SELECT 'app_events_wide', event_date, event_id::VARCHAR, loaded_at FROM app_events_wide)
SELECT source_table, stored_day, count(*) AS row_count,
       count(*) FILTER (loaded_at >= TIMESTAMP '2025-08-19') AS added_rows,
       count(DISTINCT id) AS id_count, max(loaded_at) AS last_loaded_at
FROM facts
GROUP BY ALL
