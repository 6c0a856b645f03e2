SELECT source_table, event_date, reason, count(*) AS row_count
FROM (
    SELECT 'order_facts' AS source_table, created_dt AS event_date,
           CASE WHEN is_cancelled IS DISTINCT FROM 0 THEN 'cancelled'
                WHEN coalesce(order_source, '') NOT IN ('Own wl2', 'Аптеки Собственные') THEN 'other_source'
                WHEN coalesce(user_id, '') IN ('', 'unknown') THEN 'unknown_user'
                WHEN user_id IN (FROM fraud_users) THEN 'fraud' ELSE 'kept' END AS reason
    FROM order_facts
    UNION ALL
    SELECT 'app_events', event_date,
           CASE WHEN step IS NULL THEN 'untracked'
                WHEN coalesce(user_id, '') IN ('', 'unknown') THEN 'unknown_user'
                WHEN service_name IS NULL THEN 'no_service'
                WHEN lower(service_name) = 'market' THEN 'market'
                WHEN user_id IN (FROM fraud_users) THEN 'fraud' ELSE 'kept' END
    FROM app_events LEFT JOIN $funnel_steps ON regexp_full_match(event_name, names))
GROUP BY ALL
