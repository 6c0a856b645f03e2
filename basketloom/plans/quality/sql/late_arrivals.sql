SELECT source_table, lag_days::INT AS lag_days, count(*) AS row_count, max(share) AS cumulative_share,
       lag_days <= 5 AS within_lookback
FROM (SELECT *, cume_dist() OVER (PARTITION BY source_table ORDER BY lag_days) AS share
      FROM (SELECT 'order_facts' AS source_table, loaded_at::DATE - created_dt AS lag_days FROM order_facts
            UNION ALL SELECT 'order_economics', loaded_at::DATE - create_date FROM order_economics
            UNION ALL SELECT 'app_events', loaded_at::DATE - event_date FROM app_events))
GROUP BY ALL
