SELECT event_date, coalesce(sum(l.n), 0)::BIGINT AS live_rows, coalesce(sum(w.n), 0)::BIGINT AS wide_rows,
       count(l.n + w.n) AS in_both, count(*) FILTER (w.n IS NULL) AS only_live,
       count(*) FILTER (l.n IS NULL) AS only_wide, count(l.n + w.n) - count(agreed) AS recoded
FROM (SELECT event_date, event_id, count(*) AS n FROM app_events GROUP BY ALL) l
FULL JOIN (SELECT event_date, event_id, count(*) AS n FROM app_events_wide GROUP BY ALL) w
    USING (event_date, event_id)
LEFT JOIN (SELECT DISTINCT event_date, event_id, true AS agreed
           FROM app_events a JOIN app_events_wide b USING (event_date, event_id)
           WHERE a.service_name IS NOT DISTINCT FROM b.service_name
             AND a.delivery_type IS NOT DISTINCT FROM b.delivery_type) USING (event_date, event_id)
GROUP BY event_date
