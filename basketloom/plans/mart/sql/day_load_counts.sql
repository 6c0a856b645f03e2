WITH stored AS (
    SELECT 'registry' AS table_name, first_order_dt AS stored_day, 1 AS n FROM $first_orders
    UNION ALL SELECT 'daily_mart', event_date, 1 FROM $daily_mart
    UNION ALL SELECT 'darkstore_mart', event_date, 1 FROM $darkstore_mart
    UNION ALL SELECT unnest(['registry', 'daily_mart', 'darkstore_mart']), day::DATE, 0
    FROM generate_series(DATE '2023-09-01', DATE '2025-08-19', INTERVAL 1 DAY) AS calendar(day))
SELECT table_name, stored_day, sum(n)::BIGINT AS row_count, sum(n) > 0 AS loaded
FROM stored
WHERE stored_day BETWEEN DATE '2023-09-01' AND DATE '2025-08-19'
GROUP BY ALL
