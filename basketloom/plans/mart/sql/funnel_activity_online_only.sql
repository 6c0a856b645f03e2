WITH online AS (
    SELECT * FROM app_events
    WHERE NOT (regexp_full_match(service_name, '[+-]?[0-9]+')
               AND coalesce(try_cast(service_name AS DOUBLE) BETWEEN -128 AND 127, false)))
SELECT * FROM (WITH app_events AS (FROM online) FROM $funnel_activity)
