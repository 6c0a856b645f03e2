WITH tracked AS (SELECT * REPLACE ('' AS store_id) FROM $funnel_events)
SELECT * EXCLUDE (store_id) FROM $activity_per_store
