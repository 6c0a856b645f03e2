-- The darkstore mart from `pairs` and `registry`, which the enclosing statement defines.
WITH darkstore_events AS (SELECT * FROM app_events WHERE store_id IN $open_darkstores),
     money AS $money_per_store,
     activity AS (
         WITH app_events AS (FROM darkstore_events),
              tracked AS $funnel_events,
              group_activity AS $activity_per_store
         FROM $user_launch_activity)
SELECT * EXCLUDE (cm2_amt) FROM $paired_rows
