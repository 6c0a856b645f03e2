WITH paused AS (
         SELECT *, ts - lag(ts) OVER (PARTITION BY user_id, appmetrica_device_id ORDER BY ts) AS pause
         FROM $funnel_events ANTI JOIN fraud_users USING (user_id)),
     numbered AS (
         SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                       OVER (PARTITION BY user_id, appmetrica_device_id ORDER BY ts) AS session_no
         FROM paused),
     sessions AS (
         SELECT user_id, appmetrica_device_id, min(ts) AS started_at, max(ts) AS ended_at,
                count(DISTINCT event_id) AS event_count,
                min(ts) FILTER (step = 'cart_visit') AS at_1,
                list(ts) FILTER (step = 'cart_2_checkout') AS times_2,
                list(ts) FILTER (step = 'checkout_visit') AS times_3,
                list(ts) FILTER (step = 'pay_button_pushed') AS times_4,
                list(ts) FILTER (step = 'purchase') AS times_5
         FROM numbered GROUP BY user_id, appmetrica_device_id, session_no),
     two AS (SELECT *, list_min([t FOR t IN times_2 IF t >= at_1]) AS at_2 FROM sessions),
     three AS (SELECT *, list_min([t FOR t IN times_3 IF t >= at_2]) AS at_3 FROM two),
     four AS (SELECT *, list_min([t FOR t IN times_4 IF t >= at_3]) AS at_4 FROM three),
     five AS (SELECT *, list_min([t FOR t IN times_5 IF t >= at_4]) AS at_5 FROM four)
SELECT user_id, appmetrica_device_id, started_at, ended_at, event_count,
       list_count([at_1, at_2, at_3, at_4, at_5])::INT AS checkout_depth, list_min(times_5) AS purchased_at
FROM five
