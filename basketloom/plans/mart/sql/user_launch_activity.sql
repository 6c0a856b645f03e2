-- `group_activity`, which the enclosing statement defines, with the launch flag of the user's whole day.
SELECT g.* REPLACE (
    EXISTS (SELECT 1 FROM app_events e
            WHERE e.event_name = 'app_launch' AND e.user_id = g.user_id AND e.event_date = g.event_date
    )::INT AS app_launch_flg)
FROM group_activity g
