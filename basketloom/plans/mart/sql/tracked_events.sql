SELECT event_id, event_date, user_id, os_name, service_name, delivery_type, step FROM $funnel_events
