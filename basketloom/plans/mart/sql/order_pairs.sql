-- Each valid order beside each economics row of its id and day, or once without one.
SELECT o.*, e.* EXCLUDE (order_id, loaded_at)
FROM $own_orders o
LEFT JOIN order_economics e ON e.order_id = o.order_id AND e.create_date = o.event_date
