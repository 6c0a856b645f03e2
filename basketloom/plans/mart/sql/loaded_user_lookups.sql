WITH users AS (
         SELECT user_id
         FROM (SELECT user_id, event_date FROM $own_orders UNION ALL SELECT user_id, event_date FROM $funnel_events)
         WHERE event_date BETWEEN DATE '2025-08-14' AND DATE '2025-08-19')
SELECT 'registry' AS lookup_table, user_id, service_name, delivery_type, first_order_dt AS first_date, first_order_id_arr
FROM $first_orders SEMI JOIN users USING (user_id)
UNION ALL
SELECT 'newcomers', user_id, NULL, NULL, first_date, NULL FROM newcomers SEMI JOIN users USING (user_id)
