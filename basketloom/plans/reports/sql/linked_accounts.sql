WITH RECURSIVE
     activity AS MATERIALIZED $funnel_activity,
     cards AS MATERIALIZED (
         SELECT user_id, loyalty_card_id_arr FROM activity
         UNION SELECT user_id, loyalty_card_id_arr FROM $order_money),
     held AS MATERIALIZED (
         SELECT user_id, 'card' AS kind, unnest(loyalty_card_id_arr) AS id FROM cards
         UNION SELECT user_id, 'device', unnest(appmetrica_device_id_arr)::VARCHAR FROM activity),
     links AS MATERIALIZED (
         SELECT DISTINCT a.user_id AS source, b.user_id AS target
         FROM held a JOIN held b USING (kind, id) WHERE id NOT IN ('', 'unknown')),
     reached(user_id, other) AS (
         SELECT DISTINCT user_id, user_id FROM cards
         UNION SELECT user_id, target FROM reached JOIN links ON source = other)
SELECT r.user_id, min(other) AS group_id, count(*) AS group_size,
       bool_or(other = r.user_id AND f.user_id IS NOT NULL) AS is_fraud, count(f.user_id) AS fraud_members
FROM reached r LEFT JOIN (SELECT DISTINCT user_id FROM fraud_users) f ON f.user_id = other
GROUP BY r.user_id
