-- The daily mart from `user_activity` and `registry`, which the enclosing statement defines.
WITH money AS (SELECT *, '' AS store_id FROM $order_money),
     activity AS (SELECT *, '' AS store_id FROM user_activity)
SELECT * EXCLUDE (store_id) FROM $paired_rows ANTI JOIN fraud_users USING (user_id)
