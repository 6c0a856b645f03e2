WITH buyers AS (
         SELECT user_id, min(event_date) AS first_order_dt, max(event_date) AS last_order_dt,
                list_unique(flatten(list(order_arr)))::BIGINT AS order_count,
                sum(money_paid)::DECIMAL(38, 3) AS money_paid, sum(margin_paid)::DECIMAL(38, 3) AS margin_paid,
                sum(cm2_amt)::DECIMAL(38, 3) AS cm2_amt
         FROM $order_money ANTI JOIN fraud_users USING (user_id)
         WHERE event_date <= DATE '2025-08-19' GROUP BY user_id)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order_dt) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY money_paid) - 1) // count(*) OVER ())::INT AS spending_score
FROM buyers
