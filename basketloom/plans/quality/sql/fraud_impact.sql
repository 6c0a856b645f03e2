WITH totals AS (
    SELECT event_date, service_name, count(DISTINCT user_id) AS buyers, count(DISTINCT order_id) AS order_count,
           coalesce(sum(order_price), 0) AS money_paid, coalesce(sum(dct_promo_amt), 0) AS dct_promo_amt,
           count(DISTINCT user_id) FILTER (listed) AS fraud_buyers,
           count(DISTINCT order_id) FILTER (listed) AS fraud_order_count,
           coalesce(sum(order_price) FILTER (listed), 0) AS fraud_money_paid,
           coalesce(sum(dct_promo_amt) FILTER (listed), 0) AS fraud_dct_promo_amt
    FROM (SELECT *, user_id IN (FROM fraud_users) AS listed FROM $order_pairs)
    GROUP BY event_date, service_name)
SELECT *, fraud_dct_promo_amt::DOUBLE / nullif(dct_promo_amt, 0) AS fraud_promo_share FROM totals
