WITH totals AS (
    SELECT coupon_name, count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS user_count,
           count(DISTINCT order_id) FILTER (list_contains(first_order_id_arr, order_id)) AS first_order_count,
           coalesce(sum(order_price), 0) AS money_paid, coalesce(sum(dct_promo_amt), 0) AS dct_promo_amt,
           coalesce(sum(cm2_amt), 0) AS cm2_amt
    FROM $order_pairs JOIN $first_orders USING (user_id, service_name, delivery_type)
    WHERE coupon_name <> ''
    GROUP BY coupon_name)
SELECT *, dct_promo_amt::DOUBLE / nullif(first_order_count, 0) AS promo_per_first_order FROM totals
