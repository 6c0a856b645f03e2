WITH totals AS (
    SELECT CASE WHEN grouping(service_name) = 1 THEN 'month' WHEN grouping(city) = 1 THEN 'service'
                ELSE 'city' END AS grain,
           date_trunc('month', event_date)::DATE AS month_start, service_name, city,
           count(DISTINCT user_id) AS buyer_count, count(DISTINCT order_id) AS order_count,
           coalesce(sum(order_price), 0) AS money_paid, coalesce(sum(net_revenue), 0) AS net_revenue,
           coalesce(sum(cm_net_amt), 0) AS margin_paid, coalesce(sum(cm2_amt), 0) AS cm2_amt,
           coalesce(sum(dct_amt), 0) AS dct_amt
    FROM $order_pairs ANTI JOIN fraud_users USING (user_id)
    GROUP BY month_start, ROLLUP (service_name, city))
SELECT *, money_paid::DOUBLE / order_count AS average_order,
       margin_paid::DOUBLE / nullif(net_revenue, 0) AS margin_rate
FROM totals
