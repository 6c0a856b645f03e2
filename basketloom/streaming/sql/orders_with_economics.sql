SELECT order_id, event_date, user_id, service_name, order_price, create_date IS NOT NULL AS has_economics,
       cm_net_amt AS margin_paid, net_revenue, cm2_amt, coupon_name
FROM $order_pairs
