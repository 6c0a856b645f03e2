WITH checkouts AS (
         SELECT user_id, service_name, created_date AS ordered_at, count(DISTINCT order_id) AS order_count,
                coalesce(sum(order_price), 0)::DECIMAL(38, 3) AS money_paid
         FROM $own_orders ANTI JOIN fraud_users USING (user_id) GROUP BY ALL),
     clicks AS (
         SELECT user_id, service_name, event_id, ts, step, min(ordered_at) AS ordered_at
         FROM $funnel_events JOIN checkouts USING (user_id, service_name)
         WHERE step IN ('search_screen_to_cart', 'listing_to_cart', 'product_screen_to_cart')
           AND ordered_at BETWEEN ts AND ts + INTERVAL 168 HOURS
         GROUP BY ALL),
     counted AS (
         SELECT user_id, service_name, ordered_at, order_count, money_paid,
                count(*) FILTER (step = 'search_screen_to_cart') AS search_clicks,
                count(*) FILTER (step = 'listing_to_cart') AS listing_clicks,
                count(*) FILTER (step = 'product_screen_to_cart') AS product_clicks,
                count(step) AS all_clicks
         FROM checkouts LEFT JOIN clicks USING (user_id, service_name, ordered_at) GROUP BY ALL)
SELECT * EXCLUDE (all_clicks),
       money_paid::DOUBLE * search_clicks / greatest(all_clicks, 1) AS search_revenue,
       money_paid::DOUBLE * listing_clicks / greatest(all_clicks, 1) AS listing_revenue,
       money_paid::DOUBLE * product_clicks / greatest(all_clicks, 1) AS product_revenue,
       if(all_clicks = 0, money_paid::DOUBLE, 0) AS unattributed_revenue
FROM counted
