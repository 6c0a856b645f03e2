WITH orders AS (
         SELECT event_date, count(*) FILTER (loaded_at >= event_date + 6) AS late,
                sum(order_price) FILTER (loaded_at >= event_date + 6) AS late_money, sum(order_price) AS all_money
         FROM $own_orders GROUP BY event_date),
     events AS (
         SELECT event_date, count(*) AS late FROM $funnel_events WHERE loaded_at >= event_date + 6 GROUP BY event_date)
SELECT event_date, coalesce(o.late, 0) AS missed_orders, coalesce(e.late, 0) AS missed_events,
       coalesce(late_money, 0) AS missed_money, missed_money::DOUBLE / nullif(all_money, 0) AS missed_money_share
FROM orders o FULL JOIN events e USING (event_date)
WHERE o.late > 0 OR e.late > 0
