SELECT event_date, count(*) AS order_rows,
       count(*) FILTER (same_day = 1) AS single_rows,
       count(*) FILTER (same_day > 1) AS repeated_rows,
       count(*) FILTER (same_day = 0 AND any_day > 0) AS misdated_rows,
       count(*) FILTER (any_day = 0) AS missing_rows,
       coalesce(sum(order_price), 0) AS money_ordered,
       coalesce(sum(order_price * greatest(same_day - 1, 0)), 0) AS money_overcounted
FROM (SELECT *,
             (SELECT count(*) FROM order_economics e WHERE e.order_id = o.order_id) AS any_day,
             (SELECT count(*) FROM order_economics e
              WHERE e.order_id = o.order_id AND e.create_date = o.event_date) AS same_day
      FROM $valid_orders o)
GROUP BY event_date
