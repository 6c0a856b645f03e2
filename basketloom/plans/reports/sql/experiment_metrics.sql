WITH mart AS MATERIALIZED $marked_mart,
     exposures AS (
         SELECT user_id, experiment_id, min(event_date) AS exposed_on
         FROM (SELECT user_id, event_date, unnest(ab_arr) AS experiment_id FROM mart)
         WHERE experiment_id <> '' GROUP BY ALL),
     users AS (
         SELECT experiment_id, user_id, sum(money_paid) AS revenue, bool_or(ordered) AS buyer
         FROM exposures JOIN mart USING (user_id) WHERE event_date >= exposed_on GROUP BY ALL)
SELECT experiment_id, count(*) AS user_count, count(*) FILTER (buyer) AS buyer_count, sum(revenue) AS money_paid,
       buyer_count / user_count AS conversion, avg(revenue::DOUBLE) AS mean_revenue,
       stddev_samp(revenue::DOUBLE) AS stddev_revenue
FROM users GROUP BY experiment_id
