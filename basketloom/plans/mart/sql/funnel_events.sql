-- Tracked events with all their source columns.
SELECT e.* REPLACE (
           CASE lower(e.service_name) WHEN 'cosmetic' THEN 'Косметик' WHEN 'dostavka' THEN 'Гипермаркет'
                WHEN 'express' THEN 'Экспресс' WHEN 'apteka' THEN 'Аптека'
                ELSE 'Не удалось аттрибуцировать' END AS service_name,
           CASE lower(e.delivery_type) WHEN 'delivery' THEN 'Доставка' WHEN 'pickup' THEN 'Самовывоз'
                ELSE 'Не удалось аттрибуцировать' END AS delivery_type),
       named.step
FROM app_events e
JOIN (SELECT event_name, step
      FROM (SELECT DISTINCT event_name FROM app_events)
      JOIN $funnel_steps ON regexp_full_match(event_name, names)) named USING (event_name)
WHERE e.user_id NOT IN ('', 'unknown') AND lower(e.service_name) <> 'market'
