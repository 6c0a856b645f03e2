-- Valid orders with all their source columns.
SELECT * REPLACE (lower(os_name) AS os_name),
       created_dt AS event_date,
       whs_city AS city,
       CASE WHEN store_format = 'Sellers/BH' THEN 'Зоотовары'
            WHEN order_source = 'Аптеки Собственные' OR whs_frmt = 'МА' THEN 'Аптека'
            WHEN whs_frmt = 'БФ' THEN 'Гипермаркет'
            WHEN whs_frmt = 'МК' THEN 'Косметик'
            ELSE 'Экспресс' END AS service_name,
       CASE WHEN order_type IN ('Доставка', 'Самовывоз') THEN order_type
            WHEN whs_frmt = 'МА' THEN 'Самовывоз'
            WHEN whs_frmt IS NULL THEN 'Доставка'
            ELSE '' END AS delivery_type,
       coalesce(qr_code_s, final_price, initial_price) AS order_price
FROM order_facts
WHERE is_cancelled = 0 AND order_source IN ('Own wl2', 'Аптеки Собственные') AND user_id NOT IN ('', 'unknown')
