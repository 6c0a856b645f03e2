WITH placed AS (SELECT order_id, list_sku FROM $own_orders ANTI JOIN fraud_users USING (user_id)),
     members AS (SELECT DISTINCT * FROM (SELECT order_id, unnest(list_sku) AS sku FROM placed) WHERE sku <> ''),
     counted AS (SELECT *, count(*) OVER (PARTITION BY sku) AS baskets FROM members),
     pairs AS (
         SELECT one.sku, other.sku AS partner_sku, count(*) AS together, one.baskets AS sku_baskets,
                other.baskets AS partner_baskets
         FROM counted one JOIN counted other ON one.order_id = other.order_id AND one.sku <> other.sku
         GROUP BY ALL HAVING count(*) >= 3)
SELECT sku,
       (row_number() OVER (PARTITION BY sku ORDER BY (together::HUGEINT << 80) // partner_baskets DESC, partner_sku))::INT
           AS place,
       partner_sku, together, sku_baskets, partner_baskets, together / sku_baskets AS confidence,
       together / sku_baskets * (SELECT count(DISTINCT order_id) FROM placed) / partner_baskets AS lift
FROM pairs
QUALIFY place <= 10
