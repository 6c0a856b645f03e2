WITH months AS (
    SELECT cntr_kis_id, date_trunc('month', calc_dt)::DATE AS month_start, count(DISTINCT art_id) AS article_count,
           coalesce(sum(qnty), 0) AS qnty, coalesce(sum(cp_sum), 0) AS cp_sum,
           coalesce(sum(cp_sum) FILTER (is_promo_from_aum = 1), 0) AS promo_cp_sum
    FROM supplier_sales WHERE cntr_kis_id IS NOT NULL GROUP BY cntr_kis_id, month_start)
SELECT m.*, p.cp_sum AS previous_cp_sum, m.promo_cp_sum::DOUBLE / nullif(m.cp_sum, 0) AS promo_share,
       (m.cp_sum - p.cp_sum)::DOUBLE / nullif(p.cp_sum, 0) AS growth
FROM months m
LEFT JOIN months p ON p.cntr_kis_id = m.cntr_kis_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
