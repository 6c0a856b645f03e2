WITH days AS (
         SELECT cntr_kis_id, art_id, calc_dt, 2 * count(*) FILTER (is_promo_from_aum = 1) > count(*) AS promoted,
                coalesce(sum(qnty), 0) AS qnty
         FROM supplier_sales WHERE cntr_kis_id IS NOT NULL AND art_id IS NOT NULL GROUP BY cntr_kis_id, art_id, calc_dt),
     runs AS (
         SELECT *, row_number() OVER (PARTITION BY cntr_kis_id, art_id ORDER BY calc_dt)
                   - row_number() OVER (PARTITION BY cntr_kis_id, art_id, promoted ORDER BY calc_dt) AS run
         FROM days),
     periods AS (
         SELECT cntr_kis_id, art_id, min(calc_dt) AS start_dt, max(calc_dt) AS end_dt, count(*)::INT AS promo_days,
                sum(qnty)::DECIMAL(38, 3) AS promo_qnty
         FROM runs WHERE promoted GROUP BY cntr_kis_id, art_id, run),
     compared AS (
         SELECT p.*, count(d.calc_dt)::INT AS baseline_days, coalesce(sum(d.qnty), 0)::DECIMAL(38, 3) AS baseline_qnty
         FROM periods p
         LEFT JOIN days d ON d.cntr_kis_id = p.cntr_kis_id AND d.art_id = p.art_id AND NOT d.promoted
                         AND d.calc_dt BETWEEN p.start_dt - 28 AND p.start_dt - 1
         GROUP BY ALL)
SELECT *, if(baseline_qnty > 0, (promo_qnty::DOUBLE / promo_days) / (baseline_qnty::DOUBLE / baseline_days), NULL) AS lift
FROM compared
