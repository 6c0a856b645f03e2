WITH suppliers AS (
    SELECT cntr_kis_id, list_sort(list_distinct(list(cntr_name || ' - ' || cntr_code))) AS labels,
           count(*) AS row_count, min(calc_dt) AS first_dt, max(calc_dt) AS last_dt
    FROM supplier_sales WHERE cntr_kis_id IS NOT NULL GROUP BY cntr_kis_id)
SELECT cntr_kis_id, labels, len(labels) > 1 AS renamed,
       EXISTS (FROM suppliers o WHERE o.cntr_kis_id <> s.cntr_kis_id AND list_has_any(o.labels, s.labels))
           AS shares_label,
       row_count, first_dt, last_dt
FROM suppliers s
