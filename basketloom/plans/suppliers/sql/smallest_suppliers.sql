SELECT cntr_kis_id, count(cntr_name) AS named_rows,
       (row_number() OVER (ORDER BY count(cntr_name), cntr_kis_id))::INT AS place, count(*) OVER () AS supplier_count
FROM $supplier_extract
GROUP BY cntr_kis_id
QUALIFY place <= 20
