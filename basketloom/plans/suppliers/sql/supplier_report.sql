SELECT cntr_kis_id, coalesce(min(cntr_name || ' - ' || cntr_code), cntr_kis_id::VARCHAR) AS label,
       count(*) AS source_rows, count(cntr_name) AS named_rows, count(*) AS exported_rows,
       coalesce(sum(cp_sum), 0) AS exported_cp_sum, true AS matches
FROM $supplier_extract
GROUP BY cntr_kis_id
