SELECT cntr_kis_id, grouping(art_grp_2_lvl_1_name) = 1 AS is_total, art_grp_2_lvl_1_name AS brand,
       coalesce(sum(cp_sum) FILTER (frmt_dc = 'МД'), 0) AS cost_md,
       coalesce(sum(cp_sum) FILTER (frmt_dc = 'БФ'), 0) AS cost_bf,
       coalesce(sum(cp_sum) FILTER (frmt_dc = 'МК'), 0) AS cost_mk,
       coalesce(sum(cp_sum) FILTER (frmt_dc = 'МА'), 0) AS cost_ma,
       coalesce(sum(cp_sum), 0) - cost_md - cost_bf - cost_mk - cost_ma AS cost_other,
       coalesce(sum(cp_sum), 0) AS cost_total, coalesce(sum(qnty), 0) AS qnty, count(*) AS row_count
FROM $supplier_extract
GROUP BY cntr_kis_id, ROLLUP (art_grp_2_lvl_1_name)
