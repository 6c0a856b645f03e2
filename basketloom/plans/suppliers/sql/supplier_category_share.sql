SELECT *, sum(cp_sum) OVER market AS market_cp_sum, count(*) OVER market AS market_suppliers,
       cp_sum::DOUBLE / nullif(sum(cp_sum) OVER market, 0) AS share,
       (rank() OVER (market ORDER BY cp_sum DESC))::INT AS place
FROM (SELECT branch_name, art_grp_lvl_3_name, cntr_kis_id, coalesce(sum(cp_sum), 0) AS cp_sum
      FROM $supplier_extract GROUP BY branch_name, art_grp_lvl_3_name, cntr_kis_id)
WINDOW market AS (PARTITION BY branch_name, art_grp_lvl_3_name)
