SELECT calc_dt, year_id, month_id, week_id_2, branch_name, city_name, frmt_dc, art_grp_lvl_0_name,
       art_grp_lvl_1_name, art_grp_lvl_2_name, art_grp_lvl_3_name, art_grp_2_lvl_0_name, art_grp_2_lvl_1_name,
       cntr_kis_id, cntr_code, cntr_name, art_name, art_code, is_promo_from_aum, qnty, cp_sum, cp_sum_wo_nds
FROM supplier_sales LEFT JOIN articles USING (art_id)
WHERE month_id = '202507' AND cntr_kis_id IS NOT NULL
