"""Schemas of all source tables."""

from __future__ import annotations

from basketloom.functions.aggregates import MONEY_TYPE

_EVENT_LOG_SCHEMA = """
    event_id bigint, event_date date, ts timestamp_ntz, user_id string, event_name string, os_name string,
    service_name string, delivery_type string, city string, store_id string,
    appmetrica_device_id decimal(20,0), card_number string, appsflyer_id string, app_version_name string,
    ab array<string>, order_id string, loaded_at timestamp_ntz"""

SCHEMAS = {
    "app_events": _EVENT_LOG_SCHEMA,
    "app_events_wide": _EVENT_LOG_SCHEMA,
    "order_facts": f"""
        order_id string, user_id string, created_dt date, created_date timestamp_ntz, is_cancelled int,
        order_source string, order_type string, os_name string, app_version string, store_id string,
        store_format string, whs_frmt string, whs_city string, qr_code_s {MONEY_TYPE}, final_price {MONEY_TYPE},
        initial_price {MONEY_TYPE}, loyalty_card_id bigint, list_sku array<string>, loaded_at timestamp_ntz""",
    "order_economics": f"""
        create_date date, order_id string, cm_net_amt {MONEY_TYPE}, dct_promo_amt {MONEY_TYPE}, dct_amt {MONEY_TYPE},
        net_revenue {MONEY_TYPE}, cm2_amt {MONEY_TYPE}, coupon_name string, loaded_at timestamp_ntz""",
    "newcomers": "user_id string, first_date date",
    "fraud_users": "user_id string",
    "stores": "code string, subfrmt string, open_dt date, close_dt date",
    "supplier_sales": f"""
        calc_dt date, year_id int, month_id string, week_id_2 int, branch_name string, city_name string,
        frmt_dc string, art_id bigint, art_grp_lvl_0_name string, art_grp_lvl_1_name string,
        art_grp_lvl_2_name string, art_grp_2_lvl_0_name string, cntr_kis_id bigint, cntr_code string,
        cntr_name string, art_name string, art_code string, is_promo_from_aum int, qnty decimal(18,3),
        cp_sum {MONEY_TYPE}, cp_sum_wo_nds {MONEY_TYPE}""",
    "articles": "art_id bigint, art_grp_lvl_3_name string, art_grp_2_lvl_1_name string",
    "review_files": "file_id bigint, folder string, file_name string, loaded_at timestamp_ntz, content string",
    "reviews": """
        review_id bigint, written_at timestamp_ntz, review string, provider string,
        replies array<struct<status: int, body: string>>""",
    "glyph_builds": """
        build_id bigint, glyph_ids string, ability_id bigint, character_id bigint, class_id bigint,
        win_rate double""",
}

# The date partition column of each fact table.
DATE_PARTITION_COLUMNS = {
    "order_facts": "created_dt",
    "order_economics": "create_date",
    "app_events": "event_date",
    "app_events_wide": "event_date",
}
