"""Test every report, quality check and supplier table against hand-computed results on a small synthetic dataset.

Ann and Bob share a device, Bob and Eve share a loyalty card, and Eve is on the fraud list.
"""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from basketloom.cli import QUERIES
from tests.rows import august, event, order
from tests.support import assert_same_rows, write_tables

EXPRESS = "Экспресс"
PHARMACY = "Аптека"
DELIVERY = "Доставка"
CART = "cart_cartScreen_view"
PURCHASE = "delivery_purchase_verified"
MONDAY = august(4)
WEDNESDAY = august(6)
NEXT_TUESDAY = august(12)
JUNE = date(2025, 6, 1)
JULY = date(2025, 7, 1)
AUGUST = august(1)


def money(*amounts: int) -> list[Decimal]:
    return [Decimal(f"{amount}.000") for amount in amounts]


def economics(
    order_id: str, day: int, margin: int, promo: int, coupon: str | None = None
) -> dict:
    amounts = zip(
        ("cm_net_amt", "dct_promo_amt", "dct_amt", "net_revenue", "cm2_amt"),
        money(margin, promo, 2, 50, 1),
    )
    date_fields = {"create_date": august(day), "loaded_at": datetime(2025, 8, day)}
    return dict(amounts, order_id=order_id, coupon_name=coupon, **date_fields)


def sale(
    supplier_id: int,
    supplier_name: str,
    day: date,
    cost: int,
    promo: int = 0,
    article: int = 1,
) -> dict:
    supplier_fields = {
        "cntr_kis_id": supplier_id,
        "cntr_name": supplier_name,
        "cntr_code": "K",
        "branch_name": "North",
    }
    item_fields = {
        "art_id": article,
        "qnty": Decimal(1),
        "cp_sum": Decimal(cost),
        "is_promo_from_aum": promo,
    }
    return {"calc_dt": day, "month_id": f"{day:%Y%m}", **supplier_fields, **item_fields}


SHOP_TABLES = {
    "order_facts": [
        order("a1", "ann", 4, 100, store_id="01", list_sku=["milk", "tea", "milk"]),
        order("b1", "bob", 4, 300, store_id="02", list_sku=["tea"], loyalty_card_id=7),
        order("e1", "eve", 4, 50, loyalty_card_id=7, list_sku=["gin"]),
        order("void", "bob", 4, is_cancelled=1),
        order("a2", "ann", 6, 40, whs_frmt="МА"),
        order("a3", "ann", 12, 60, loaded_at=datetime(2025, 8, 18)),
    ],
    "order_economics": [
        economics("a1", 4, 10, 6, "HELLO"),
        economics("b1", 4, 20, 0),
        economics("b1", 4, 20, 0),
        economics("e1", 4, -5, 18, "HELLO"),
        economics("a2", 7, 99, 99),
    ],
    "app_events": [
        event(
            user_id="ann",
            day=4,
            event_id=1,
            appmetrica_device_id=Decimal(5),
            ab=["blue"],
        ),
        event(PURCHASE, "ann", 4, event_id=2, order_id="a1", store_id="01"),
        event(
            CART, "bob", 4, event_id=3, appmetrica_device_id=Decimal(5), store_id="01"
        ),
        event(user_id="bob", day=4, event_id=4, service_name="market"),
        event(PURCHASE, "cat", 4, event_id=5, order_id="void", ab=["blue", "red"]),
    ],
    "app_events_wide": [
        event(user_id="ann", day=4, event_id=1),
        event(PURCHASE, "ann", 4, event_id=2, delivery_type="pickup"),
        event(CART, "cat", 4, event_id=6),
    ],
    "newcomers": [
        {"user_id": "ann", "first_date": MONDAY},
        {"user_id": "bob", "first_date": JUNE},
    ],
    "fraud_users": [{"user_id": "eve"}],
    "stores": [
        {"code": code, "subfrmt": "Даркстор", "open_dt": JUNE} for code in ("01", "02")
    ],
    "supplier_sales": [
        sale(1, "Farm", JUNE, 20),
        sale(1, "Farm", JULY, 24),
        sale(1, "Dairy", JULY, 6, promo=1, article=2),
        sale(2, "Dairy", JULY, 10),
    ],
    "articles": [
        {"art_id": article, "art_grp_lvl_3_name": "Milk"} for article in (1, 2)
    ],
}

EXPECTED = {
    "active_users": [
        *((MONDAY, service, 3, 3, 3, 2, 1.0) for service in (EXPRESS, "all")),
        (WEDNESDAY, PHARMACY, 1, 1, 1, 1, 1.0),
        (WEDNESDAY, "all", 1, 3, 3, 2, 1 / 3),
        *((NEXT_TUESDAY, service, 1, 1, 3, 2, 1 / 3) for service in (EXPRESS, "all")),
    ],
    "cohort_retention": [
        (EXPRESS, DELIVERY, MONDAY, 0, 2, 2, 1.0),
        (EXPRESS, DELIVERY, MONDAY, 1, 2, 1, 0.5),
        (PHARMACY, DELIVERY, MONDAY, 0, 1, 1, 1.0),
    ],
    "service_adoption": [(EXPRESS, PHARMACY, 1, 2, 0.5, 2.0)],
    # Bob's order joins to two economics rows, so it is double-counted wherever amounts are summed.
    "new_buyer_revenue": [
        (MONDAY, EXPRESS, DELIVERY, "new_overall", 1, 1, *money(100, 10, 6)),
        (MONDAY, EXPRESS, DELIVERY, "new_to_service", 1, 1, *money(600, 40, 0)),
        (WEDNESDAY, PHARMACY, DELIVERY, "new_to_service", 1, 1, *money(40, 0, 0)),
        (NEXT_TUESDAY, EXPRESS, DELIVERY, "returning", 1, 1, *money(60, 0, 0)),
    ],
    "unit_economics": [
        (
            "city",
            AUGUST,
            EXPRESS,
            "Уфа",
            2,
            3,
            *money(760, 150, 50, 3, 6),
            760 / 3,
            1 / 3,
        ),
        (
            "service",
            AUGUST,
            EXPRESS,
            None,
            2,
            3,
            *money(760, 150, 50, 3, 6),
            760 / 3,
            1 / 3,
        ),
        ("city", AUGUST, PHARMACY, "Уфа", 1, 1, *money(40, 0, 0, 0, 0), 40.0, None),
        ("service", AUGUST, PHARMACY, None, 1, 1, *money(40, 0, 0, 0, 0), 40.0, None),
        ("month", AUGUST, None, None, 2, 4, *money(800, 150, 50, 3, 6), 200.0, 1 / 3),
    ],
    "coupon_performance": [("HELLO", 2, 2, 2, *money(150, 24, 2), 12.0)],
    "experiment_metrics": [
        ("blue", 2, 1, *money(200), 0.5, 100.0, 100 * math.sqrt(2)),
        ("red", 1, 0, *money(0), 0.0, 0.0, None),
    ],
    "darkstore_scorecard": [
        (MONDAY, "01", 2, 1, 1, 1, *money(100, 10), 2),
        (MONDAY, "02", 0, 0, 1, 1, *money(600, 40), 1),
    ],
    "top_products": [
        (MONDAY, EXPRESS, 1, "tea", 2, 1.0),
        (MONDAY, EXPRESS, 2, "milk", 1, 0.5),
    ],
    "linked_accounts": [
        ("ann", "ann", 3, False, 1),
        ("bob", "ann", 3, False, 1),
        ("eve", "ann", 3, True, 1),
        ("cat", "cat", 1, False, 0),
    ],
    "source_validation": [
        ("order_facts", MONDAY, "kept", 2),
        ("order_facts", MONDAY, "fraud", 1),
        ("order_facts", MONDAY, "cancelled", 1),
        ("order_facts", WEDNESDAY, "kept", 1),
        ("order_facts", NEXT_TUESDAY, "kept", 1),
        ("app_events", MONDAY, "kept", 4),
        ("app_events", MONDAY, "market", 1),
    ],
    "late_arrivals": [
        ("order_facts", 0, 5, 5 / 6, True),
        ("order_facts", 6, 1, 1.0, False),
        ("order_economics", 0, 5, 1.0, True),
        ("app_events", 0, 5, 1.0, True),
    ],
    "missed_by_refresh": [(NEXT_TUESDAY, 1, 0, *money(60), 1.0)],
    "economics_coverage": [
        (MONDAY, 3, 2, 1, 0, 0, *money(450, 300)),
        (WEDNESDAY, 1, 0, 0, 1, 0, *money(40, 0)),
        (NEXT_TUESDAY, 1, 0, 0, 0, 1, *money(60, 0)),
    ],
    "event_feed_comparison": [(MONDAY, 5, 3, 2, 3, 1, 1)],
    "purchase_reconciliation": [
        ("a1", MONDAY, MONDAY, "matched"),
        ("a2", WEDNESDAY, None, "not_in_app"),
        ("a3", NEXT_TUESDAY, None, "not_in_app"),
        ("b1", MONDAY, None, "not_in_app"),
        ("void", None, MONDAY, "not_in_orders"),
    ],
    "launch_scope_comparison": [
        (MONDAY, EXPRESS, 3, 1, 2, 1, 2, 1 / 3),
        (WEDNESDAY, PHARMACY, 1, 0, 0, 0, 0, 0.0),
        (NEXT_TUESDAY, EXPRESS, 1, 0, 0, 0, 0, 0.0),
    ],
    "fraud_impact": [
        (MONDAY, EXPRESS, 3, 3, *money(750, 24), 1, 1, *money(50, 18), 0.75),
        (WEDNESDAY, PHARMACY, 1, 1, *money(40, 0), 0, 0, *money(0, 0), None),
        (NEXT_TUESDAY, EXPRESS, 1, 1, *money(60, 0), 0, 0, *money(0, 0), None),
    ],
    "supplier_monthly_trend": [
        (1, JUNE, 1, *money(1, 20, 0), None, 0.0, None),
        (1, JULY, 2, *money(2, 30, 6, 20), 0.2, 0.5),
        (2, JULY, 1, *money(1, 10, 0), None, 0.0, None),
    ],
    "supplier_category_share": [
        ("North", "Milk", 1, *money(30, 40), 2, 0.75, 1),
        ("North", "Milk", 2, *money(10, 40), 2, 0.25, 2),
    ],
    "supplier_directory": [
        (1, ["Dairy - K", "Farm - K"], True, True, 3, JUNE, JULY),
        (2, ["Dairy - K"], False, True, 1, JULY, JULY),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("shop"), **SHOP_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, shop, name):
    assert_same_rows(QUERIES[name](spark, shop), EXPECTED[name])


def test_funnel_conversion(spark, shop):
    funnel_df = QUERIES["funnel_conversion"](spark, shop)
    expected_steps = [
        (1, "app_launch", 3, 1, 1, 1 / 3, 1.0),
        (11, "cart_visit", 3, 1, 1, 1 / 3, 1.0),
    ]
    expected_steps.append((15, "purchase", 3, 2, 1, 2 / 3, 0.5))
    assert_same_rows(
        funnel_df.filter("step_users > 0"),
        [(MONDAY, EXPRESS, DELIVERY, *row) for row in expected_steps],
    )
    assert (
        funnel_df.filter("step_users = 0 AND reach = 0 AND conversion IS NULL").count()
        == 12
    )
