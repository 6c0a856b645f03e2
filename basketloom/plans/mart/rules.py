"""Business rules for the marts: row filters and code mappings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Service and delivery type labels used in the marts.
EXPRESS = "Экспресс"
HYPERMARKET = "Гипермаркет"
COSMETICS = "Косметик"
PHARMACY = "Аптека"
PET_SUPPLIES = "Зоотовары"
ORDER_SERVICES = (EXPRESS, HYPERMARKET, COSMETICS, PHARMACY, PET_SUPPLIES)
DELIVERY = "Доставка"
PICKUP = "Самовывоз"
UNATTRIBUTED = "Не удалось аттрибуцировать"

# Codes in the order and store tables. The store format codes are Cyrillic letters.
PHARMACY_SOURCE = "Аптеки Собственные"
OWN_SOURCES = ("Own wl2", PHARMACY_SOURCE)
PET_SUPPLIES_FORMAT = "Sellers/BH"
PHARMACY_FORMAT = "МА"
SERVICE_BY_FORMAT = {"БФ": HYPERMARKET, PHARMACY_FORMAT: PHARMACY, "МК": COSMETICS}
DARKSTORE_MARKER = "Даркстор"

# Lowercased codes in the event logs. The marketplace is reported separately.
SERVICE_BY_CODE = {
    "cosmetic": COSMETICS,
    "dostavka": HYPERMARKET,
    "express": EXPRESS,
    "apteka": PHARMACY,
}
DELIVERY_TYPE_BY_CODE = {"delivery": DELIVERY, "pickup": PICKUP}
MARKETPLACE_CODE = "market"

# Ordered funnel steps, each mapped to its event names.
FUNNEL_STEPS = {
    "app_launch": ("app_launch",),
    "catalog_main": (
        "delivery_catalogScreen_view",
        "delivery_catalogScreen_categoryLvl2Snippet_snippetCard_visible",
        "delivery_catalogScreen_categoryLvl2Snippet_snippetCard_view",
    ),
    "catalog_listing": (
        "delivery_itemScreen_view",
        "delivery_itemScreen_productListing_view",
        "delivery_itemScreen_item_visible",
        "delivery_itemScreen_item_view",
        "delivery_itemScreen_productListing_item_view",
    ),
    "search_main": (
        "delivery_searchScreen_view",
        "delivery_searchScreen_searchInput_visible",
        "delivery_searchScreen_searchInput_view",
    ),
    "search_result": (
        "delivery_searchScreen_searchResult_item_visible",
        "delivery_searchScreen_productListing_item_view",
        "delivery_searchScreen_searchResult_item_view",
    ),
    "product_screen": ("delivery_productScreen_view",),
    "product_screen_to_cart": ("delivery_productScreen_toCart_click",),
    "listing_to_cart": (
        "delivery_itemScreen_toCart_click",
        "delivery_itemScreen_productListing_toCart_click",
    ),
    "listing_to_item": (
        "delivery_itemScreen_item_click",
        "delivery_itemScreen_productListing_item_click",
    ),
    "search_screen_to_cart": (
        "delivery_searchScreen_toCart_click",
        "delivery_searchScreen_productListing_toCart_click",
    ),
    "cart_visit": ("cart_cartScreen_view",),
    "cart_2_checkout": ("cart_cartScreen_checkoutButton_click",),
    "checkout_visit": ("checkout_checkoutScreen_view",),
    "pay_button_pushed": ("checkout_checkoutScreen_checkoutButton_click",),
    "purchase": ("delivery_purchase_verified",),
}
STEP_NO_BY_EVENT = {
    name: step_no
    for step_no, names in enumerate(FUNNEL_STEPS.values(), 1)
    for name in names
}
FLAGS = tuple(f"{step}_flg" for step in FUNNEL_STEPS)
(LAUNCH_EVENT,) = FUNNEL_STEPS["app_launch"]
(PURCHASE_EVENT,) = FUNNEL_STEPS["purchase"]


def is_uncancelled() -> Column:
    return F.col("is_cancelled") == 0


def is_own_source() -> Column:
    return F.col("order_source").isin(*OWN_SOURCES)


def order_service() -> Column:
    """Derive an order's service. The seller format and pharmacy channel take precedence over the store format."""
    return F.expr(
        f"""
        CASE WHEN store_format = '{PET_SUPPLIES_FORMAT}' THEN '{PET_SUPPLIES}'
             WHEN order_source = '{PHARMACY_SOURCE}' THEN '{PHARMACY}'
             ELSE coalesce({_lookup_sql(SERVICE_BY_FORMAT, "whs_frmt")}, '{EXPRESS}') END"""
    )


def order_delivery_type() -> Column:
    """Return an order's delivery type, falling back to the type implied by the store format, then to ''."""
    return F.expr(f"""
        CASE WHEN order_type IN ('{DELIVERY}', '{PICKUP}') THEN order_type
             WHEN whs_frmt = '{PHARMACY_FORMAT}' THEN '{PICKUP}'
             WHEN whs_frmt IS NULL THEN '{DELIVERY}'
             ELSE '' END""")


def order_price() -> Column:
    """Return the first non-null of the receipt price, the price after picking and the checkout price."""
    return F.coalesce("qr_code_s", "final_price", "initial_price")


def is_tracked() -> Column:
    return F.expr(f"event_name IN {tuple(STEP_NO_BY_EVENT)}")


def is_marketplace() -> Column:
    return F.lower("service_name") == MARKETPLACE_CODE


def is_offline_catalogue() -> Column:
    """Match offline catalogue events, whose service code is a one-byte integer."""
    code = F.col("service_name")
    return code.rlike(r"\A[+-]?[0-9]+\z") & code.try_cast("tinyint").isNotNull()


def event_step_no() -> Column:
    return F.expr(_lookup_sql(STEP_NO_BY_EVENT, "event_name"))


def step_name(step_no_col: str) -> Column:
    return F.expr(f"element_at(array{tuple(FUNNEL_STEPS)}, {step_no_col})")


def steps_bitmask() -> Column:
    """Aggregate `step_no` into a bitmask with one bit per step, which is cheaper than a `max` per flag."""
    return F.expr("coalesce(bit_or(shiftleft(1, step_no)), 0)")


def flags_from_bitmask(bitmask_col: str) -> list[str]:
    """Return SQL expressions that unpack a `steps_bitmask` column into the flag columns."""
    return [
        f"int(bit_get({bitmask_col}, {step_no})) AS {flag}"
        for step_no, flag in enumerate(FLAGS, 1)
    ]


def event_service() -> Column:
    return F.expr(
        f"coalesce({_lookup_sql(SERVICE_BY_CODE, 'lower(service_name)')}, '{UNATTRIBUTED}')"
    )


def event_delivery_type() -> Column:
    return F.expr(
        f"coalesce({_lookup_sql(DELIVERY_TYPE_BY_CODE, 'lower(delivery_type)')}, '{UNATTRIBUTED}')"
    )


def has_activity() -> Column:
    """Match mart rows with any funnel flag set."""
    return F.expr(f"greatest({', '.join(FLAGS)}) = 1")


def has_orders() -> Column:
    """Match mart rows with at least one order."""
    return F.expr("size(order_arr) > 0")


def _lookup_sql(mapping: Mapping[str, str | int], key_expr: str) -> str:
    """Build a SQL map lookup that yields null for a missing key. Assumes entries have no quotes or backslashes."""
    entries = ", ".join(f"{code!r}, {value!r}" for code, value in mapping.items())
    return f"try_element_at(map({entries}), {key_expr})"
