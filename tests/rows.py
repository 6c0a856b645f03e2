"""Factories for synthetic orders and events, with defaults so that tests override only the relevant fields."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from basketloom.sources.schemas import SCHEMAS
from basketloom.sources.tables import Tables
from tests.support import make_df


def august(day: int) -> date:
    return date(2025, 8, day)


def order(
    order_id: str,
    user_id: str | None = "u",
    day: int = 1,
    price: int = 100,
    **overrides,
) -> dict:
    return {
        "order_id": order_id,
        "user_id": user_id,
        "created_dt": august(day),
        "created_date": datetime(2025, 8, day),
        "is_cancelled": 0,
        "order_source": "Own wl2",
        "order_type": "Доставка",
        "os_name": "iOS",
        "whs_frmt": "МД",
        "whs_city": "Уфа",
        "final_price": Decimal(price),
        "loaded_at": datetime(2025, 8, day),
    } | overrides


def event(
    name: str = "app_launch", user_id: str | None = "u", day: int = 1, **overrides
) -> dict:
    return {
        "event_id": 1,
        "event_date": august(day),
        "ts": datetime(2025, 8, day),
        "user_id": user_id,
        "event_name": name,
        "os_name": "ios",
        "service_name": "express",
        "delivery_type": "delivery",
        "loaded_at": datetime(2025, 8, day),
    } | overrides


def make_tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """Build source tables from the given rows, leaving all other tables empty."""
    return Tables(
        spark, **{name: make_df(spark, name, rows.get(name, [])) for name in SCHEMAS}
    )
