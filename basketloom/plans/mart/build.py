"""Shared build plan for all marts: order amounts and activity per user and day, with first-order attribution."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketloom.functions.aggregates import MONEY_TYPE
from basketloom.functions.dates import Days
from basketloom.plans.mart.events import funnel_activity, tracked_events
from basketloom.plans.mart.grain import ACTIVITY_GRAIN, MONEY_GRAIN
from basketloom.plans.mart.lookups import restrict_to_darkstores
from basketloom.plans.mart.orders import AMOUNTS, order_money, valid_orders
from basketloom.plans.mart.registry import SORT_ORDER
from basketloom.plans.mart.rules import FLAGS
from basketloom.plans.mart.user_facts import attach_user_facts, user_facts
from basketloom.sources.day_table import DayTable
from basketloom.sources.storage import stage
from basketloom.sources.tables import Tables

# All possible mart columns, in output order.
COLUMN_TYPES = {
    "event_date": "date",
    "user_id": "string",
    "appmetrica_device_id_arr": "array<decimal(20,0)>",
    **dict.fromkeys(
        ("service_name", "delivery_type", "store_id", "os_name", "city"), "string"
    ),
    **dict.fromkeys(("app_version_name", "appsflyer_id"), "string"),
    **dict.fromkeys(("ab_arr", "loyalty_card_id_arr"), "array<string>"),
    **dict.fromkeys(AMOUNTS, MONEY_TYPE),
    **dict.fromkeys(("order_arr", "coupon_arr", "product_arr"), "array<string>"),
    **dict.fromkeys(FLAGS, "int"),
    **dict.fromkeys(("order_id_app_arr", "first_order_id_arr"), "array<string>"),
    **dict.fromkeys(("first_order_dt", "min_date_overall"), "date"),
}


@dataclass(frozen=True)
class MartVariant:
    """Configuration for a mart variant."""

    activity_log: str = "app_events"
    """The event table that activity comes from. Launches per user always come from `app_events`."""
    user_launch: bool = False
    """Whether the launch flag covers the user's whole day rather than the row's service, OS and delivery."""
    darkstores: bool = False
    """Only open darkstores, with activity per store. Fraud users stay, and there is no `cm2_amt`."""
    money_per_store: bool = False
    """Credit each order to its own store. Otherwise its money repeats for every store that the user browsed."""

    @property
    def columns(self) -> list[str]:
        excluded_column = "cm2_amt" if self.darkstores else "store_id"
        return [column for column in COLUMN_TYPES if column != excluded_column]

    @property
    def sources(self) -> list[str]:
        """The names of the mart's source tables."""
        lookup_table = "stores" if self.darkstores else "fraud_users"
        return [
            "order_facts",
            "order_economics",
            self.activity_log,
            "app_events",
            "newcomers",
            lookup_table,
        ]

    def table(self, spark: SparkSession, path: str) -> DayTable:
        schema = ", ".join(
            f"{column} {COLUMN_TYPES[column]}" for column in self.columns
        )
        return DayTable(spark, path, schema, "event_date", SORT_ORDER)


DAILY = MartVariant()
USER_LAUNCH = MartVariant(user_launch=True)
BACKFILL = MartVariant(activity_log="app_events_wide", user_launch=True)
DARKSTORE = MartVariant(user_launch=True, darkstores=True)
DARKSTORE_BY_STORE = MartVariant(
    user_launch=True, darkstores=True, money_per_store=True
)


def users_of(tables: Tables, days: Days, *variants: MartVariant) -> DataFrame | None:
    """Stage and return the distinct users that can appear in the marts on `days`, or None for a full load."""
    if days is None:
        return None
    users = valid_orders(tables.scan_days("order_facts", days)).select("user_id")
    for event_table in {variant.activity_log for variant in variants}:
        users = users.union(
            tracked_events(tables.scan_days(event_table, days)).select("user_id")
        )
    return stage(users.distinct(), "users").rows


def build_mart(
    tables: Tables, registry: DataFrame, variant: MartVariant = DAILY, days: Days = None
) -> DataFrame:
    """Build the mart rows for the given days.

    In addition to `variant.columns`, the result includes `first_order_origin` and, if the launch flag is per user,
    the row-level launch flag as `group_launch_flg`.

    Orders and events are aggregated to the mart's grain before they are joined, and the result is joined once to
    `user_facts`. The registry and newcomers tables only need to cover the users that `users_of` returns for `days`.
    """

    def read_facts(table_name: str) -> DataFrame:
        df = tables.scan_days(table_name, days)
        return (
            restrict_to_darkstores(df, tables["stores"]) if variant.darkstores else df
        )

    activity_store_key = ["store_id"] if variant.darkstores else []
    money_store_key = ["store_id"] if variant.money_per_store else []
    economics = tables.scan_days("order_economics", days)
    money = order_money(
        valid_orders(read_facts("order_facts")),
        economics,
        [*MONEY_GRAIN, *money_store_key],
    )
    activity = funnel_activity(
        tracked_events(read_facts(variant.activity_log)),
        [*ACTIVITY_GRAIN, *activity_store_key],
    )

    mart_df = merge_activity_money(activity, money, [*ACTIVITY_GRAIN, *money_store_key])
    fraud_users = None if variant.darkstores else tables["fraud_users"]
    launch_events = read_facts("app_events") if variant.user_launch else None
    return attach_user_facts(
        mart_df, user_facts(registry, tables["newcomers"], fraud_users, launch_events)
    )


def merge_activity_money(
    activity: DataFrame, money: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Full outer join activity and order amounts on `join_keys`. Null keys never match.

    City and app version from the order side take precedence. Missing values default to 0, '' or an empty array.
    """
    shared_columns = ("city", "app_version_name", "loyalty_card_id_arr")
    order_side = money.withColumnsRenamed(
        {column: f"order_{column}" for column in shared_columns}
    )
    joined_df = activity.join(order_side, join_keys, "full")
    column_exprs = {
        column: _coalesce_to_default(column)
        for column in joined_df.columns
        if column in COLUMN_TYPES
    } | {
        "city": "coalesce(order_city, city, '')",
        "app_version_name": "coalesce(order_app_version_name, app_version_name, '')",
        "loyalty_card_id_arr": """sort_array(array_union(
            coalesce(loyalty_card_id_arr, array()), coalesce(order_loyalty_card_id_arr, array())))""",
        "has_events": "app_launch_flg IS NOT NULL",
    }
    return joined_df.selectExpr(
        *(f"{expr} AS {column}" for column, expr in column_exprs.items())
    )


def _coalesce_to_default(column: str) -> str:
    data_type = COLUMN_TYPES[column]
    if data_type == "date":
        return column
    default = (
        "array()"
        if data_type.startswith("array")
        else "''" if data_type == "string" else "0"
    )
    return f"coalesce({column}, CAST({default} AS {data_type}))"
