"""Group accounts that share devices or loyalty cards to support investigations of known fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.text import is_known
from basketloom.operators.components import connected_components
from basketloom.operators.skew import build_skew_safe_lookup
from basketloom.plans.mart.lookups import mark_fraud
from basketloom.sources.storage import stage


def linked_accounts(
    events: DataFrame, orders: DataFrame, fraud_users: DataFrame
) -> DataFrame:
    """Return each user's connected component over shared devices and cards, with its size and fraud user count.

    Users of a device or card are linked to one representative instead of pairwise, so even a terminal shared by
    millions produces only one edge per user.
    """
    user_identifiers = stage(_identifiers(events, orders), "identifiers").rows
    representatives = build_skew_safe_lookup(
        user_identifiers,
        ["identifier"],
        F.min("user_id").alias("a"),
        F.count("*").alias("holders"),
    )
    edges = user_identifiers.join(
        representatives.filter("holders > 1"), "identifier"
    ).selectExpr("a", "user_id AS b")
    components = connected_components(edges).withColumnRenamed("node", "user_id")

    users = mark_fraud(user_identifiers.select("user_id").distinct(), fraud_users).join(
        components, "user_id", "left"
    )
    members = stage(
        users.withColumn("component", F.coalesce("component", "user_id")), "members"
    ).rows
    group_stats = build_skew_safe_lookup(
        members,
        ["component"],
        F.min("user_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_if("is_fraud").alias("fraud_members"),
    )
    return members.join(group_stats, "component").select(
        "user_id", "group_id", "group_size", "is_fraud", "fraud_members"
    )


def _identifiers(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return distinct (user, device or card) pairs. Users with neither are retained with a null identifier."""

    def prefix_identifier(id_type: str, column: str) -> Column:
        return F.concat(F.lit(f"{id_type}:"), F.col(column).cast("string"))

    card_identifier = F.when(
        is_known("card_number"), prefix_identifier("card", "card_number")
    )
    event_identifier = F.explode(
        F.array(prefix_identifier("device", "appmetrica_device_id"), card_identifier)
    ).alias("identifier")
    order_identifiers = orders.select(
        "user_id", prefix_identifier("card", "loyalty_card_id")
    )
    return (
        events.select("user_id", event_identifier).union(order_identifiers).distinct()
    )
