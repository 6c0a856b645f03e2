"""User-level mart lookups: first orders, the overall first date, the fraud list and app launch days.

The lookups are aggregated to one row per user before being joined to the mart. The wide mart rows are therefore
shuffled only once, in a single join whose skewed partitions adaptive query execution (AQE) can split.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.text import is_known
from basketloom.operators.skew import filter_by_keys, build_skew_safe_lookup
from basketloom.plans.mart.rules import LAUNCH_EVENT
from basketloom.sources.storage import stage


@dataclass(frozen=True)
class UserLookups:
    """Registry and newcomers rows for a subset of users, staged in one table with a `lookup_table` discriminator."""

    rows: DataFrame

    @classmethod
    def restricted_to(
        cls, users: DataFrame, registry: DataFrame, newcomers: DataFrame
    ) -> UserLookups:
        """Filter both lookups to `users` in one scan. No shuffle is needed if `users` is staged and small."""
        entries = registry.selectExpr("'registry' AS lookup_table", "*")
        entries = entries.withColumnRenamed("first_order_dt", "first_date")
        lookups = _union_by_name(
            entries,
            newcomers.selectExpr(
                "'newcomers' AS lookup_table", "user_id", "first_date"
            ),
        )
        return cls(
            stage(
                filter_by_keys(lookups, users, "user_id", keep=True), "user-lookups"
            ).rows
        )

    @property
    def registry(self) -> DataFrame:
        entries = self.rows.filter("lookup_table = 'registry'").drop("lookup_table")
        return entries.withColumnRenamed("first_date", "first_order_dt")

    @property
    def newcomers(self) -> DataFrame:
        return self.rows.filter("lookup_table = 'newcomers'").select(
            "user_id", "first_date"
        )


def user_facts(
    registry: DataFrame,
    newcomers: DataFrame,
    fraud_users: DataFrame | None = None,
    events: DataFrame | None = None,
    only_users: DataFrame | None = None,
) -> DataFrame:
    """Return one row per user with `registered` and `first_dates`, plus `is_fraud` and `launch_days` if their sources
    are given. If `only_users` is set, the lookups are filtered to those users before aggregation.
    """
    entry_expr = "struct(struct(service_name, delivery_type), struct(first_order_dt, first_order_id_arr)) AS entry"
    lookups = [
        registry.selectExpr("user_id", entry_expr),
        newcomers.filter(is_known("user_id")).selectExpr(
            "user_id", "struct(first_date) AS newcomer"
        ),
    ]
    aggs = [
        "map_from_entries(collect_list(entry)) AS registered",
        "collect_list(newcomer).first_date AS first_dates",
    ]
    if fraud_users is not None:
        lookups.append(
            fraud_users.filter(is_known("user_id")).selectExpr(
                "user_id", "true AS listed"
            )
        )
        aggs.append("bool_or(listed) AS is_fraud")
    combined = reduce(_union_by_name, lookups)
    if only_users is not None:
        combined = filter_by_keys(combined, only_users, "user_id", keep=True)
    if events is not None:
        launches = events.filter(
            (F.col("event_name") == LAUNCH_EVENT) & is_known("user_id")
        )
        combined = _union_by_name(
            combined, launches.selectExpr("user_id", "event_date AS launch_day")
        )
        aggs.append("collect_set(launch_day) AS launch_days")
    return build_skew_safe_lookup(combined, ["user_id"], *map(F.expr, aggs))


def attach_user_facts(mart: DataFrame, facts: DataFrame) -> DataFrame:
    """Join user facts to the mart, dropping fraud users and adding the first order and cross-channel first date.

    The first order comes from the registry by user, service and delivery type, even if it postdates the row. An
    unmatched row with orders falls back to its own date and orders; `first_order_origin` is 'registry', 'own' or
    'none'. Multiple newcomers entries fan out a user's rows. With `launch_days`, the launch flag of a row with events
    marks whether the user opened the app at all that day, and the original flag is kept as `group_launch_flg`.
    """
    joined = mart.join(facts, "user_id", "left")
    if "is_fraud" in facts.columns:
        joined = joined.filter("is_fraud IS NULL")
    if "launch_days" in facts.columns:
        launch_flag = F.expr(
            "if(has_events AND array_contains(launch_days, event_date), 1, 0)"
        )
        joined = joined.withColumns(
            {"group_launch_flg": F.col("app_launch_flg"), "app_launch_flg": launch_flag}
        )
    entry_expr = "try_element_at(registered, struct(service_name, delivery_type))"
    attributed = joined.selectExpr(
        "* EXCEPT (registered)",
        f"coalesce({entry_expr}.first_order_id_arr, order_arr) AS first_order_id_arr",
        f"coalesce({entry_expr}.first_order_dt, if(size(order_arr) > 0, event_date, NULL)) AS first_order_dt",
        f"""CASE WHEN {entry_expr} IS NOT NULL THEN 'registry' WHEN size(order_arr) > 0 THEN 'own'
                 ELSE 'none' END AS first_order_origin""",
    )
    return attributed.selectExpr(
        "* EXCEPT (first_dates)", "explode_outer(first_dates) AS min_date_overall"
    )


def _union_by_name(upper: DataFrame, lower: DataFrame) -> DataFrame:
    return upper.unionByName(lower, allowMissingColumns=True)
