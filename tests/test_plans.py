"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from basketloom.cli import QUERIES
from basketloom.plans.mart import build
from basketloom.plans.mart.lookups import (
    exclude_fraud_rows,
    mark_fraud,
    open_darkstores,
    restrict_to_darkstores,
)
from basketloom.plans.mart.orders import order_money, valid_orders
from basketloom.plans.mart.refresh import MartStore, rebuild_days
from basketloom.plans.mart.registry import first_orders
from basketloom.plans.mart.user_facts import user_facts
from basketloom.plans.reports.products import top_products
from basketloom.plans.reviews.profiles import ADVANCED
from basketloom.plans.reviews.prompts import prompt_template
from basketloom.plans.reviews.taxonomy import Taxonomy
from basketloom.plans.suppliers.export import SupplierExport
from basketloom.sources.storage import stage
from basketloom.sources.tables import Tables
from tests.rows import august, event, order
from tests.rows import make_tables as tables_of
from tests.support import data_folder, collect_sorted_rows, session_settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_executed_plan(df) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def find_scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"FileScan parquet .*/{table}\.parquet.*", plan)


def test_mart_scans_each_source_once_with_predicate_pushdown(spark):
    tables = Tables(spark, data_folder("sf0.001"))
    registry_df = stage(first_orders(valid_orders(tables["order_facts"])), "test").rows
    with session_settings(spark, NO_BROADCAST):
        plan = get_executed_plan(
            build.build_mart(tables, registry_df, days=[august(1), august(2)]).select(
                *build.DAILY.columns
            )
        )
    source_names = ("app_events", "order_facts", "order_economics")
    (events_scan,), (orders_scan,), (economics_scan,) = (
        find_scans(plan, name) for name in source_names
    )
    assert (
        "GreaterThanOrEqual(event_date,2025-08-01)" in events_scan
        and "In(event_name" in events_scan
    )
    assert (
        "LessThanOrEqual(created_dt,2025-08-02)" in orders_scan
        and "EqualTo(is_cancelled,0)" in orders_scan
    )
    assert (
        "GreaterThanOrEqual(create_date,2025-08-01)" in economics_scan
        and "loaded_at" not in plan
    )
    # Economics require two shuffles, orders three and events one.
    assert plan.count("Exchange hashpartitioning") == 6 + 3
    # The lookups are aggregated in one shuffle, then the lookups and the mart are each shuffled by user_id.
    assert len(re.findall(r"Exchange hashpartitioning\(user_id#\d+, \d+\)", plan)) == 2


@pytest.mark.parametrize(
    "name",
    [
        "funnel_conversion",
        "active_users",
        "experiment_metrics",
        "purchase_reconciliation",
        "user_day_history",
    ],
)
def test_mart_reports_scan_events_once_and_stay_in_the_jvm(spark, name):
    plan = get_executed_plan(QUERIES[name](spark, data_folder("sf0.001")))
    assert (
        len(find_scans(plan, "app_events")) == 1
        and "list_sku" not in find_scans(plan, "order_facts")[0]
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_date_partitioned_source_uses_partition_pruning(spark, odd_data, tmp_path):
    unpartitioned = Tables(spark, odd_data)
    unpartitioned["app_events"].write.partitionBy("event_date").parquet(
        f"{tmp_path}/app_events.parquet"
    )
    partitioned = unpartitioned.replacing(
        app_events=Tables(spark, str(tmp_path))["app_events"]
    )
    registry_df = first_orders(valid_orders(unpartitioned["order_facts"]))
    pruned_df, baseline_df = (
        build.build_mart(tables, registry_df, days=[august(4), august(19)])
        for tables in (partitioned, unpartitioned)
    )
    assert re.search(
        r"PartitionFilters: \[event_date#\d+ IN \(2025-08-04,2025-08-19\)",
        get_executed_plan(pruned_df),
    )
    assert collect_sorted_rows(pruned_df) == collect_sorted_rows(baseline_df)


def test_funnel_activity_uses_one_shuffle(spark):
    assert (
        get_executed_plan(
            QUERIES["funnel_activity"](spark, data_folder("sf0.001"))
        ).count("Exchange")
        == 1
    )


# Skew is measured in compressed bytes, so each join includes a column that varies across the hot key's rows.
JOINS_ON_ORDERS = {
    "economics": lambda orders_df, tables: order_money(
        orders_df, tables["order_economics"]
    ),
    "fraud mark": lambda orders_df, tables: mark_fraud(
        orders_df, tables["fraud_users"]
    ),
    "fraud filter": lambda orders_df, tables: top_products(
        exclude_fraud_rows(orders_df, tables["fraud_users"])
    ),
    "darkstores": lambda orders_df, tables: restrict_to_darkstores(
        orders_df, tables["stores"]
    ).distinct(),
    "registry": lambda orders_df, _: first_orders(
        orders_df.withColumn("order_id", F.col("own_id"))
    ),
}


@pytest.mark.parametrize("join", JOINS_ON_ORDERS)
def test_skewed_join_key_is_split_across_tasks(spark, join):
    tables = Tables(spark, data_folder("sf0.1"))
    orders_df = valid_orders(tables["order_facts"]).withColumn(
        "own_id", F.sha2("order_id", 512)
    )
    join_keys = (
        "order_id",
        "event_date",
        "user_id",
        "service_name",
        "delivery_type",
        "store_id",
    )
    hot_key = orders_df.select(*join_keys).dropna().first().asDict()
    hot_key_df = orders_df.withColumns(
        {key: F.lit(value) for key, value in hot_key.items()}
    )
    skewed_df = stage(orders_df.union(hot_key_df).repartition(8), "test").rows
    with session_settings(spark, NO_BROADCAST | LOW_SKEW_THRESHOLDS):
        joined_df = JOINS_ON_ORDERS[join](skewed_df, tables)
        joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("variant", [build.DAILY, build.USER_LAUNCH, build.DARKSTORE])
def test_mart_lookup_join_splits_skewed_user(spark, variant):
    tables = Tables(spark, data_folder("sf0.1"))
    darkstore_id = F.lit(open_darkstores(tables["stores"]).first().store_id)
    hot_user_columns = {
        "user_id": F.lit("terminal"),
        "store_id": darkstore_id,
        "whs_city": F.sha2("order_id", 512),
    }
    orders_df = stage(
        tables["order_facts"]
        .union(tables["order_facts"].withColumns(hot_user_columns))
        .repartition(8),
        "test",
    ).rows
    registry_df = stage(first_orders(valid_orders(orders_df)), "test").rows
    with session_settings(spark, NO_BROADCAST | LOW_SKEW_THRESHOLDS):
        mart_df = build.build_mart(
            tables.replacing(order_facts=orders_df), registry_df, variant
        )
        mart_df = mart_df.select(
            "city", "app_launch_flg", "first_order_dt", "min_date_overall"
        )
        mart_df.collect()
    final_plan = get_executed_plan(mart_df).partition("== Initial Plan ==")[0]
    assert re.findall(r"Join(\(skew=true\))? \[user_id#\d+\],", final_plan) == [
        "(skew=true)"
    ]


def test_date_range_load_aggregates_lookups_only_for_active_users(spark):
    orders = [order(user, user, day=1) for user in ("buys", "browses", "away")] + [
        order("again", "buys", day=5)
    ]
    events = [event(user_id="browses", day=5), event(user_id="away", day=4)]
    tables = tables_of(
        spark, order_facts=orders, app_events=events, newcomers=[{"user_id": "away"}]
    )
    users_df = build.users_of(tables, [august(5)], build.DAILY)
    facts_df = user_facts(
        first_orders(valid_orders(tables["order_facts"])),
        tables["newcomers"],
        only_users=users_df,
    )
    assert collect_sorted_rows(facts_df, "user_id") == [("browses",), ("buys",)]


def test_date_range_load_scans_lookups_once_for_both_marts(spark, tmp_path):
    tables = tables_of(
        spark,
        order_facts=[order("a", day=5)],
        newcomers=[{"user_id": "u"}, {"user_id": "away"}],
    )
    newcomers_df, rows_read = with_read_counter(tables["newcomers"])
    rebuild_days(
        tables.replacing(newcomers=newcomers_df),
        MartStore.at(spark, str(tmp_path)),
        [august(5)],
    )
    assert rows_read.value == 2


def test_new_buyer_revenue_does_not_scan_events(spark):
    assert (
        find_scans(
            get_executed_plan(
                QUERIES["new_buyer_revenue"](spark, data_folder("sf0.001"))
            ),
            "app_events",
        )
        == []
    )


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows Spark evaluates."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def test_supplier_export_scans_sales_twice(spark, odd_data, tmp_path):
    sales_df = QUERIES["supplier_extract"](spark, odd_data)
    instrumented_df, rows_read = with_read_counter(sales_df)
    SupplierExport(spark, str(tmp_path), "202507").publish(instrumented_df).collect()
    assert rows_read.value == 2 * sales_df.count()


def test_prompt_template_parses_labelled_files_once(spark, odd_data):
    corpus_df = QUERIES["labelled_corpus"](spark, odd_data)
    instrumented_df, rows_read = with_read_counter(corpus_df)
    prompt_template(Taxonomy.learn(instrumented_df), ADVANCED)
    assert rows_read.value == corpus_df.count()
