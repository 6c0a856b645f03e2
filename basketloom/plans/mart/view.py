"""A mart computed on the fly, for reports that run without a materialized mart."""

from __future__ import annotations

from enum import Flag, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.plans.mart.build import DAILY, MartVariant, build_mart
from basketloom.plans.mart.orders import valid_orders
from basketloom.plans.mart.registry import REGISTRY_SCHEMA, first_orders
from basketloom.sources.schemas import SCHEMAS
from basketloom.sources.tables import Tables, create_empty_df


class ColumnGroup(Flag):
    """Optional mart column groups that need a join or a wide column the optimizer cannot prune by itself."""

    NONE = 0
    ECONOMICS = auto()
    """All amounts, `money_paid` included, and coupons."""
    NEWCOMERS = auto()
    """`min_date_overall`, and the row fan-out that affects sums and row counts."""
    FIRST_ORDERS = auto()
    EXPERIMENTS = auto()
    PRODUCTS = auto()
    ALL = ECONOMICS | NEWCOMERS | FIRST_ORDERS | EXPERIMENTS | PRODUCTS


def mart_view(
    tables: Tables,
    column_groups: ColumnGroup = ColumnGroup.ALL,
    variant: MartVariant = DAILY,
) -> DataFrame:
    """Build the mart for all dates. Only keys, flags, order ids and the columns in `column_groups` are reliable."""
    if ColumnGroup.FIRST_ORDERS in column_groups:
        registry = first_orders(valid_orders(tables["order_facts"]))
    else:
        registry = create_empty_df(tables.spark, REGISTRY_SCHEMA)
    return build_mart(prune_sources(tables, column_groups, variant), registry, variant)


def prune_sources(
    tables: Tables, column_groups: ColumnGroup, variant: MartVariant = DAILY
) -> Tables:
    """Replace the inputs that `column_groups` does not need with empty tables or null columns."""
    null_array = F.expr("CAST(NULL AS array<string>)")
    overrides = {}
    if ColumnGroup.ECONOMICS not in column_groups:
        overrides["order_economics"] = create_empty_df(
            tables.spark, SCHEMAS["order_economics"]
        )
    if ColumnGroup.NEWCOMERS not in column_groups:
        overrides["newcomers"] = create_empty_df(tables.spark, SCHEMAS["newcomers"])
    if ColumnGroup.EXPERIMENTS not in column_groups:
        overrides[variant.activity_log] = tables[variant.activity_log].withColumn(
            "ab", null_array
        )
    if ColumnGroup.PRODUCTS not in column_groups:
        overrides["order_facts"] = tables["order_facts"].withColumn(
            "list_sku", null_array
        )
    return tables.replacing(**overrides)
