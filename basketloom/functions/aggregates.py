"""Deterministic aggregates that do not depend on input order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketloom.functions.text import is_known

MONEY_TYPE = "decimal(18,3)"
MONEY_TOTAL_TYPE = "decimal(38,3)"


def exact_sum(expr: str, result_type: str = MONEY_TOTAL_TYPE) -> Column:
    """Return the decimal sum of a column or SQL expression, ignoring nulls, or 0 if there are no values."""
    return F.expr(f"CAST(coalesce(sum({expr}), 0) AS {result_type})")


def exact_sums(*columns: str, result_type: str = MONEY_TOTAL_TYPE) -> list[Column]:
    """Apply `exact_sum` to each column, keeping the original column names."""
    return [exact_sum(column, result_type).alias(column) for column in columns]


def collect_sorted_set(expr: str) -> Column:
    """Collect the distinct non-null values of a column or SQL expression into a sorted array."""
    return F.expr(f"sort_array(collect_set({expr}))")


def merge_sets(column: str) -> Column:
    """Return the sorted union of a few arrays, such as a stored set and its update. See also `ListUnion`."""
    return F.expr(f"sort_array(array_distinct(flatten(collect_list({column}))))")


def min_known_value(column: str) -> Column:
    """Pick a non-null, non-placeholder value, using the minimum so that reruns are deterministic."""
    return F.min(F.when(is_known(column), F.col(column)))


def latest_value(column: str, timestamp_col: str, condition: Column) -> Column:
    """Return `struct<seen_at, value>` for the latest row matching `condition`, breaking ties by greatest value.

    The struct includes the timestamp so that partial aggregates can be merged with `max`.
    """
    return F.max(
        F.when(
            condition,
            F.expr(f"named_struct('seen_at', {timestamp_col}, 'value', {column})"),
        )
    )


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns or SQL expressions as doubles, returning null if the denominator is null or 0."""
    return F.expr(
        f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"
    )
