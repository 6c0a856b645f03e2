"""The first-order registry for streaming jobs, indexed by user so that micro-batches avoid a full table scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.plans.mart.registry import REGISTRY_KEY, REGISTRY_SCHEMA, merge_orders
from basketloom.sources.bucketed_table import BUCKET_BYTES, resolve_bucketed_table
from basketloom.sources.day_table import DayTable
from basketloom.sources.key_index import KeyIndex


class LiveRegistry:
    """Indexes every version of each entry. Once the index is seeded from the table, no other job may modify the table."""

    def __init__(self, table: DayTable, bucket_bytes: int = BUCKET_BYTES):
        self.table = resolve_bucketed_table(table, "user_id", bucket_bytes)
        self._versions = KeyIndex(
            table.spark, f"{table.path}/_by_user", REGISTRY_SCHEMA, "user_id"
        )

    def entries(self, keys: DataFrame) -> DataFrame:
        """Return the latest entries for the given users or keys. A newer version has an earlier day or more orders."""
        latest_expr = "min(struct(first_order_dt, -size(first_order_id_arr) AS fewest, first_order_id_arr)) AS latest"
        latest_df = (
            self._versions.look_up(keys).groupBy(*REGISTRY_KEY).agg(F.expr(latest_expr))
        )
        return latest_df.select(
            *REGISTRY_KEY, "latest.first_order_dt", "latest.first_order_id_arr"
        )

    def merge(self, orders: DataFrame, batch_name: str) -> DataFrame:
        """Upsert with `merge_orders`. The index is written last, so a retry repeats the same revision or is a no-op."""
        self.table.recover()
        if self._versions.is_empty() and self.table.stored_days():
            self._versions.add(self.table.read())
        merged = merge_orders(self.table, orders, batch_name, self.entries)
        self._versions.add(merged.filter("change_kind <> 'unchanged'"))
        return merged
