"""Change detection for incremental refreshes: identify which stored mart rows are stale and which can be reused.

A user's rows for a day depend on that user's orders, economics and events for the day, their records in the registry,
newcomers and fraud tables, and the set of open darkstores. The rows stay valid until one of these inputs changes.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.dates import Days, date_filter
from basketloom.operators.key_marks import KeyBitmap
from basketloom.plans.mart.build import MartVariant
from basketloom.session import run_concurrently
from basketloom.sources.day_table import DayTable
from basketloom.sources.schemas import DATE_PARTITION_COLUMNS
from basketloom.sources.storage import Folder, append_writer, stage
from basketloom.sources.tables import Tables, create_empty_df


@dataclass(frozen=True)
class StaleScope:
    """The rows to recompute: those matching `users` or `user_days` on `reusable_days`, and all rows on other days."""

    reusable_days: Collection[date]
    users: KeyBitmap
    user_days: KeyBitmap

    def sources(self, tables: Tables, days: Days, *variants: MartVariant) -> Tables:
        """Return `tables` with the facts filtered to those needed to recompute the stale mart rows for `days`."""

        def stage_stale_facts(name: str) -> DataFrame:
            return stage(
                self._share(
                    tables.scan_days(name, days),
                    DATE_PARTITION_COLUMNS[name],
                    outdated=True,
                ),
                name,
            ).rows

        names = sorted(
            {
                "order_facts",
                "app_events",
                *(variant.activity_log for variant in variants),
            }
        )
        facts = dict(
            zip(
                names,
                run_concurrently(
                    tables.spark, *(partial(stage_stale_facts, name) for name in names)
                ),
            )
        )
        order_keys = KeyBitmap.of(facts["order_facts"].select("order_id", "created_dt"))
        economics = order_keys.flag(
            tables.scan_days("order_economics", days),
            ("order_id", "create_date"),
            "_ordered",
        )
        return tables.replacing(
            **facts, order_economics=economics.filter("_ordered").drop("_ordered")
        )

    def kept_rows(self, mart: DayTable) -> DataFrame:
        """Return the reusable stored rows, which complement the rows rebuilt from `sources`."""
        return self._share(mart.read(self.reusable_days), mart.day, outdated=False)

    def _share(self, df: DataFrame, date_col: str, outdated: bool) -> DataFrame:
        flagged_df = self.user_days.flag(
            self.users.flag(df, ["user_id"], "_user"),
            ["user_id", date_col],
            "_user_day",
        )
        is_stale = (
            F.col("_user")
            | F.col("_user_day")
            | ~date_filter(date_col, self.reusable_days)
        )
        return flagged_df.filter(is_stale == outdated).select(*df.columns)


class LookupChangeLog:
    """Append-only log of the runs in which each user's registry, newcomers or fraud records changed.

    Each run appends a checksum delta per user, so changes missed by an interrupted run are picked up by the next.
    """

    _SCHEMA = "user_id string, change decimal(38,0), run int"

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def record(self, tables: Tables, registry: DataFrame, run_number: int) -> None:
        lookups = {
            "registry": registry,
            "newcomers": tables["newcomers"],
            "fraud_users": tables["fraud_users"],
        }
        current_hashes = (
            df.selectExpr(
                "user_id", f"CAST(xxhash64('{name}', *) AS decimal(38,0)) AS change"
            )
            for name, df in lookups.items()
        )
        combined_df = reduce(
            DataFrame.union,
            current_hashes,
            self._read().selectExpr("user_id", "-change AS change"),
        )
        changes = (
            combined_df.groupBy("user_id")
            .agg(F.sum("change").alias("change"))
            .filter("change <> 0")
        )
        append_writer(changes.withColumn("run", F.lit(run_number))).parquet(self._path)

    def users_changed_after(self, run_number: int) -> DataFrame:
        return self._read().filter(F.col("run") > run_number).select("user_id")

    def _read(self) -> DataFrame:
        if not Folder(self._spark, self._path).exists():
            return create_empty_df(self._spark, self._SCHEMA)
        return self._spark.read.schema(self._SCHEMA).parquet(self._path)
