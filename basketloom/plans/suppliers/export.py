"""Write the per-supplier export and reconcile it with the extract.

    <root>/month=202507/supplier=<label>_<id>/sheet=data/part-*.csv
    <root>/month=202507/supplier=<label>_<id>/sheet=summary/part-*.csv

The label is sanitized to Latin letters and digits to prevent path traversal and stay within file name limits.
The id disambiguates suppliers with the same label. A large supplier's data is split across several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.aggregates import exact_sum
from basketloom.functions.text import sanitize_filename
from basketloom.operators.layout import cluster_for_write
from basketloom.operators.ranking import add_row_number
from basketloom.plans.suppliers.extract import (
    FILE_SCHEMA,
    COLUMN_HEADERS,
    SUPPLIER_KEY,
    parse_month_start,
)
from basketloom.plans.suppliers.summaries import (
    BRANDS_BY_FORMAT,
    PivotLayout,
    export_total_aggregates,
    supplier_summary,
    supplier_totals,
)
from basketloom.sources.csv_files import csv_reader, csv_writer
from basketloom.sources.storage import Folder, stage
from basketloom.sources.tables import create_empty_df


class IncompleteExportError(RuntimeError):
    """Raised when a supplier's exported files do not reconcile with its source rows."""


class SupplierExport:
    """One month's partition of the supplier export under an export root."""

    def __init__(self, spark: SparkSession, root: str, month: str):
        self.spark = spark
        self.path = f"{root}/month={parse_month_start(month):%Y%m}"

    def publish(
        self, extract: DataFrame, layout: PivotLayout = BRANDS_BY_FORMAT
    ) -> DataFrame:
        """Overwrite the month's export, read it back, and return one row per supplier with a `matches` flag.

        The extract is computed twice: once for the summaries and totals together, and once for the data files.
        """
        extract = extract.filter(F.col(SUPPLIER_KEY).isNotNull())
        aggregated = stage(
            supplier_summary(extract, layout, **export_total_aggregates()),
            "supplier-summaries",
        ).rows
        totals = aggregated.filter("is_total").select(
            SUPPLIER_KEY, *export_total_aggregates(), folder_name().alias("supplier")
        )
        partitions = totals.select(SUPPLIER_KEY, "supplier")
        self.write_data(extract.join(partitions, SUPPLIER_KEY))
        summaries = aggregated.drop(*export_total_aggregates()).join(
            partitions, SUPPLIER_KEY
        )
        self._write(summaries, "summary", ["is_total", layout.row_title], "append")
        return self._reconcile(totals)

    def write_data(self, df: DataFrame) -> None:
        """Overwrite the month's export with extract rows, partitioned by their `supplier` column."""
        renamed = df.select(*COLUMN_HEADERS, "supplier").withColumnsRenamed(
            COLUMN_HEADERS
        )
        self._write(renamed, "data", [COLUMN_HEADERS["calc_dt"]], "overwrite")

    def read_data(self) -> DataFrame:
        """Read all data files with the extract's column names, adding the partition's supplier id as `owner_id`."""
        reader = csv_reader(self.spark, f"{FILE_SCHEMA}, supplier string, sheet string")
        df = (
            reader.load(self.path)
            .filter("sheet = 'data'")
            .toDF(*COLUMN_HEADERS, "supplier", "sheet")
        )
        return df.select(*COLUMN_HEADERS, _parse_owner_id())

    def controls(self) -> DataFrame:
        """Compute control totals per non-empty partition: row count, total cost and count of other suppliers' rows."""
        return (
            self.read_data()
            .groupBy("owner_id")
            .agg(
                F.count("*").alias("exported_rows"),
                exact_sum("cp_sum").alias("exported_cp_sum"),
                F.expr(
                    f"count_if({SUPPLIER_KEY} IS DISTINCT FROM owner_id) AS foreign_rows"
                ),
            )
            .withColumnRenamed("owner_id", SUPPLIER_KEY)
        )

    def audit(self, extract: DataFrame) -> DataFrame:
        """Compare a finished export with its extract: each supplier is 'ok', 'missing', 'foreign' or 'mismatch'."""
        expected = supplier_totals(extract).select(SUPPLIER_KEY, "source_rows")
        outcomes = expected.join(self._found(), SUPPLIER_KEY, "left").selectExpr(
            SUPPLIER_KEY,
            "source_rows",
            "control_value",
            """CASE WHEN control_value IS NULL THEN 'missing' WHEN foreign_rows > 0 THEN 'foreign'
                    WHEN control_value <> source_rows THEN 'mismatch' ELSE 'ok' END AS outcome""",
        )
        ranked = add_row_number(
            stage(outcomes, "audit"),
            [F.desc_nulls_last("control_value"), SUPPLIER_KEY],
            "place",
        )
        return ranked.withColumn("place", F.col("place").cast("int"))

    def _reconcile(self, totals: DataFrame) -> DataFrame:
        joined = totals.join(self.controls(), SUPPLIER_KEY, "left").withColumns(
            {
                name: F.coalesce(name, F.lit(0))
                for name in ("exported_rows", "exported_cp_sum")
            }
        )
        return joined.selectExpr(
            SUPPLIER_KEY,
            "label",
            "source_rows",
            "named_rows",
            "exported_rows",
            "exported_cp_sum",
            "exported_rows = source_rows AND exported_cp_sum = source_cp_sum AS matches",
        )

    def _found(self) -> DataFrame:
        """Return row counts for each supplier that has a data file, including header-only files."""
        if not Folder(self.spark, self.path).exists():
            return create_empty_df(
                self.spark,
                f"{SUPPLIER_KEY} bigint, control_value bigint, foreign_rows bigint",
            )
        files = self.spark.read.format("binaryFile").load(self.path)
        partitions = files.select(
            F.regexp_extract("path", "/supplier=([^/]*)/sheet=data/", 1).alias(
                "supplier"
            )
        )
        supplier_ids = partitions.select(
            _parse_owner_id().alias(SUPPLIER_KEY)
        ).distinct()
        return supplier_ids.join(self.controls(), SUPPLIER_KEY, "left").selectExpr(
            SUPPLIER_KEY, "coalesce(exported_rows, 0) AS control_value", "foreign_rows"
        )

    def _write(self, df: DataFrame, sheet: str, sort_by: list[str], mode: str) -> None:
        partition_cols = ["supplier", "sheet"]
        writer = csv_writer(
            cluster_for_write(
                df.withColumn("sheet", F.lit(sheet)), partition_cols, sort_by
            )
        )
        writer.mode(mode).option("partitionOverwriteMode", "static").partitionBy(
            *partition_cols
        ).save(self.path)


def validate_export_complete(reconciled: DataFrame) -> None:
    """Raise `IncompleteExportError` unless every supplier in the result of `publish` matches."""
    mismatch_count, example_id = (
        reconciled.filter("NOT matches")
        .selectExpr("count(*)", f"min({SUPPLIER_KEY})")
        .first()
    )
    if mismatch_count:
        raise IncompleteExportError(
            f"the files of {mismatch_count} suppliers, such as {example_id}, differ from their source"
        )


def folder_name() -> Column:
    """Build the `<label>_<id>` partition value for a row of `supplier_totals`."""
    return F.concat_ws("_", sanitize_filename(F.col("label")), SUPPLIER_KEY)


def _parse_owner_id() -> Column:
    return F.substring_index("supplier", "_", -1).try_cast("bigint").alias("owner_id")
