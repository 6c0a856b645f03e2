"""Entry points for running the supplier jobs against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketloom.plans.suppliers import promotions, summaries
from basketloom.plans.suppliers.export import SupplierExport
from basketloom.plans.suppliers.extract import SupplierIds, build_monthly_extract
from basketloom.sources.storage import create_scratch_folder
from basketloom.sources.tables import Tables

REPORT_MONTH = "202507"
EXTRACT_SOURCES = ("supplier_sales", "articles")


def supplier_extract(
    spark: SparkSession,
    data: str,
    month: str = REPORT_MONTH,
    suppliers: SupplierIds = None,
) -> DataFrame:
    """Return one month's sales for the given suppliers, with each article's lowest-level product group and brand."""
    tables = Tables(spark, data)
    return build_monthly_extract(
        tables["supplier_sales"], tables["articles"], month, suppliers
    )


def supplier_report(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    month: str = REPORT_MONTH,
    suppliers: SupplierIds = None,
) -> DataFrame:
    """Export a month's sales as one folder per supplier, and reconcile the files with the source."""
    Tables(spark, data).check(*EXTRACT_SOURCES)
    export = SupplierExport(
        spark, target or create_scratch_folder(spark, "supplier-export"), month
    )
    return export.publish(supplier_extract(spark, data, month, suppliers))


def supplier_summary(
    spark: SparkSession, data: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Return each supplier's cost by brand and store format, with a total row."""
    return summaries.supplier_summary(supplier_extract(spark, data, month))


def smallest_suppliers(
    spark: SparkSession, data: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Return the 20 suppliers with the fewest rows, as a sanity check before reports are sent."""
    return summaries.smallest_suppliers(supplier_extract(spark, data, month))


def supplier_category_share(
    spark: SparkSession, data: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Return each supplier's share and rank per product group and branch."""
    return summaries.supplier_category_share(supplier_extract(spark, data, month))


def supplier_directory(spark: SparkSession, data: str) -> DataFrame:
    """Return each supplier's export labels, flagging renamed suppliers and label collisions."""
    return summaries.supplier_directory(Tables(spark, data)["supplier_sales"])


def supplier_monthly_trend(spark: SparkSession, data: str) -> DataFrame:
    """Return each supplier's monthly volume, promotion share and growth."""
    return summaries.supplier_monthly_trend(Tables(spark, data)["supplier_sales"])


def promotion_lift(
    spark: SparkSession, data: str, baseline_days: int = promotions.BASELINE_DAYS
) -> DataFrame:
    """Return each article's promotion periods and daily sales lift over the preceding non-promo days."""
    return promotions.promotion_lift(
        Tables(spark, data)["supplier_sales"], baseline_days
    )
