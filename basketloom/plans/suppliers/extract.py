"""Monthly supplier sales extract with article group and brand, built from tables, a SQL database or a CSV dump."""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.aggregates import MONEY_TYPE
from basketloom.sources.csv_files import read_csv_dump
from basketloom.sources.storage import stage
from basketloom.sources.warehouse import Warehouse

# Extract columns in output order: (name, data type, header used in supplier export files).
EXTRACT_LAYOUT = (
    ("calc_dt", "date", "CALC_DT"),
    ("year_id", "int", "Год"),
    ("month_id", "string", "Месяц"),
    ("week_id_2", "int", "Неделя"),
    ("branch_name", "string", "Филиал"),
    ("city_name", "string", "Город"),
    ("frmt_dc", "string", "Формат"),
    ("art_grp_lvl_0_name", "string", "ГР20"),
    ("art_grp_lvl_1_name", "string", "Гр21"),
    ("art_grp_lvl_2_name", "string", "Гр22"),
    ("art_grp_lvl_3_name", "string", "ГР23"),
    ("art_grp_2_lvl_0_name", "string", "Вендор"),
    ("art_grp_2_lvl_1_name", "string", "Бренд"),
    ("cntr_kis_id", "bigint", "CNTR_KIS_ID"),
    ("cntr_code", "string", "Код КА"),
    ("cntr_name", "string", "КА"),
    ("art_name", "string", "Товар"),
    ("art_code", "string", "Товар Код"),
    ("is_promo_from_aum", "int", "Промо"),
    ("qnty", "decimal(18,3)", "Продажи, шт."),
    ("cp_sum", MONEY_TYPE, "Себестоимость с НДС, руб"),
    ("cp_sum_wo_nds", MONEY_TYPE, "Себестоимость без НДС, руб"),
)
COLUMN_HEADERS = {name: header for name, _, header in EXTRACT_LAYOUT}
FILE_SCHEMA = ", ".join(
    f"`{header}` {data_type}" for _, data_type, header in EXTRACT_LAYOUT
)
ARTICLE_COLUMNS = ("art_grp_lvl_3_name", "art_grp_2_lvl_1_name")
SUPPLIER_KEY = "cntr_kis_id"

SupplierIds = Collection[int] | None


def build_monthly_extract(
    sales: DataFrame, articles: DataFrame, month: str, suppliers: SupplierIds = None
) -> DataFrame:
    """Build the sales extract for a month (`yyyyMM`) and the given suppliers, or all suppliers if None."""
    return join_articles(_filter_sales(sales, month, suppliers), articles)


def join_articles(sales: DataFrame, articles: DataFrame) -> DataFrame:
    """Left-join sales to articles and select the extract columns. Duplicate articles produce duplicate sales rows."""
    return sales.join(articles, "art_id", "left").select(*COLUMN_HEADERS)


def extract_from_warehouse(
    spark: SparkSession, warehouse: Warehouse, month: str, suppliers: SupplierIds = None
) -> DataFrame:
    """Build the monthly extract from the `supplier_sales` and `articles` tables of a SQL database.

    Filters are pushed down to the database and the join runs in Spark. Both tables are read over parallel connections.
    """
    month_start = parse_month_start(month)
    if suppliers is None:
        supplier_filter = f"{SUPPLIER_KEY} IS NOT NULL"
    else:
        supplier_filter = (
            f"{SUPPLIER_KEY} IN ({', '.join(str(int(key)) for key in suppliers)})"
            if suppliers
            else "1 = 0"
        )
    sales_columns = ", ".join(
        name for name in COLUMN_HEADERS if name not in ARTICLE_COLUMNS
    )
    sales = warehouse.read(
        spark,
        f"SELECT art_id, {sales_columns} FROM supplier_sales WHERE month_id = '{month}' AND {supplier_filter}",
        split_on="calc_dt",
        between=(month_start, month_start + timedelta(days=32)),
    )
    articles = warehouse.read(
        spark, f"SELECT art_id, {', '.join(ARTICLE_COLUMNS)} FROM articles", "art_id"
    )
    # Check the length too, because most databases ignore trailing spaces in string comparisons.
    return join_articles(sales.filter(F.length("month_id") == len(month)), articles)


def extract_from_csv(
    spark: SparkSession, path: str, month: str, suppliers: SupplierIds = None
) -> DataFrame:
    """Build the monthly extract from a CSV dump. The read fails if its headers differ from the report headers.

    The dump is parsed once and staged in a scratch table, because an export scans the extract several times.
    """
    dump_df = read_csv_dump(spark, path, FILE_SCHEMA).toDF(*COLUMN_HEADERS)
    return stage(_filter_sales(dump_df, month, suppliers), "extract").rows


def parse_month_start(month: str) -> date:
    """Return the first day of a `yyyyMM` month. Other input is rejected, so a valid month is safe in SQL and paths."""
    if not re.fullmatch("[0-9]{6}", month):
        raise ValueError(f"a month is written as yyyyMM, not as {month!r}")
    return date(int(month[:4]), int(month[4:]), 1)


def _filter_sales(sales: DataFrame, month: str, suppliers: SupplierIds) -> DataFrame:
    supplier_filter = (
        F.col(SUPPLIER_KEY).isNotNull()
        if suppliers is None
        else F.col(SUPPLIER_KEY).isin(list(suppliers))
    )
    return sales.filter((F.col("month_id") == month) & supplier_filter)
