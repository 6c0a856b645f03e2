"""Supplier aggregations: pivot summary, label directory, monthly trend and market share."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.aggregates import exact_sum, exact_sums, safe_divide
from basketloom.operators.skew import build_skew_safe_lookup
from basketloom.plans.suppliers.extract import SUPPLIER_KEY


@dataclass(frozen=True)
class PivotLayout:
    """Pivot table layout: sums `measure` with `down` as rows and the listed values of `across` as columns."""

    down: str
    row_title: str
    across: str
    column_titles: Mapping[str, str]
    measure: str = "cp_sum"
    prefix: str = "cost"


# The store format codes are Cyrillic letters.
BRANDS_BY_FORMAT = PivotLayout(
    "art_grp_2_lvl_1_name",
    "brand",
    "frmt_dc",
    {"МД": "md", "БФ": "bf", "МК": "mk", "МА": "ma"},
)


def supplier_label() -> Column:
    """Build the '<name> - <code>' supplier label, which is null if either part is null."""
    return F.concat("cntr_name", F.lit(" - "), "cntr_code")


def supplier_totals(extract: DataFrame) -> DataFrame:
    """Return each supplier's label and control totals for export reconciliation: rows, named rows and cost."""
    return extract.groupBy(SUPPLIER_KEY).agg(
        *(expr.alias(name) for name, expr in export_total_aggregates().items())
    )


def export_total_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions for `supplier_totals`, keyed by output column name."""
    return {
        "label": F.coalesce(
            F.min(supplier_label()), F.col(SUPPLIER_KEY).cast("string")
        ),
        "source_rows": F.count("*"),
        "named_rows": F.count("cntr_name"),
        "source_cp_sum": exact_sum("cp_sum"),
    }


def supplier_summary(
    extract: DataFrame, layout: PivotLayout = BRANDS_BY_FORMAT, **extra_aggs: Column
) -> DataFrame:
    """Build a pivot table per supplier, with "other" and "total" columns, any `extra_aggs`, and a total row."""
    pivot_col = F.col(layout.across)
    measure = F.col(layout.measure)
    pivot_exprs = {
        title: F.when(pivot_col == value, measure)
        for value, title in layout.column_titles.items()
    }
    pivot_exprs["other"] = F.when(
        pivot_col.isin(list(layout.column_titles)), None
    ).otherwise(measure)
    pivot_exprs["total"] = measure
    amounts = {
        f"{layout.prefix}_{title}": amount for title, amount in pivot_exprs.items()
    }
    supplier_col = F.col(SUPPLIER_KEY)
    row_col = F.col(layout.row_title)
    aggs = [*exact_sums(*amounts, "qnty"), F.count("*").alias("row_count")]
    return (
        extract.withColumns({layout.row_title: F.col(layout.down), **amounts})
        .groupingSets([[supplier_col, row_col], [supplier_col]], supplier_col, row_col)
        .agg(
            (F.grouping(row_col) == 1).alias("is_total"),
            *aggs,
            *(expr.alias(name) for name, expr in extra_aggs.items()),
        )
        .select(
            SUPPLIER_KEY,
            "is_total",
            layout.row_title,
            *amounts,
            "qnty",
            "row_count",
            *extra_aggs,
        )
    )


def smallest_suppliers(extract: DataFrame, count: int = 20) -> DataFrame:
    """Return the `count` suppliers with the fewest rows that have a supplier name, plus the total supplier count."""
    row_counts = supplier_totals(extract).select(SUPPLIER_KEY, "named_rows")
    sort_columns = ("named_rows", SUPPLIER_KEY)
    return (
        row_counts.orderBy(*sort_columns)
        .limit(count)
        .withColumns(
            {
                "place": F.row_number().over(Window.orderBy(*sort_columns)),
                "supplier_count": row_counts.select(F.count("*")).scalar(),
            }
        )
    )


def supplier_directory(sales: DataFrame) -> DataFrame:
    """Return each supplier's historical labels, flagging renames and labels shared with another supplier."""
    label_stats = (
        sales.filter(F.col(SUPPLIER_KEY).isNotNull())
        .groupBy(SUPPLIER_KEY, supplier_label().alias("label"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("calc_dt").alias("first_dt"),
            F.max("calc_dt").alias("last_dt"),
        )
    )
    suppliers_per_label = build_skew_safe_lookup(
        label_stats, ["label"], F.count("*").alias("holders")
    )
    return (
        label_stats.join(suppliers_per_label, "label", "left")
        .groupBy(SUPPLIER_KEY)
        .agg(
            F.expr("sort_array(collect_list(label)) AS labels"),
            F.expr("count(label) > 1 AS renamed"),
            F.expr("count_if(holders > 1) > 0 AS shares_label"),
            F.sum("row_count").alias("row_count"),
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
        )
    )


def supplier_monthly_trend(sales: DataFrame) -> DataFrame:
    """Return each supplier's monthly volume, promotion share and growth over the previous calendar month."""
    monthly_sales = (
        sales.filter(F.col(SUPPLIER_KEY).isNotNull())
        .groupBy(SUPPLIER_KEY, F.trunc("calc_dt", "month").alias("month_start"))
        .agg(
            F.count_distinct("art_id").alias("article_count"),
            *exact_sums("qnty", "cp_sum"),
            exact_sum("if(is_promo_from_aum = 1, cp_sum, NULL)").alias("promo_cp_sum"),
        )
    )
    window = Window.partitionBy(SUPPLIER_KEY).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return monthly_sales.withColumn(
        "previous_cp_sum", F.when(is_consecutive, F.lag("cp_sum").over(window))
    ).withColumns(
        {
            "promo_share": safe_divide("promo_cp_sum", "cp_sum"),
            "growth": safe_divide("cp_sum - previous_cp_sum", "previous_cp_sum"),
        }
    )


def supplier_category_share(extract: DataFrame) -> DataFrame:
    """Return each supplier's share and rank by cost per branch and lowest-level product group."""
    market_window = Window.partitionBy("branch_name", "art_grp_lvl_3_name")
    supplier_costs = extract.groupBy(
        "branch_name", "art_grp_lvl_3_name", SUPPLIER_KEY
    ).agg(*exact_sums("cp_sum"))
    with_market_totals = supplier_costs.withColumns(
        {
            "market_cp_sum": F.sum("cp_sum").over(market_window),
            "market_suppliers": F.count("*").over(market_window),
        }
    )
    return with_market_totals.withColumns(
        {
            "share": safe_divide("cp_sum", "market_cp_sum"),
            "place": F.rank().over(market_window.orderBy(F.desc("cp_sum"))),
        }
    )
