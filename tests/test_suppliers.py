from __future__ import annotations

import csv
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from basketloom.plans.suppliers import extract, queries
from basketloom.plans.suppliers.export import (
    IncompleteExportError,
    SupplierExport,
    validate_export_complete,
)
from basketloom.plans.suppliers.summaries import PivotLayout, supplier_summary
from basketloom.sources.csv_files import csv_writer
from tests.support import assert_same_rows, list_data_files, collect_sorted_rows

MONTH = "202507"


@pytest.fixture
def rows(spark, odd_data):
    return queries.supplier_extract(spark, odd_data)


def records(path: Path) -> list[list[str]]:
    with path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file))


def collect_with_empty_as_null(df) -> list[tuple]:
    return [
        tuple(None if value == "" else value for value in row) for row in df.collect()
    ]


def test_export_writes_data_and_summary_to_sanitized_folder_per_supplier(
    spark, rows, tmp_path
):
    export = SupplierExport(spark, str(tmp_path / "root"), MONTH)
    reconciliation_rows = export.publish(rows).collect()
    assert all(row.matches for row in reconciliation_rows)
    assert_same_rows(
        export.read_data().drop("owner_id"), collect_with_empty_as_null(rows)
    )

    files = list_data_files(tmp_path)
    assert {(*file.parts[:2], len(file.parts)) for file in files} == {
        ("root", "month=202507", 5)
    }
    assert len({file.parent for file in files}) == 2 * len(reconciliation_rows)
    for file in files:
        header, *csv_rows = records(tmp_path / file)
        is_data = file.parent.name == "sheet=data"
        assert header == (
            list(extract.COLUMN_HEADERS.values())
            if is_data
            else supplier_summary(rows).columns
        )
        assert {row[13 if is_data else 0] for row in csv_rows} == {
            file.parts[2].rpartition("_")[2]
        }


def test_reconciliation_fails_when_rows_are_dropped_on_write(spark, rows, tmp_path):
    class RowDroppingExport(SupplierExport):
        def write_data(self, df):
            super().write_data(df.filter("cntr_kis_id <> 2 OR is_promo_from_aum = 1"))

    with pytest.raises(IncompleteExportError, match="1 suppliers, such as 2"):
        validate_export_complete(
            RowDroppingExport(spark, str(tmp_path), MONTH).publish(rows)
        )


def test_rerun_overwrites_only_its_month_partition(spark, odd_data, tmp_path):
    for month, suppliers in [("202508", [1]), (MONTH, [1, 2]), (MONTH, [2])]:
        queries.supplier_report(spark, odd_data, str(tmp_path), month, suppliers)
    assert {
        (file.parts[0], file.parts[1][-2:]) for file in list_data_files(tmp_path)
    } == {
        ("month=202508", "_1"),
        ("month=202507", "_2"),
    }


def test_audit_detects_missing_empty_and_wrong_supplier_files(
    spark, odd_data, tmp_path
):
    export = SupplierExport(spark, str(tmp_path), MONTH)
    export.publish(queries.supplier_extract(spark, odd_data, suppliers=[1, 2, 10]))
    (first,), (second,), (third,) = (
        list(tmp_path.glob(f"*/*_{key}/sheet=data/part-*")) for key in (1, 2, 10)
    )
    for file, content in [
        (second, first.read_bytes()),
        (third, first.read_bytes().partition(b"\n")[0]),
    ]:
        file.unlink()
        file.with_name("edited.csv").write_bytes(content)

    audit_df = export.audit(
        queries.supplier_extract(spark, odd_data, suppliers=[1, 2, 10, -3])
    )
    row_count = len(records(first)) - 1
    assert collect_sorted_rows(
        audit_df, "place", "cntr_kis_id", "control_value", "outcome"
    ) == [
        (1, 1, row_count, "ok"),
        (2, 2, row_count, "foreign"),
        (3, 10, 0, "mismatch"),
        (4, -3, None, "missing"),
    ]


def test_audit_reports_all_suppliers_missing_when_export_does_not_exist(
    spark, rows, tmp_path
):
    audit_df = SupplierExport(spark, str(tmp_path), MONTH).audit(rows)
    assert collect_sorted_rows(audit_df.select("outcome").distinct()) == [("missing",)]


def test_csv_dump_round_trips_and_header_is_validated(spark, rows, tmp_path):
    csv_writer(rows.withColumnsRenamed(extract.COLUMN_HEADERS)).save(f"{tmp_path}/good")
    assert_same_rows(
        extract.extract_from_csv(spark, f"{tmp_path}/good", MONTH),
        collect_with_empty_as_null(rows),
    )
    csv_writer(rows).save(f"{tmp_path}/bad")
    with pytest.raises(Exception, match="CSV header does not conform"):
        extract.extract_from_csv(spark, f"{tmp_path}/bad", MONTH)


def test_summary_supports_custom_pivot_layout(rows):
    layout = PivotLayout(
        "frmt_dc",
        "format",
        "branch_name",
        {"Уфа": "ufa"},
        measure="cp_sum_wo_nds",
        prefix="net",
    )
    totals_df = supplier_summary(rows, layout).filter("is_total")
    assert totals_df.columns[2:6] == ["format", "net_ufa", "net_other", "net_total"]
    expected_df = rows.filter("branch_name = 'Уфа'").agg(F.sum("cp_sum_wo_nds"))
    assert collect_sorted_rows(totals_df.agg(F.sum("net_ufa"))) == collect_sorted_rows(
        expected_df
    )
