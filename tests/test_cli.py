"""End-to-end tests that run the jobs through the CLI. The reviews and the model response are synthetic."""

from __future__ import annotations

import json
import shutil

import pyarrow.parquet as pq
import pytest

from basketloom.cli import main
from basketloom.crosscheck import load_sql
from basketloom.plans.mart.refresh import MartStore
from basketloom.plans.mart.rollup import rollup_table
from basketloom.streaming.annotation import ReviewStream
from tests.rows import august, event, order
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    list_data_files,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job: str, **options) -> None:
        options.setdefault("target", tmp_path / "out")
        main(
            [
                job,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )

    return run_job


def test_mart_jobs_write_only_requested_days(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        order_facts=[order(str(day), day=day) for day in (1, 2, 8, 9, 10)],
        app_events_wide=[event(day=day) for day in (4, 5)],
    )
    run("mart", data=data_dir, first_day=august(1), last_day=august(1))
    run("nightly", data=data_dir, run_day=august(10), today=august(11), lookback=2)
    run("backfill", data=data_dir, first_day=august(3), last_day=august(4))
    mart_df = MartStore.at(spark, f"{tmp_path}/out").daily_mart.read()
    assert collect_sorted_rows(mart_df, "event_date", "first_order_dt") == [
        (august(day), august(1)) for day in (1, 4, 9, 10)
    ]


def test_land_then_refresh_and_audit(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", order_facts=[order(str(day), day=day) for day in (8, 9, 10)]
    )
    run("land", data=data_dir, target=tmp_path / "landed", arrived_before=august(10))
    run(
        "nightly",
        data=data_dir,
        landed=tmp_path / "landed",
        run_day=august(10),
        today=august(11),
    )
    assert collect_sorted_rows(
        MartStore.at(spark, f"{tmp_path}/out").daily_mart.read(), "order_arr"
    ) == [(["8"],), (["9"],)]
    run("audit-sources", data=tmp_path / "landed")
    (tmp_path / "landed/order_facts.parquet/created_dt=2025-08-09/made-up").write_text(
        "no Parquet"
    )
    with pytest.raises(SystemExit, match="1 source files are faulty"):
        run("audit-sources", data=tmp_path / "landed")


def test_report_jobs_apply_cli_parameters(spark, run, tmp_path):
    clicks = [event("delivery_itemScreen_toCart_click", day=day) for day in (1, 2)]
    data_dir = write_tables(
        tmp_path / "data",
        order_facts=[order("a", day=3), order("b", day=9)],
        app_events=clicks,
    )
    run("sessions", data=data_dir, gap_minutes=24 * 60)
    run("attribution", data=data_dir, window_hours=24)
    run("customer-value", data=data_dir, as_of=august(8))
    columns = {
        "app_sessions": "checkout_depth",
        "cart_attribution": "listing_clicks",
        "customer_value": "order_count",
    }
    actual = [
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/{name}"), column)
        for name, column in columns.items()
    ]
    assert actual == [[(0,)], [(0,), (1,)], [(1,)]]


def test_registry_jobs(spark, run, odd_data, tmp_path):
    table = MartStore.at(spark, f"{tmp_path}/out").registry
    run("registry-bootstrap", data=odd_data, cutoff="2023-09-30")
    assert_matches_sql(table.read(), load_sql("registry_bootstrap"), odd_data)
    run("registry-increment", data=odd_data, first_day=august(1), last_day=august(19))
    run("registry-repair", data=odd_data, loaded_since="2023-09-30")
    assert_matches_sql(table.read(), load_sql("first_orders"), odd_data)


def test_batch_and_streaming_rollups_match_reference_sql(
    spark, run, odd_data, tmp_path
):
    (tmp_path / "app_events").mkdir()
    shutil.copy(f"{odd_data}/app_events.parquet", tmp_path / "app_events")
    run("rollup", data=odd_data, today=august(20), target=tmp_path / "batch")
    run("stream", table="event_rollup", landing=tmp_path, today=august(20))
    for folder in ("batch", "out/event_rollup"):
        rollup_df = rollup_table(spark, f"{tmp_path}/{folder}").read()
        assert_matches_sql(rollup_df, load_sql("daily_event_rollup"), odd_data)


def test_supplier_audit_fails_on_incomplete_export(run, odd_data):
    run("supplier-report", data=odd_data, month="202507", suppliers=1)
    run("supplier-audit", data=odd_data, month="202507", suppliers=1)
    with pytest.raises(SystemExit, match="exports are missing"):
        run("supplier-audit", data=odd_data, month="202507")


def test_annotate_files_labels_reviews_in_input_folder(spark, run, tmp_path):
    labels = {"категория": "Доставка", "подкатегория": "Опоздание", "теги": ["курьер"]}
    files = {
        "labelled.json": json.dumps([{"отзыв": "Курьер опоздал", **labels}]),
        "inbox/a.txt": "первый\n\nвторой\n",
        "inbox/more files/b.csv": "n,review_column\n1,третий\n",
        "model/api/generate": json.dumps({"response": json.dumps(labels)}),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content, encoding="utf-8")

    # A file URL returns the file's content for every request, so no server is needed.
    model_url = (tmp_path / "model").as_uri()
    run(
        "annotate-files",
        input=tmp_path / "inbox",
        labelled=tmp_path / "labelled.json",
        address=model_url,
    )
    accepted_df = spark.read.json(f"{tmp_path}/out/accepted")
    assert collect_sorted_rows(accepted_df, "file_id", "pos", "отзыв") == [
        (1, 0, "первый"),
        (1, 1, "второй"),
        (2, 0, "третий"),
    ]
    assert collect_sorted_rows(accepted_df.select(*labels).distinct()) == [
        tuple(labels.values())
    ]


def test_annotate_new_processes_each_review_once(spark, run, tmp_path):
    labels = {"категория": "Доставка", "подкатегория": "Опоздание", "теги": ["курьер"]}
    for folder in ("model/api", "landing/reviews"):
        (tmp_path / folder).mkdir(parents=True)
    (tmp_path / "labelled.json").write_text(
        json.dumps([{"отзыв": "Курьер опоздал", **labels}])
    )
    (tmp_path / "model/api/generate").write_text(
        json.dumps({"response": json.dumps(labels)})
    )

    model_url = (tmp_path / "model").as_uri()
    for review_id, text in enumerate(["первый", "второй"]):
        new_reviews = make_arrow_table(
            "reviews", [{"review_id": review_id, "review": text}]
        )
        pq.write_table(new_reviews, tmp_path / f"landing/reviews/{review_id}.parquet")
        run(
            "annotate-new",
            landing=tmp_path / "landing",
            labelled=tmp_path / "labelled.json",
            address=model_url,
        )
    assert collect_sorted_rows(
        ReviewStream(spark, None, f"{tmp_path}/out").labels(), "review_id"
    ) == [(0,), (1,)]


def test_win_rate_study_writes_output_tables(run, tmp_path):
    lines = [
        f'{build_id},"{build_id % 3},{build_id % 4}",1,1,1,{0.1 + build_id % 4 / 5}'
        for build_id in range(30)
    ]
    header = "build_id,glyph_ids,ability_id,character_id,class_id,win_rate"
    (tmp_path / "in.csv").write_text("\n".join([header, *lines]))
    run("win-rate-study", csv=tmp_path / "in.csv", depth=2)
    row_counts = {
        file.parent.name: (tmp_path / file).read_text().count("\n") - 1
        for file in list_data_files(tmp_path)
    }
    assert row_counts == {
        "logit_summary": 4,
        "logit_fit": 1,
        "forest_importances": 4,
        "folds": 5,
    }


def test_named_query_writes_its_result(spark, run, odd_data, tmp_path):
    run("query", name="late_arrivals", data=odd_data)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), load_sql("late_arrivals"), odd_data
    )


def test_query_accepts_only_supported_parameters(spark, run, odd_data, tmp_path):
    run("query", name="supplier_extract", data=odd_data, month="202508")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out").select("month_id").distinct()
    ) == [("202508",)]
    with pytest.raises(SystemExit):
        run("query", name="late_arrivals", data=odd_data, month="202508")
