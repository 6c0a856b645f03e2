"""Streaming jobs match the batch results for out-of-order input, even when a micro-batch is replayed after writing."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from basketloom.crosscheck import load_sql
from basketloom.plans.mart.orders import valid_orders
from basketloom.plans.mart.registry import bootstrap, registry_table
from basketloom.plans.mart.rollup import rollup_table
from basketloom.plans.reviews import queries as review_queries
from basketloom.plans.reviews.annotate import OUTCOME_COLUMNS, Annotator
from basketloom.plans.reviews.recorded import replay_from_row
from basketloom.plans.reviews.taxonomy import Taxonomy
from basketloom.sources.bucketed_table import BucketedTable, BucketPartition
from basketloom.sources.partitioned_table import MAX_WRITES, PartitionedTable
from basketloom.sources.storage import Folder
from basketloom.sources.tables import Tables, create_small_df
from basketloom.streaming import annotation, batches, joins, upserts
from tests.plain_reviews import ReferenceReviews
from tests.rows import august, event, order, make_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    largest_shuffle_read,
    collect_sorted_rows,
    read_source_rows,
    write_tables,
)


class LandingSimulator:
    def __init__(self, spark, folder: Path, monkeypatch):
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch

    def land(self, table_name: str, rows: list[dict]):
        """Write the rows to a new Parquet file in the table's landing folder and return its source stream."""
        folder = self.folder / table_name
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )
        return batches.read_source_stream(
            self.spark, table_name, str(folder), files_per_batch=1
        )

    def deliver(self, data_dir: str, table_names: list[str], run_job) -> None:
        """Run the job on a random half of the rows, fail it before the second half is committed, then restart it."""
        rows_by_table = {name: read_source_rows(data_dir, name) for name in table_names}
        for name in table_names:
            random.Random(5).shuffle(rows_by_table[name])
        run_job(*(self.land(name, rows_by_table[name][::2]) for name in table_names))
        streams = [self.land(name, rows_by_table[name][1::2]) for name in table_names]

        def run_with_failure(stream, checkpoint, process_batch):
            def process_then_fail(batch_df, batch_name):
                process_batch(batch_df, batch_name)
                raise RuntimeError("made-up crash")

            batches.run_available(stream, checkpoint, process_then_fail)

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            for module in (upserts, joins, annotation):
                patch.setattr(module, "run_available", run_with_failure)
            run_job(*streams)
        run_job(*streams)


@pytest.fixture
def landing(spark, tmp_path, monkeypatch) -> LandingSimulator:
    return LandingSimulator(spark, tmp_path / "landing", monkeypatch)


def test_funnel_activity_matches_batch_result(spark, odd_data, tmp_path, landing):
    table = upserts.activity_table(spark, f"{tmp_path}/table")
    checkpoint = f"{tmp_path}/done"
    landing.deliver(
        odd_data,
        ["app_events"],
        lambda events: upserts.upsert_funnel_activity(events, table, checkpoint),
    )
    assert_matches_sql(
        table.read().drop("app_version_ts"), load_sql("funnel_activity"), odd_data
    )


def test_event_rollup_counts_exactly_once_and_expires_old_partitions(
    spark, odd_data, tmp_path, landing
):
    table = rollup_table(spark, f"{tmp_path}/table")

    def run_job(events, today=august(20)):
        upserts.upsert_event_rollup(events, table, f"{tmp_path}/done", today)

    landing.deliver(odd_data, ["app_events"], run_job)
    assert_matches_sql(table.read(), load_sql("daily_event_rollup"), odd_data)
    run_job(landing.land("app_events", []), today=august(21))
    assert min(collect_sorted_rows(table.read(), "event_date")) == (august(4),)


def test_registry_matches_batch_result(spark, odd_data, tmp_path, landing):
    table = registry_table(spark, f"{tmp_path}/table")
    landing.deliver(
        odd_data,
        ["order_facts"],
        lambda df: upserts.upsert_registry(df, table, f"{tmp_path}/done"),
    )
    assert_matches_sql(table.read(), load_sql("first_orders"), odd_data)


def test_order_economics_matches_batch_result(spark, odd_data, tmp_path, landing):
    sources = ["order_facts", "order_economics"]
    landing.deliver(
        odd_data,
        sources,
        lambda *streams: joins.OrderEconomicsStream(*streams, str(tmp_path)).run(),
    )
    table = joins.OrderEconomicsStream(
        *(landing.land(name, []) for name in sources), str(tmp_path)
    ).table
    assert_matches_sql(table.read(), load_sql("orders_with_economics"), odd_data)


def test_daily_mart_matches_batch_result(spark, odd_data, tmp_path, landing):
    def make_job(*streams):
        return joins.DailyMartStream(*streams, Tables(spark, odd_data), str(tmp_path))

    sources = ["order_facts", "order_economics", "app_events"]
    landing.deliver(odd_data, sources, lambda *streams: make_job(*streams).run())
    table = make_job(*(landing.land(name, []) for name in sources)).table
    assert_matches_sql(table.read(), load_sql("daily_mart"), odd_data)


def test_late_first_order_backfills_only_affected_partitions(spark, tmp_path, landing):
    def run_job(orders, events):
        streams = map(
            landing.land,
            ("order_facts", "order_economics", "app_events"),
            (orders, [], events),
        )
        job = joins.DailyMartStream(*streams, make_tables(spark), str(tmp_path))
        job.run()
        return job.table

    table = run_job(
        [order("second", day=5)], [event(day=9), event(user_id="other", day=7)]
    )
    unaffected_files = {
        file for file in list_data_files(table.path) if file.parts[0].endswith("07")
    }
    table = run_job([order("first", day=2)], [])
    corrected_df = table.read().filter("user_id = 'u'")
    assert (
        collect_sorted_rows(corrected_df, "first_order_dt", "first_order_id_arr")
        == [(august(2), ["first"])] * 3
    )
    assert len(unaffected_files) == 1 and unaffected_files <= list_data_files(
        table.path
    )


def test_micro_batch_avoids_full_table_scans_and_cleans_up_scratch_tables(
    spark, tmp_path, landing, monkeypatch
):
    original_read = PartitionedTable.read
    full_scans = []

    def spy_read(table, among=None):
        if among is None:
            full_scans.append(table.path)
        return original_read(table, among)

    original_make_subfolder = Folder.make_subfolder
    scratch_folders = []

    def spy_make_subfolder(folder, purpose, until_exit=False):
        scratch_folders.append(
            path := original_make_subfolder(folder, purpose, until_exit)
        )
        return path

    monkeypatch.setattr(PartitionedTable, "read", spy_read)
    monkeypatch.setattr(Folder, "make_subfolder", spy_make_subfolder)
    for day in (5, 2):
        rows = ([order(f"o{day}", day=day)], [], [event(day=day)])
        streams = map(
            landing.land, ("order_facts", "order_economics", "app_events"), rows
        )
        joins.DailyMartStream(*streams, make_tables(spark), str(tmp_path)).run()
    assert full_scans == []
    assert scratch_folders and not any(
        Folder(spark, path).exists() for path in scratch_folders
    )


def test_micro_batch_select_prunes_unused_columns(spark, tmp_path, landing):
    # The synthetic city name totals 10 MB across all rows but compresses to almost nothing on disk.
    events = landing.land(
        "app_events", [event(user_id=f"u{i % 3}", city="x" * 2000) for i in range(5000)]
    )
    state = joins.FeedState(
        spark, f"{tmp_path}/state", {"events": joins.Feed(events, "user_id")}, 2**20
    )
    users = []

    def collect_users(batch_df, batch_name):
        users.extend(
            collect_sorted_rows(
                batches.select_feed_rows(batch_df, "events")
                .select("user_id")
                .distinct()
            )
        )

    with largest_shuffle_read(spark) as peak_read:
        state.follow(f"{tmp_path}/checkpoint", collect_users)
    assert users == [("u0",), ("u1",), ("u2",)] and peak_read.input_bytes < 2**20


def test_stream_upserts_into_registry_bootstrapped_by_batch_job(
    spark, tmp_path, landing
):
    table = registry_table(spark, f"{tmp_path}/table")
    bootstrap(
        table,
        valid_orders(
            make_tables(spark, order_facts=[order("a", day=3), order("b", "v", 3)])[
                "order_facts"
            ]
        ),
    )
    new_orders = landing.land(
        "order_facts", [order("later", day=4), order("earlier", "v", 2)]
    )
    upserts.upsert_registry(new_orders, table, f"{tmp_path}/done")
    assert collect_sorted_rows(table.read(), "user_id", "first_order_id_arr") == [
        ("u", ["a"]),
        ("v", ["earlier"]),
    ]


def test_state_file_count_stays_bounded_across_batches(spark, tmp_path):
    state = BucketedTable(
        spark, str(tmp_path), "day date, key int, batch string", "day", key="key"
    )
    for batch_id in [*range(20), 19]:
        batch_df = create_small_df(spark, [(august(1), batch_id)], "day date, key int")
        state.append_batch(
            batch_df, [BucketPartition(august(1), 1)], f"batch {batch_id}"
        )
        assert len(list_data_files(tmp_path)) <= MAX_WRITES + 1
    assert_same_rows(
        state.read().select("key"), [(batch_id,) for batch_id in range(20)]
    )


def count_rewritten_buckets(folder: Path, files_before: set[Path]) -> dict[str, int]:
    """Count the buckets whose data files have changed, for each table in the folder."""
    buckets = {
        file.parent
        for file in list_data_files(folder) ^ files_before
        if "key_days" not in file.parts
    }
    return Counter(str(bucket.parent.parent) for bucket in buckets)


def test_late_row_rewrites_one_bucket_of_large_partition_without_data_loss(
    spark, tmp_path, landing
):
    keys = [hashlib.sha256(bytes(i)).hexdigest() for i in range(800)]
    rows_by_table = {
        "order_facts": [order(key, key) for key in keys],
        "order_economics": [
            {"order_id": key, "create_date": august(1), "coupon_name": key}
            for key in keys
        ],
        "app_events": [event(user_id=key) for key in keys],
    }

    def run_job(**new_rows: list[dict]):
        streams = (landing.land(name, new_rows.get(name, [])) for name in rows_by_table)
        job = joins.DailyMartStream(
            *streams, make_tables(spark), f"{tmp_path}/out", bucket_bytes=40_000
        )
        job.run()
        return job.table

    run_job(**rows_by_table)
    late_rows = {
        "order_facts": order("late", keys[1]),
        "order_economics": rows_by_table["order_economics"][2],
    }
    for name, state_tables in zip(
        late_rows,
        (["registry", "state/daily_mart/orders"], ["state/daily_mart/economics"]),
    ):
        files_before = list_data_files(tmp_path / "out")
        table = run_job(**{name: [late_rows[name]]})
        assert count_rewritten_buckets(tmp_path / "out", files_before) == dict.fromkeys(
            ["daily_mart", *state_tables], 1
        )
        rows_by_table[name].append(late_rows[name])
    assert len(table.partitions_of(table.read())) >= 8
    assert_matches_sql(
        table.read(),
        load_sql("daily_mart"),
        write_tables(tmp_path / "all", **rows_by_table),
    )


def test_batch_replay_is_idempotent_after_rebucketing(spark, tmp_path, landing):
    users = [hashlib.sha256(bytes(i % 900)).hexdigest() for i in range(1500)]
    rows_by_table = {
        "app_events": [event(user_id=user) for user in users],
        "order_facts": [order(user) for user in users],
        "order_economics": [
            {"order_id": user, "create_date": august(1)} for user in users[300:1000]
        ],
    }
    data_dir = write_tables(tmp_path / "all", **rows_by_table)
    table = rollup_table(spark, f"{tmp_path}/rollup")

    def run_rollup(events):
        upserts.upsert_event_rollup(
            events, table, f"{tmp_path}/done", august(20), bucket_bytes=45_000
        )

    def make_join_job(*streams):
        return joins.OrderEconomicsStream(*streams, str(tmp_path), bucket_bytes=45_000)

    landing.deliver(data_dir, ["app_events"], run_rollup)
    assert_matches_sql(table.read(), load_sql("daily_event_rollup"), data_dir)
    landing.deliver(
        data_dir,
        ["order_facts", "order_economics"],
        lambda *streams: make_join_job(*streams).run(),
    )
    joined_table = make_join_job(
        landing.land("order_facts", []), landing.land("order_economics", [])
    ).table
    assert_matches_sql(joined_table.read(), load_sql("orders_with_economics"), data_dir)
    assert len(list_data_files(table.path)) > 2 and len(joined_table.stored()) > 2


def test_new_reviews_are_labelled_exactly_once(spark, odd_data, tmp_path, landing):
    taxonomy = Taxonomy.learn(review_queries.labelled_corpus(spark, odd_data))
    annotator = Annotator(
        taxonomy, replay_from_row(), pacing=review_queries.REPLAY_PACING
    )
    job = annotation.ReviewStream(spark, annotator, str(tmp_path))
    landing.deliver(odd_data, ["reviews"], job.run)
    job.run(landing.land("reviews", read_source_rows(odd_data, "reviews")[:30]))

    expected = ReferenceReviews(odd_data).annotate_reviews()
    assert_same_rows(job.labels().select("review_id", *OUTCOME_COLUMNS), expected)
    call_count = sum(
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "responses").rglob("part-*")
    )
    assert call_count == sum(attempts for _, _, attempts, *_ in expected)
