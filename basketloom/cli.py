"""Command-line interface: `python -m basketloom <job> ...`. A failed job exits with an error and is safe to rerun."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from basketloom.functions.dates import Days, day_range
from basketloom.operators.inference import Model, Pacing
from basketloom.plans.landing import loads
from basketloom.plans.landing import queries as landing_queries
from basketloom.plans.landing.arrivals import refresh_arrivals
from basketloom.plans.landing.audit import SourceAudit
from basketloom.plans.mart import build, refresh, registry, rollup
from basketloom.plans.mart import queries as mart_queries
from basketloom.plans.mart.orders import schema_checked_orders
from basketloom.plans.models import queries as model_queries
from basketloom.plans.models.forest import ForestSettings
from basketloom.plans.models.study import EXCLUDED_COLUMNS, Study, read_builds_csv
from basketloom.plans.quality import queries as quality_queries
from basketloom.plans.reports import journeys
from basketloom.plans.reports import queries as report_queries
from basketloom.plans.reviews import queries as review_queries
from basketloom.plans.reviews.annotate import Annotator
from basketloom.plans.reviews.inbox import read_folder_items
from basketloom.plans.reviews.profiles import PROFILES
from basketloom.plans.reviews.results import annotate_files
from basketloom.plans.reviews.taxonomy import Taxonomy, read_labelled_folder
from basketloom.plans.suppliers import queries as supplier_queries
from basketloom.plans.suppliers.export import SupplierExport, validate_export_complete
from basketloom.plans.suppliers.extract import extract_from_csv, extract_from_warehouse
from basketloom.session import start_session
from basketloom.sources.endpoints import PROVIDERS, Endpoint
from basketloom.sources.landing import Period
from basketloom.sources.storage import stage
from basketloom.sources.tables import Tables
from basketloom.sources.text_files import TextFolder
from basketloom.sources.warehouse import Warehouse
from basketloom.streaming import upserts
from basketloom.streaming.annotation import ReviewStream
from basketloom.streaming.batches import read_source_stream
from basketloom.streaming.joins import DailyMartStream, OrderEconomicsStream

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], None]

_QUERY_MODULES = (
    landing_queries,
    mart_queries,
    report_queries,
    quality_queries,
    supplier_queries,
    review_queries,
    model_queries,
)
QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
MARTS = {
    "daily": ("daily_mart", build.DAILY),
    "user-launch": ("daily_mart_user_launch", build.USER_LAUNCH),
    "darkstore": ("darkstore_mart", build.DARKSTORE),
}
STREAMED_TABLES = (
    "funnel_activity",
    "event_rollup",
    "registry",
    "order_economics",
    "daily_mart",
)

_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_DATETIME_ARG = {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"}
_OPTIONS = {
    "data": {"help": "folder with a <table>.parquet for each source table"},
    "landed": {
        "help": "folder that the job land fills; the fact tables are then read from there"
    },
    "target": {"help": "folder for what the job stores"},
    "first-day": _DATE_ARG,
    "last-day": _DATE_ARG,
    "run-day": _DATE_ARG,
    "as-of": _DATE_ARG,
    "arrived-from": {**_DATETIME_ARG, "help": "default: where the finished loads end"},
    "arrived-before": _DATETIME_ARG,
    "gap-minutes": {
        "type": float,
        "default": journeys.SESSION_GAP / timedelta(minutes=1),
    },
    "window-hours": {
        "type": float,
        "default": journeys.ATTRIBUTION_WINDOW / timedelta(hours=1),
    },
    "minimum": {
        "type": int,
        "help": "least number of baskets that hold a pair of products",
    },
    "baseline-days": {
        "type": int,
        "help": "days before a promotion to compare it with",
    },
    "cutoff": {**_DATE_ARG, "help": "last order day to include"},
    "today": {**_DATE_ARG, "default": date.today()},
    "lookback": {
        "type": int,
        "default": refresh.LOOKBACK_DAYS,
        "help": "days that a current run rebuilds",
    },
    "whole-history": {
        "action": "store_true",
        "help": "also rebuild the days whose rows show an outdated first order",
    },
    "loaded-since": {
        **_DATE_ARG,
        "help": "merge the orders that arrived on or after this day",
    },
    "mart": {"choices": MARTS, "default": "daily"},
    "month": {"metavar": "YYYYMM"},
    "suppliers": {"type": int, "nargs": "+", "metavar": "ID", "help": "default: all"},
    "csv": {"help": "CSV file or folder to read"},
    "jdbc-url": {
        "help": "SQL database to read, with credentials in WAREHOUSE_USER and WAREHOUSE_PASSWORD"
    },
    "input": {"help": "text, JSON or CSV file of reviews, or a folder of them"},
    "labelled": {"help": "JSON file of hand-labelled reviews, or a folder of them"},
    "provider": {"choices": PROVIDERS, "default": "ollama"},
    "address": {"help": "base URL of the model server, as the executors reach it"},
    "model": {"default": "llama3.2:3b"},
    "profile": {"choices": PROFILES, "default": "advanced"},
    "timeout": {
        "type": float,
        "default": Endpoint.timeout,
        "help": "seconds to wait for one reply",
    },
    "parallel-calls": {
        "type": int,
        "default": 4,
        "help": "most calls to the model at once",
    },
    "ask-again": {
        "action": "store_true",
        "help": "ask again about the reviews that the model never answered",
    },
    "also-csv": {"action": "store_true", "help": "save the labels as CSV too"},
    "depth": {
        "type": int,
        "default": ForestSettings.depth,
        "help": "depth of the forest's trees",
    },
    "leave-out": {
        "nargs": "*",
        "default": EXCLUDED_COLUMNS,
        "metavar": "HEADING",
        "help": "columns that are no features",
    },
    "landing": {
        "help": "folder with a subfolder of arriving Parquet files for each source table"
    },
    "table": {"choices": STREAMED_TABLES},
    "files-per-batch": {"type": int},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
_QUERY_OPTIONS = ("month", "cutoff", "minimum", "baseline-days")
_MODEL_OPTIONS = (
    "provider",
    "model",
    "profile",
    "timeout",
    "parallel-calls",
    "ask-again",
)

_PARSER = argparse.ArgumentParser(prog="basketloom", description=__doc__)
_SUBPARSERS = _PARSER.add_subparsers(required=True, metavar="job")


def main(argv: Sequence[str] | None = None) -> None:
    args = _PARSER.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketloom").setLevel(logging.INFO)
    args.run(start_session(), args)


def _register_job(
    name: str, required: Sequence[str], optional: Sequence[str] = ()
) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        parser = _SUBPARSERS.add_parser(name, help=job.__doc__, description=job.__doc__)
        for option in (*required, *optional):
            parser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
        parser.set_defaults(run=job)
        return job

    return register


@_register_job("land", ["data", "target", "arrived-before"], ["arrived-from"])
def _land(spark: SparkSession, args: Arguments) -> None:
    """Ingest the orders, economics and events from an arrival window into date-partitioned tables."""
    if args.arrived_from:
        loads.land(
            _tables(spark, args),
            args.target,
            Period(args.arrived_from, args.arrived_before),
        )
    else:
        loads.load_pending_arrivals(
            _tables(spark, args), args.target, args.arrived_before
        )


@_register_job("audit-sources", ["data", "target"], ["first-day", "last-day"])
def _audit_sources(spark: SparkSession, args: Arguments) -> None:
    """Validate every fact table file and list those that are unreadable or have an invalid schema."""
    invalid_files_df = SourceAudit.run(
        _tables(spark, args), args.target, _get_date_range(args)
    ).faulty
    if count := invalid_files_df.count():
        invalid_files_df.show(truncate=False)
        raise SystemExit(f"{count} source files are faulty")


@_register_job("mart", ["data", "target"], ["landed", "mart", "first-day", "last-day"])
def _mart(spark: SparkSession, args: Arguments) -> None:
    """Build the registry and one mart for a date range, or for all dates."""
    name, variant = MARTS[args.mart]
    mart = variant.table(spark, f"{args.target}/{name}")
    refresh.load_mart(
        _tables(spark, args),
        _get_mart_store(spark, args).registry,
        mart,
        variant,
        _get_date_range(args),
    )


@_register_job(
    "nightly", ["data", "target", "run-day"], ["landed", "today", "lookback"]
)
def _nightly(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the registry and both marts over the lookback window; for a past run day, rebuild only that day."""
    refresh.nightly_refresh(
        _tables(spark, args),
        _get_mart_store(spark, args),
        args.run_day,
        args.today,
        args.lookback,
    )


@_register_job("refresh-arrivals", ["data", "landed", "target"], ["whole-history"])
def _refresh_arrivals(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the partitions of the registry and both marts made stale by newly landed rows, regardless of age."""
    refresh_arrivals(spark, args.data, args.landed, args.target, args.whole_history)


@_register_job("backfill", ["data", "target", "first-day", "last-day"], ["landed"])
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the registry and both marts for a date range, using activity from the wide event log."""
    refresh.backfill(
        _tables(spark, args),
        _get_mart_store(spark, args),
        args.first_day,
        args.last_day,
    )


@_register_job("registry-bootstrap", ["data", "target"], ["landed", "cutoff"])
def _registry_bootstrap(spark: SparkSession, args: Arguments) -> None:
    """Build the first-order registry from scratch, using all orders up to a cutoff date."""
    registry.bootstrap(
        _get_mart_store(spark, args).registry,
        schema_checked_orders(_tables(spark, args)),
        args.cutoff,
    )


@_register_job(
    "registry-increment", ["data", "target", "first-day", "last-day"], ["landed"]
)
def _registry_increment(spark: SparkSession, args: Arguments) -> None:
    """Append the first orders in a date range to the registry."""
    registry.append_new_keys(
        _get_mart_store(spark, args).registry,
        schema_checked_orders(_tables(spark, args), _get_date_range(args)),
        _get_date_range(args),
    )


@_register_job("registry-repair", ["data", "target", "loaded-since"], ["landed"])
def _registry_repair(spark: SparkSession, args: Arguments) -> None:
    """Merge late-arriving orders of any age into the registry."""
    orders_df = schema_checked_orders(_tables(spark, args))
    registry.merge_orders(
        _get_mart_store(spark, args).registry,
        orders_df.filter(orders_df["loaded_at"] >= args.loaded_since),
    )


@_register_job("rollup", ["data", "target"], ["today"])
def _rollup(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the event rollup for the last 30 days."""
    mart_queries.daily_event_rollup(spark, args.data, args.target, args.today)


@_register_job("sessions", ["data", "target"], ["gap-minutes"])
def _sessions(spark: SparkSession, args: Arguments) -> None:
    """Sessionize app events and save each session's progress through the cart-to-purchase funnel."""
    report_queries.app_sessions(
        spark, args.data, args.target, timedelta(minutes=args.gap_minutes)
    )


@_register_job("attribution", ["data", "target"], ["window-hours"])
def _attribution(spark: SparkSession, args: Arguments) -> None:
    """Attribute each checkout's revenue to the screens where items were added to its cart."""
    report_queries.cart_attribution(
        spark, args.data, args.target, timedelta(hours=args.window_hours)
    )


@_register_job("customer-value", ["data", "target", "as-of"])
def _customer_value(spark: SparkSession, args: Arguments) -> None:
    """Save each customer's lifetime totals and scores as of a given date."""
    report_queries.customer_value(spark, args.data, args.target, args.as_of)


@_register_job(
    "stream", ["table", "landing", "target"], ["data", "today", "files-per-batch"]
)
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a table from the landed files, then stop. The daily mart requires --data."""
    path = f"{args.target}/{args.table}"
    checkpoint = f"{args.target}/checkpoints/{args.table}"

    def read_streams(*names: str) -> list[DataFrame]:
        return [_read_landing_stream(spark, args, name, args.table) for name in names]

    match args.table:
        case "funnel_activity":
            upserts.upsert_funnel_activity(
                *read_streams("app_events"),
                upserts.activity_table(spark, path),
                checkpoint,
            )
        case "event_rollup":
            upserts.upsert_event_rollup(
                *read_streams("app_events"),
                rollup.rollup_table(spark, path),
                checkpoint,
                args.today,
            )
        case "registry":
            upserts.upsert_registry(
                *read_streams("order_facts"),
                registry.registry_table(spark, path),
                checkpoint,
            )
        case "order_economics":
            OrderEconomicsStream(
                *read_streams("order_facts", "order_economics"), args.target
            ).run()
        case "daily_mart":
            streams = read_streams("order_facts", "order_economics", "app_events")
            DailyMartStream(*streams, Tables(spark, args.data), args.target).run()


@_register_job(
    "supplier-report", ["month", "target"], ["suppliers", "data", "csv", "jdbc-url"]
)
def _supplier_report(spark: SparkSession, args: Arguments) -> None:
    """Export a month's sales per supplier from --data, --csv or --jdbc-url, and validate the output files."""
    validate_export_complete(
        SupplierExport(spark, args.target, args.month).publish(
            _read_supplier_extract(spark, args)
        )
    )


@_register_job(
    "supplier-audit", ["month", "target"], ["suppliers", "data", "csv", "jdbc-url"]
)
def _supplier_audit(spark: SparkSession, args: Arguments) -> None:
    """Reconcile a completed supplier export against its source."""
    audit_df = SupplierExport(spark, args.target, args.month).audit(
        _read_supplier_extract(spark, args)
    )
    failed_df = audit_df.filter("outcome <> 'ok'")
    if count := failed_df.count():
        failed_df.show(truncate=False)
        raise SystemExit(f"{count} exports are missing, short or misfiled")


@_register_job(
    "annotate-files",
    ["input", "labelled", "target", "address"],
    [*_MODEL_OPTIONS, "also-csv"],
)
def _annotate_files(spark: SparkSession, args: Arguments) -> None:
    """Label the reviews in text, JSON and CSV files with a language model."""
    items = read_folder_items(TextFolder(spark, args.input))
    annotate_files(items, _annotator(spark, args), args.target, args.also_csv)


@_register_job(
    "annotate-new",
    ["landing", "labelled", "target", "address"],
    [*_MODEL_OPTIONS, "files-per-batch"],
)
def _annotate_new(spark: SparkSession, args: Arguments) -> None:
    """Label the reviews that have landed since the last run, then stop."""
    reviews_df = _read_landing_stream(spark, args, "reviews", "labels")
    ReviewStream(spark, _annotator(spark, args), args.target).run(reviews_df)


@_register_job("win-rate-study", ["csv", "target"], ["depth", "leave-out"])
def _win_rate_study(spark: SparkSession, args: Arguments) -> None:
    """Fit and validate the win-rate models on a CSV file of builds, and save the result tables."""
    Study.run(
        read_builds_csv(spark, args.csv, args.leave_out),
        ForestSettings(depth=args.depth),
    ).save(args.target)


@_register_job("query", ["name", "data"], ["target", *_QUERY_OPTIONS])
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a query by name and show the first rows, or save the result as Parquet in a new directory."""
    query = QUERIES[args.name]
    param_names = (option.replace("-", "_") for option in _QUERY_OPTIONS)
    params = {
        name: vars(args)[name] for name in param_names if vars(args)[name] is not None
    }
    if unknown_params := params.keys() - inspect.signature(query).parameters.keys():
        _PARSER.error(
            f"{args.name} takes no --{unknown_params.pop().replace('_', '-')}"
        )
    result_df = query(spark, args.data, **params)
    if args.target:
        result_df.write.parquet(args.target)
    else:
        result_df.show()


def _get_mart_store(spark: SparkSession, args: Arguments) -> refresh.MartStore:
    return refresh.MartStore.at(spark, args.target)


def _tables(spark: SparkSession, args: Arguments) -> Tables:
    return Tables(spark, args.data, vars(args).get("landed"))


def _read_landing_stream(
    spark: SparkSession, args: Arguments, source: str, output: str
) -> DataFrame:
    checked_files_path = f"{args.target}/checked_files/{output}"
    return read_source_stream(
        spark,
        source,
        f"{args.landing}/{source}",
        args.files_per_batch,
        checked_files_path,
    )


def _get_date_range(args: Arguments) -> Days:
    if (args.first_day is None) != (args.last_day is None):
        _PARSER.error("give both --first-day and --last-day, or neither")
    return None if args.first_day is None else day_range(args.first_day, args.last_day)


def _read_supplier_extract(spark: SparkSession, args: Arguments) -> DataFrame:
    if [args.data, args.csv, args.jdbc_url].count(None) != 2:
        _PARSER.error("give exactly one of --data, --csv and --jdbc-url")
    if args.csv:
        return extract_from_csv(spark, args.csv, args.month, args.suppliers)
    if args.jdbc_url:
        # The export scans the extract several times, so stage it to query the database only once.
        return stage(
            extract_from_warehouse(
                spark, Warehouse(args.jdbc_url), args.month, args.suppliers
            ),
            "sales",
        ).rows
    Tables(spark, args.data).check(*supplier_queries.EXTRACT_SOURCES)
    return supplier_queries.supplier_extract(
        spark, args.data, args.month, args.suppliers
    )


def _annotator(spark: SparkSession, args: Arguments) -> Annotator:
    taxonomy = Taxonomy.learn(read_labelled_folder(TextFolder(spark, args.labelled)))
    endpoint = Endpoint(args.provider, args.address, args.model, args.timeout)
    throttle_config = Pacing(tasks=args.parallel_calls, ask_again=args.ask_again)
    return Annotator(taxonomy, Model(endpoint), PROFILES[args.profile], throttle_config)
