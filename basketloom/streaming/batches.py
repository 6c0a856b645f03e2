"""Read a landing folder in micro-batches and merge each batch into a table exactly once."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.sources.footers import list_files, report_files, inspect_listed_files
from basketloom.sources.key_index import KeyIndex
from basketloom.sources.partitioned_table import PartitionedTable
from basketloom.sources.schemas import SCHEMAS
from basketloom.sources.storage import short_lived_scratch, stage
from basketloom.sources.tables import validate_file_reports, create_small_df

Transform = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[DataFrame, str], None]


def read_source_stream(
    spark: SparkSession,
    table: str,
    folder: str,
    files_per_batch: int | None = None,
    manifest_path: str | None = None,
) -> DataFrame:
    """Read a source table as a stream of the Parquet files that land in `folder`.

    Raises `SchemaMismatchError` if any existing file is truncated or lacks a declared column. Recurring jobs should
    pass a dedicated folder as `manifest_path` so that only new files are opened for validation.
    """
    if manifest_path:
        validate_new_files(spark, table, folder, manifest_path)
    else:
        validate_file_reports(table, report_files(spark, SCHEMAS[table], [folder]))
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def validate_new_files(
    spark: SparkSession, table: str, folder: str, manifest_path: str
) -> int:
    """Validate the files not yet in the manifest, add them to it, and return their count.

    If any file is invalid, `SchemaMismatchError` is raised and none are recorded, so the file can be fixed in place.
    As the stream itself also requires, a valid file must not change once it has landed. Changing the table's declared
    schema causes all files to be revalidated.
    """
    schema = SCHEMAS[table]
    manifest = KeyIndex(
        spark,
        f"{manifest_path}/{table}-{zlib.crc32(schema.encode()):08x}",
        "path string",
        "path",
    )
    landed_files = create_small_df(
        spark, [(file,) for file in list_files(spark, [folder])], "path string"
    )
    new_paths = (
        landed_files.join(manifest.look_up(landed_files), "path", "left_anti")
        .toArrow()["path"]
        .to_pylist()
    )
    with short_lived_scratch(spark):
        reports = inspect_listed_files(spark, schema, new_paths)
        validate_file_reports(table, reports)
        manifest.add(reports.select("path"))
    return len(new_paths)


def run_available(stream: DataFrame, checkpoint: str, handler: BatchHandler) -> None:
    """Call `handler` on each available micro-batch not yet committed to `checkpoint`, then stop.

    Each batch has a unique name that stays the same when it is retried after a failure. Scratch tables created by
    `handler` are deleted when it returns.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_scratch(batch.sparkSession):
            handler(batch, f"{query_id}-{batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )
    writer.foreachBatch(process_batch).start().awaitTermination()


def merge_batch(
    table: PartitionedTable,
    summarise: Transform,
    combine: Transform,
    batch: DataFrame,
    name: str,
) -> None:
    """Merge the batch's summary into the affected partitions using `combine`, unless it is already committed."""
    if table.recover() != name:
        summary = stage(summarise(batch), "batch").rows
        partitions = table.partitions_of(summary)
        table.revise(
            combine(table.read(partitions).unionByName(summary)), partitions, name
        )
        table.tidy(partitions)


def union_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union several streams so that they share one checkpoint. Each must have an `event_date` column."""
    tagged_streams = (
        stream.select(
            F.lit(name).alias("feed"), "event_date", F.struct("*").alias(name)
        )
        for name, stream in streams.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_streams,
    )


def select_feed_rows(batch: DataFrame, name: str) -> DataFrame:
    """Select one feed's rows from a micro-batch of `union_streams`."""
    return batch.filter(F.col("feed") == name).select(f"{name}.*")
