"""Reader for a folder of text files: one row per small file, and one row per record of a large file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.ranking import add_row_number
from basketloom.sources.framing import Framing
from basketloom.sources.storage import stage
from basketloom.sources.tables import create_empty_df
from basketloom.sources.text_records import FILE_KEY, RECORD_ORDER, read_records

# Files up to this size are read whole by a single task. The threshold affects performance only, never results.
WHOLE_FILE_BYTES = 4 * 2**20

_RECORDS_SCHEMA = "file_id bigint, file_name string, pos bigint, is_first boolean, is_last boolean, text string"


class TextFolder:
    """The UTF-8 files at or below a path. `file_name` is the full path, and `file_id` is assigned in path order.

    A byte-order mark is dropped, and invalid UTF-8 bytes become replacement characters.
    """

    def __init__(
        self, spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
    ):
        self.spark = spark
        self._path = path
        self._whole_file_bytes = whole_file_bytes
        self._files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        listing_df = self._files.selectExpr(
            "path AS file_name", "length AS file_size", f"{FILE_KEY} AS file"
        )
        self._names = stage(
            add_row_number(stage(listing_df, "file-names"), ["file_name"], "file_id"),
            "file-ids",
        ).rows

    def small_files(self) -> DataFrame:
        """Return the `file_id`, `file_name` and `content` of each small file."""
        content = F.regexp_replace(
            F.make_valid_utf8(F.col("content").cast("string")), "\\A\ufeff", ""
        )
        small_df = self._files.filter(
            F.col("length") <= self._whole_file_bytes
        ).withColumnRenamed("path", "file_name")
        return small_df.join(self._names, "file_name").select(
            "file_id", "file_name", content.alias("content")
        )

    def large_files(self, file_filter: Column) -> DataFrame:
        """Return the `file_id` and `file_name` of each large file whose name matches `file_filter`."""
        return self._names.filter(self._is_large(file_filter)).select(
            "file_id", "file_name"
        )

    def records(
        self, file_filter: Column, framing: Framing, text_expr: Column
    ) -> DataFrame:
        """Return `file_id`, `file_name`, `pos`, `is_first`, `is_last` and `text` per record of matching `large_files`.

        `text_expr` transforms a record's raw `text`, or evaluates to null to skip it. `pos` is the zero-based index
        among a file's remaining records, across all of its splits.
        """
        if self.large_files(file_filter).isEmpty():
            return create_empty_df(self.spark, _RECORDS_SCHEMA)
        records_df = read_records(
            self.spark, self._path, framing, self._is_large(file_filter)
        ).withColumn("text", text_expr)
        numbered_df = add_row_number(
            stage(records_df.dropna(subset="text"), "records"),
            RECORD_ORDER,
            "number",
            ["file"],
        )
        joined_df = numbered_df.join(self._names, "file")
        return joined_df.selectExpr(
            "file_id", "file_name", "number - 1 AS pos", "is_first", "is_last", "text"
        )

    def _is_large(self, file_filter: Column) -> Column:
        return file_filter & (F.col("file_size") > self._whole_file_bytes)
