"""Read and write spreadsheet-compatible CSV: UTF-8, a header row, comma delimiters and quotes escaped by doubling.

Spark's defaults differ: they escape with a backslash, trim whitespace on write and end a record at any line feed.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketloom.sources.framing import CSV_RECORDS
from basketloom.sources.text_records import read_records

_DIALECT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that preserves values exactly. Null becomes an empty field and '' a pair of quotes."""
    return df.write.format("csv").options(
        **_DIALECT,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def csv_reader(
    spark: SparkSession, schema: StructType | str, keep_empty_text: bool = False
) -> DataFrameReader:
    """Return a CSV reader that fails if the header or a value's type does not match the schema.

    A quoted empty string is read as null unless `keep_empty_text` is set. Each file is read by a single task, which
    suits the part files written by `csv_writer`. Use `read_csv_dump` for arbitrarily large files.
    """
    reader = spark.read.format("csv").schema(schema)
    return reader.options(
        **_parser_options(keep_empty_text), multiLine=True, enforceSchema=False
    )


def read_csv_dump(
    spark: SparkSession, path: str, schema: str, keep_empty_text: bool = False
) -> DataFrame:
    """Read CSV like `csv_reader`, but split each file across tasks, even if it has multiline fields."""
    return CsvDump(spark, path).rows(
        schema, StructType.fromDDL(schema).names, keep_empty_text
    )


class CsvDump:
    """The CSV files at or under a path, split into records by `read_records`. Each file starts with a header."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        records = read_records(spark, path, CSV_RECORDS)
        self._records = records.select(
            "is_first", F.regexp_replace("text", r"\r?\n\z", "").alias("text")
        )

    def headings(self) -> list[str]:
        """Return the column names from one file's header, or an empty list if there are no files."""
        header = self._records.filter("is_first").first()
        return (
            next(csv.reader(io.StringIO(header.text, newline="")), []) if header else []
        )

    def rows(
        self, schema: str, headers: Sequence[str], keep_empty_text: bool = False
    ) -> DataFrame:
        """Parse the non-blank data records, mapping fields to the schema by position.

        The read fails if a file's header differs from `headers` or a value does not match its type.
        """
        fields = F.from_csv(
            "text",
            ", ".join(f"c{i} string" for i in range(len(headers))),
            _parser_options(True),
        )
        actual_headers = F.array(
            *(F.coalesce(fields[f"c{i}"], F.lit("")) for i in range(len(headers)))
        )
        error_message = F.concat(
            F.lit(f"CSV header does not conform to the schema in {self._path}: "),
            "text",
        )
        is_data = F.when(~F.col("is_first"), True).when(
            actual_headers == F.lit(list(headers)), False
        )
        data_records = self._records.filter(
            is_data.otherwise(F.raise_error(error_message)) & (F.col("text") != "")
        )
        return data_records.select(
            F.inline(
                F.array(F.from_csv("text", schema, _parser_options(keep_empty_text)))
            )
        )


def _parser_options(keep_empty_text: bool) -> dict[str, object]:
    # An unquoted empty field is always null. Setting nullValue to an unused sentinel stops "" from becoming null too.
    return {
        **_DIALECT,
        "mode": "FAILFAST",
        "nullValue": "\0null\0" if keep_empty_text else "",
    }
