"""Validate a table's Parquet files using their footer metadata.

Spark reads missing columns as null and skips zero-byte files, so a job that overwrites stored rows could silently lose
data. Checking footers catches this up front and reads only a few kilobytes per file.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from basketloom.shipping import ship_package
from basketloom.sources.storage import Folder, resolve_filesystem, stage

# Fault types in order of precedence; only the first that applies is reported for a file.
FAULTS = UNREADABLE, MISSING_COLUMN, WRONG_TYPE = (
    "unreadable",
    "missing_column",
    "wrong_type",
)
# Approximate number of files per task. Inputs with at most this many files are validated on the driver.
FILES_PER_TASK = 32

_REPORT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "fault": pa.string(),
        "bad_column": pa.string(),
        "detail": pa.string(),
        "rows": pa.int64(),
    }
)
# A Parquet file starts with these magic bytes and ends with the footer, its 4-byte length and the magic bytes again.
_MARK, _TRAILER_BYTES = b"PAR1", 8

# Takes a file path and a byte count n, and returns the file size and the last n bytes.
TailReader = Callable[[str, int], tuple[int, bytes]]


def report_files(
    spark: SparkSession,
    schema: str,
    paths: Sequence[str],
    files_per_task: int = FILES_PER_TASK,
) -> DataFrame:
    """Return one row per file at or under `paths`: `path`, `fault`, `bad_column`, `detail` and, if valid, `rows`.

    A file is valid if every schema column is present with the declared type or appears in its partition path. Extra
    columns and column order are ignored. Executors read the footers with PyArrow. Unreadable files are retried through
    Spark's file system API, since PyArrow may simply be unable to access that file system.
    """
    return inspect_listed_files(spark, schema, list_files(spark, paths), files_per_task)


def inspect_listed_files(
    spark: SparkSession,
    schema: str,
    files: Sequence[str],
    files_per_task: int = FILES_PER_TASK,
) -> DataFrame:
    """Build the same report as `report_files` for a subset of the files returned by `list_files`."""
    declared = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }

    def inspect_on_driver(files: Sequence[str]) -> DataFrame:
        inspect = partial(
            _inspect_file,
            declared=declared,
            read_tail=lambda file, size: Folder(spark, file).read_tail(size),
        )
        with ThreadPoolExecutor() as pool:
            return spark.createDataFrame(
                pa.Table.from_pylist(list(pool.map(inspect, files)), _REPORT_SCHEMA)
            )

    if len(files) <= files_per_task:
        return inspect_on_driver(files)
    ship_package(spark)
    paths_df = spark.createDataFrame(pa.table({"path": files})).repartition(
        -(-len(files) // files_per_task)
    )
    inspected_df = paths_df.mapInArrow(
        partial(_inspect_batches, declared=declared), from_arrow_schema(_REPORT_SCHEMA)
    )
    reports = stage(inspected_df, "footers").rows
    is_unreadable = reports["fault"].eqNullSafe(UNREADABLE)
    return reports.where(~is_unreadable).union(
        inspect_on_driver([row.path for row in reports.where(is_unreadable).collect()])
    )


def find_schema_errors(
    declared: dict[str, str], actual: dict[str, str]
) -> dict[str, str]:
    """Return `fault`, `bad_column` and `detail` for missing columns or type mismatches, or an empty dict if none."""
    invalid_columns = [
        name for name, data_type in declared.items() if actual.get(name) != data_type
    ]
    if not invalid_columns:
        return {}
    missing = [name for name in invalid_columns if name not in actual]
    detail = "; ".join(
        f"{name} should be {declared[name]} but is {actual.get(name, 'missing')}"
        for name in invalid_columns
    )
    return {
        "fault": MISSING_COLUMN if missing else WRONG_TYPE,
        "bad_column": (missing or invalid_columns)[0],
        "detail": detail,
    }


def list_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """List the files that Spark would scan for `paths`, plus any zero-byte files."""
    input_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
        .inputFiles()
    )
    return [
        unquote(file)
        for file in input_files
        if not file.rpartition("/")[2].startswith("_")
    ]


def _inspect_batches(
    batches: Iterator[pa.RecordBatch], declared: dict[str, str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reports = [
            _inspect_file(file, declared, _read_tail)
            for file in batch["path"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)


def _read_tail(address: str, size: int) -> tuple[int, bytes]:
    filesystem, path = resolve_filesystem(address)
    with filesystem.open_input_file(path) as file:
        return file.size(), file.read_at(
            min(size, file.size()), max(file.size() - size, 0)
        )


def _inspect_file(file: str, declared: dict[str, str], read_tail: TailReader) -> dict:
    try:
        footer = _read_footer(file, read_tail)
        actual = {
            field.name: _to_spark_type_name(field.type)
            for field in footer.schema.to_arrow_schema()
        }
    except (OSError, ValueError, pa.ArrowException, Py4JJavaError) as error:
        return {
            "path": file,
            "fault": UNREADABLE,
            "detail": " ".join(str(error).splitlines()[:2]),
        }
    partition_columns = {
        name: declared[name]
        for name in re.findall(r"/(\w+)=[^/]*(?=/)", file)
        if name in declared
    }
    return {"path": file} | (
        find_schema_errors(declared, actual | partition_columns)
        or {"rows": footer.num_rows}
    )


def _read_footer(file: str, read_tail: TailReader) -> pq.FileMetaData:
    size, trailer = read_tail(file, _TRAILER_BYTES)
    tail_bytes = int.from_bytes(trailer[:4], "little") + _TRAILER_BYTES
    if not trailer.endswith(_MARK) or len(_MARK) + tail_bytes > size:
        raise ValueError("the file does not end in a Parquet footer")
    footer = pq.read_metadata(pa.BufferReader(read_tail(file, tail_bytes)[1]))
    row_groups = map(footer.row_group, range(footer.num_row_groups))
    column_chunks = (
        group.column(i) for group in row_groups for i in range(group.num_columns)
    )
    data_bytes = sum(chunk.total_compressed_size for chunk in column_chunks)
    if len(_MARK) + data_bytes + tail_bytes > size:
        raise ValueError("the file is shorter than its footer says")
    return footer


def _to_spark_type_name(arrow_type: pa.DataType) -> str:
    """Return the Spark type name for an Arrow type.

    Nanosecond timestamps and other unsupported types keep their Arrow name, so they never match a declared type.
    """
    try:
        is_ns_timestamp = pa.types.is_timestamp(arrow_type) and arrow_type.unit == "ns"
        return (
            str(arrow_type)
            if is_ns_timestamp
            else from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
        )
    except TypeError:
        return str(arrow_type)
