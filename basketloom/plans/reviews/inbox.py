"""Review ingestion from text, JSON and CSV files.

The input is a `TextFolder` or a DataFrame with `file_id`, `file_name` and `content`. Spark's built-in readers cannot be
used: they do not expose a record's position within its file, and they expect the same schema in every file.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions import large_json
from basketloom.functions.json_values import (
    allow_duplicate_keys,
    as_string,
    get_json_path,
    parse_json_strict,
    split_array,
)
from basketloom.functions.text import strip
from basketloom.plans.reviews.vocabulary import REVIEW_KEY
from basketloom.session import run_concurrently
from basketloom.shipping import ship_package
from basketloom.sources.framing import CSV_RECORDS, JSON_ELEMENTS, LINES
from basketloom.sources.storage import stage, with_row_count
from basketloom.sources.text_files import TextFolder

log = logging.getLogger(__name__)

REVIEW_HEADER = "review_column"

# A CSV field is zero or more quoted segments followed by unquoted text. Possessive quantifiers avoid
# backtracking and stack growth, regardless of field length.
_FIELD = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_BLANK = r"[ \t\r\n]*+"


def is_json() -> Column:
    return F.col("file_name").endswith(".json")


def is_csv() -> Column:
    return F.col("file_name").endswith(".csv")


def is_text() -> Column:
    return ~is_json() & ~is_csv()


def read_lines(files: DataFrame) -> DataFrame:
    """Return `file_id`, `pos` and the stripped `review` for each non-blank line in the text files."""
    return files.filter(is_text()).select(
        "file_id", F.posexplode(_lines()).alias("pos", "review")
    )


def read_items(files: DataFrame, heading: str = REVIEW_HEADER) -> DataFrame:
    """Parse files in a single pass into items with `file_id`, `file_name`, `pos`, `review`, `raw_json` and `problem`.

    - Text: one item per non-blank line, stripped.
    - JSON: one item per array element, or one for the root value if it is not an array. An item that is neither
      a string nor an array element with review text is preserved in `raw_json`.
    - CSV: one item per record, holding the value of the `heading` column, or null if it is empty.
    - Invalid JSON, or CSV without the `heading` column: a single item with the error in `problem`.

    The task that reads a file only splits it into records; parsing is distributed across tasks.
    """
    return _materialize_items(_split_records(files, heading))


def read_folder_items(folder: TextFolder, heading: str = REVIEW_HEADER) -> DataFrame:
    """Parse a folder's files like `read_items`. Large files are read in ranges, never loaded into a single row."""
    splitters = (
        _split_large_text,
        _split_large_json,
        partial(_split_large_csv, heading=heading),
    )
    large_file_dfs = run_concurrently(
        folder.spark, *(partial(splitter, folder) for splitter in splitters)
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return _materialize_items(
        reduce(
            union_by_name, large_file_dfs, _split_records(folder.small_files(), heading)
        )
    )


def load_reviews(items: DataFrame, report_folder: str) -> DataFrame:
    """Return the items from readable files. List unreadable files in `report_folder` and log a warning if any exist."""
    path = f"{report_folder}/unreadable_files"
    skipped, observation = with_row_count(
        items.filter("problem IS NOT NULL").select("file_id", "file_name", "problem")
    )
    skipped.write.mode("overwrite").json(path)
    if observation.get["rows"]:
        log.warning(
            "skipped %d unreadable review files; they are listed in %s",
            observation.get["rows"],
            path,
        )
    return items.filter("problem IS NULL").drop("problem")


def _materialize_items(records: DataFrame) -> DataFrame:
    """Parse raw records and materialize the items. A file with any invalid record yields only a single error item."""
    allow_duplicate_keys(records.sparkSession)
    items = stage(_parse_records(records.hint("rebalance")), "inbox").rows
    unparsed = items.filter("problem = 'invalid_json'")
    parsed = items.filter("NOT problem <=> 'invalid_json'")
    if unparsed.isEmpty():
        return items.drop("is_root")
    ship_package(records.sparkSession)
    reparsed = stage(
        unparsed.mapInArrow(_parse_json_fallback, unparsed.schema), "large-json"
    ).rows
    invalid = (
        reparsed.filter("problem IS NOT NULL")
        .dropDuplicates(["file_id"])
        .withColumn("pos", F.lit(0))
    )
    return (
        parsed.union(reparsed)
        .join(invalid, "file_id", "left_anti")
        .union(invalid)
        .drop("is_root")
    )


def _split_records(files: DataFrame, heading: str) -> DataFrame:
    """Split files into one row per line, CSV record or JSON array element.

    JSON that cannot be split is kept as one record. CSV without the `heading` column yields one null record.
    """
    prepared_files = files.withColumns(
        {
            "elements": F.when(is_json(), split_array(F.col("content"))),
            "column_no": F.when(is_csv(), _column_position(heading)),
        }
    )
    records = (
        F.when(is_text(), _lines())
        .when(F.col("column_no") > 0, _records())
        .otherwise(F.coalesce("elements", F.array(F.when(is_json(), F.col("content")))))
    )
    split_files = prepared_files.select(
        "file_id",
        "file_name",
        "column_no",
        F.isnull("elements").alias("is_root"),
        records.alias("all"),
    )
    return (
        split_files.select("*", F.posexplode_outer("all").alias("pos", "piece"))
        .drop("all")
        .filter("pos IS NOT NULL")
    )


def _split_large_text(folder: TextFolder) -> DataFrame:
    lines = folder.records(is_text(), LINES, F.nullif(strip("text"), F.lit("")))
    return lines.selectExpr("file_id", "file_name", "pos", "text AS piece")


def _split_large_json(folder: TextFolder) -> DataFrame:
    """Split large JSON arrays into elements, removing the separating commas and enclosing brackets.

    A missing bracket yields '', which is invalid JSON. A single-record file holds at most one review and is
    handled like a small file.
    """
    records = folder.records(is_json(), JSON_ELEMENTS, F.col("text"))

    def extract_between(prefix: str, suffix: str) -> Column:
        return F.regexp_extract("text", rf"(?s)\A{prefix}(.*){suffix}\z", 1)

    boundary_element = F.when(
        F.col("is_first"), extract_between(rf"{_BLANK}\[", ",")
    ).when(F.col("is_last"), extract_between("", rf"\]{_BLANK}"))
    is_only_record = F.col("is_first") & F.col("is_last")
    elements = records.filter(~is_only_record).select(
        "file_id",
        "file_name",
        "pos",
        F.lit(False).alias("is_root"),
        boundary_element.otherwise(extract_between("", ",")).alias("piece"),
    )
    single_records = _split_records(
        records.filter(is_only_record).withColumnRenamed("text", "content"),
        REVIEW_HEADER,
    )
    return single_records.unionByName(elements, allowMissingColumns=True)


def _split_large_csv(folder: TextFolder, heading: str) -> DataFrame:
    records = folder.records(
        is_csv(),
        CSV_RECORDS,
        F.nullif(F.regexp_replace("text", r"\r?\n\z", ""), F.lit("")),
    )
    headers = records.filter("pos = 0").select(
        "file_id", _position_in_header(heading, F.col("text")).alias("column_no")
    )
    valid_files = headers.filter("column_no > 0")
    data_rows = records.filter("pos > 0").join(valid_files, "file_id")
    data_rows = data_rows.selectExpr(
        "file_id", "file_name", "column_no", "pos - 1 AS pos", "text AS piece"
    )
    invalid_files = (
        folder.large_files(is_csv())
        .join(valid_files, "file_id", "left_anti")
        .withColumn("pos", F.lit(0))
    )
    return data_rows.unionByName(invalid_files, allowMissingColumns=True)


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse records into items. JSON that needs the fallback parser is kept in `raw_json` and marked 'invalid_json'."""
    is_unsplit_array = F.col("is_root") & F.col("piece").rlike(r"\A\s*+\[")
    parsed = records.withColumn(
        "value",
        F.when(is_json() & ~is_unsplit_array, parse_json_strict(F.col("piece"))),
    )
    json_review = F.coalesce(
        F.when(~F.col("is_root"), get_json_path("value", REVIEW_KEY)), "value"
    )
    review = F.when(is_text(), F.col("piece")).when(
        F.col("column_no") > 0, _review_field(F.col("piece"))
    )
    needs_fallback = is_json() & F.isnull("value")
    is_column_missing = is_csv() & F.isnull("piece")
    return parsed.withColumn("review", review.otherwise(as_string(json_review))).select(
        *("file_id", "file_name", "is_root", "pos", "review"),
        F.when(needs_fallback, F.col("piece"))
        .when(F.isnull("review"), F.to_json("value"))
        .alias("raw_json"),
        F.when(needs_fallback, "invalid_json")
        .when(is_column_missing, "no_review_column")
        .alias("problem"),
    )


def _parse_json_fallback(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for record in batch.to_pylist():
            yield pa.RecordBatch.from_pylist(
                list(_parse_json_record(record)), batch.schema
            )


def _parse_json_record(record: dict) -> Iterator[dict]:
    """Yield the parsed item, one item per element of an unsplit array, or an error item if the JSON is invalid."""
    try:
        value = large_json.parse_shallow(record["raw_json"] or "")
    except ValueError:
        yield record | {"raw_json": None}
        return
    if record["is_root"] and isinstance(value, list):
        for pos, element in enumerate(large_json.elements(record["raw_json"])):
            yield from _parse_json_record(
                record | {"is_root": False, "pos": pos, "raw_json": element}
            )
        return
    text = (
        value.get(REVIEW_KEY)
        if isinstance(value, dict) and not record["is_root"]
        else value
    )
    if isinstance(text, str):
        yield record | {
            "review": text.encode(errors="replace").decode(),
            "raw_json": None,
            "problem": None,
        }
    else:
        yield record | {"raw_json": record["raw_json"].strip(), "problem": None}


def _lines() -> Column:
    return F.array_remove(F.transform(F.split("content", "[\r\n]+"), strip), "")


def _records() -> Column:
    """Return the non-empty CSV records, excluding the header."""
    records = F.array_remove(F.regexp_extract_all("content", F.lit(_RECORD), 1), "")
    return F.filter(records, lambda _, index: index > 0)


def _review_field(record: Column) -> Column:
    field = F.transform(F.slice(_fields(record), F.col("column_no"), 1), _unquote)
    return F.get(F.array_remove(field, ""), 0)


def _column_position(heading: str) -> Column:
    """Return the 1-based position of `heading` in the CSV header, or 0 if it is missing."""
    return _position_in_header(
        heading, F.regexp_extract("content", rf"\A(?:\r?\n)*+{_RECORD}", 1)
    )


def _position_in_header(heading: str, header: Column) -> Column:
    return F.array_position(F.transform(_fields(header), _unquote), heading).cast("int")


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1)


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"|"("?)', "$1")
    return F.when(field.startswith('"'), unquoted).otherwise(field)
