"""Group WARC records into captures using their `WARC-Concurrent-To` links.

Link direction varies by crawler: a request may reference its response or vice versa, and metadata may reference
either. Links are therefore treated as undirected edges, and each record is assigned to the nearest linked response.
The records of a capture may span multiple files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.llm.frames import salted_left_join
from basketloom.operators.skew import build_skew_safe_lookup
from basketloom.sources.storage import stage

# Record types that contain or reference the fetched content.
RESPONSE_TYPES = ("response", "revisit", "resource")
# Captures with more records than this are split across multiple rows.
RECORDS_PER_PART = 256


def assemble_captures(
    records: DataFrame, max_links: int = 2, part_records: int = RECORDS_PER_PART
) -> DataFrame:
    """Return one row per capture: `capture_id`, `part`, `response`, and arrays of `requests`, `metadata` and `others`.

    Requires `record_id`, `record_type` and `concurrent_to`. All input columns are nested in the output, so drop the
    payload first if it is not needed. Records are deduplicated by id; those with a null id are all kept.

    Each record is assigned to the nearest response, revisit or resource within `max_links` hops, with ties broken by
    the smallest id. Paths may pass through missing records. An unmatched record becomes its own capture with a null
    `response`. `part` is 0 unless a capture has more than `part_records` records, in which case it is split across
    rows with the response in part 0. Responses, which make up most of an archive, are shuffled only once.
    """
    key = F.coalesce(
        "record_id", F.concat(F.lit("unnamed:"), F.monotonically_increasing_id())
    )
    staged_records = stage(
        records.select(key.alias("id"), F.struct("*").alias("record")), "records"
    ).rows
    is_response = F.coalesce(
        F.col("record.record_type").isin(*RESPONSE_TYPES), F.lit(False)
    )

    responses = staged_records.filter(is_response).selectExpr(
        "id AS capture_id", "0 AS part", "record AS response"
    )
    related_records = stage(
        _link_related_records(staged_records, is_response, max_links), "companions"
    ).rows
    part_counts = related_records.groupBy("capture_id").agg(
        F.ceil(F.count("*") / part_records).alias("parts")
    )
    bucketed_records = related_records.join(
        stage(part_counts.filter("parts > 1"), "crowded").rows, "capture_id", "left"
    ).selectExpr(
        "capture_id",
        "int(pmod(xxhash64(id), nvl(parts, 1))) AS part",
        "struct(id, record) AS companion",
    )

    def filter_by_type(*types: str, include: bool = True) -> Column:
        return F.filter(
            "records",
            lambda record: F.coalesce(record.record_type, F.lit("")).isin(*types)
            == include,
        )

    sorted_by_id = "array_sort(collect_list(companion), (a, b) -> if(a.id < b.id, -1, int(a.id > b.id)))"
    captures = responses.unionByName(
        bucketed_records, allowMissingColumns=True
    ).groupBy("capture_id", "part")
    return captures.agg(
        F.any_value("response", True).alias("response"),
        F.expr(f"{sorted_by_id}.record AS records"),
    ).select(
        "capture_id",
        "part",
        "response",
        filter_by_type("request").alias("requests"),
        filter_by_type("metadata").alias("metadata"),
        filter_by_type("request", "metadata", include=False).alias("others"),
    )


def resolve_revisits(responses: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct to each revisit, holding `columns` from the response with the same `payload_digest`.

    If multiple responses match, the one that sorts last by `columns` is used. `original` is null for rows whose
    `record_type` is not `revisit`, and for revisits with no matching response in the input.
    """
    staged = stage(responses.drop("original"), "answers")
    is_revisit = F.col("record_type") == "revisit"
    original = F.max(
        F.when(F.col("record_type") == "response", F.struct(*columns))
    ).alias("original")
    originals = staged.rows.groupBy(F.col("payload_digest").alias("digest")).agg(
        original, F.count("*").alias("uses")
    )
    duplicate_digests = stage(originals.filter("uses > 1"), "originals").rows
    keyed = staged.rows.select(
        F.col("payload_digest").alias("digest"), F.struct("*").alias("answer")
    )
    salt_key = F.struct(*(F.col("answer")[column] for column in columns))
    joined = salted_left_join(
        keyed, duplicate_digests, "digest", salt_key, staged.count
    ).select("answer.*", "original")
    return joined.withColumn("original", F.when(is_revisit, F.col("original")))


def _link_related_records(
    records: DataFrame, is_response: Column, max_links: int
) -> DataFrame:
    """Return `id`, `capture_id` and `record` for each distinct non-response record."""
    references = records.select("id", F.explode("record.concurrent_to").alias("other"))
    edges = references.selectExpr(
        "inline(array(struct(id AS near, other AS far), struct(other AS near, id AS far)))"
    )

    frontier = records.filter(is_response).selectExpr("id", "id AS capture_id")
    candidates = records.filter(~is_response).selectExpr(
        "id", "id AS capture_id", f"{max_links + 1} AS distance", "record"
    )
    for distance in range(1, max_links + 1):
        neighbours = edges.join(
            frontier.withColumnRenamed("id", "near"), "near"
        ).selectExpr("far AS id", "capture_id")
        frontier = build_skew_safe_lookup(
            neighbours, ["id"], F.min("capture_id").alias("capture_id")
        )
        candidates = candidates.unionByName(
            frontier.withColumn("distance", F.lit(distance)), allowMissingColumns=True
        )
    nearest_capture = F.expr(
        "min(struct(distance, capture_id)).capture_id AS capture_id"
    )
    return (
        candidates.groupBy("id")
        .agg(nearest_capture, F.any_value("record", True).alias("record"))
        .filter("record IS NOT NULL")
    )
