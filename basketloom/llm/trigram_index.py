"""An inverted index from trigrams to documents, built and queried using only DataFrame operations.

Trigrams are taken from the UTF-8 bytes of the lowercased text. A posting list is stored as bitmasks, one per block of
64 consecutive rows. This lets each task pre-aggregate its postings before the shuffle, keeps frequent trigrams from
becoming hot keys, and turns intersection and union into bitwise operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.llm.frames import unique_column_name
from basketloom.llm.trigram_queries import MATCH_ALL, AllOf, Query, trigrams_of
from basketloom.llm.workers import sanitized_text
from basketloom.sources.storage import stage


def build_index(docs: DataFrame) -> DataFrame:
    """Build the index (`trigram`, `block`, `members`) over all texts. Persist it to reuse it across queries.

    Null texts and texts shorter than three bytes have no postings.
    """
    data = F.lower(sanitized_text()).cast("binary").alias("data")
    block, bit = _block_and_bit(docs)
    texts = docs.select(block.alias("block"), bit.alias("bit"), data)
    positions = texts.selectExpr(
        "*", "explode(sequence(1, greatest(length(data) - 2, 1))) AS place"
    )
    postings = positions.groupBy(
        F.expr("substring(data, place, 3) AS trigram"), "block"
    )
    return postings.agg(F.bit_or("bit").alias("members")).filter("length(trigram) = 3")


def mark_candidates(
    docs: DataFrame, index: DataFrame, queries: Sequence[Query], output_col: str
) -> DataFrame:
    """Add `output_col`, an array flagging the queries each row may match. `index` must be built from these rows."""
    query_trigrams = sorted(set().union(*map(trigrams_of, queries)))
    if not query_trigrams:
        return docs.withColumn(output_col, F.array_repeat(F.lit(True), len(queries)))

    def build_mask(query: Query) -> Column:
        if isinstance(query, str):
            return F.coalesce(F.try_element_at("lists", F.lit(query)), F.lit(0))
        combine = Column.bitwiseAND if isinstance(query, AllOf) else Column.bitwiseOR
        return (
            F.lit(-1)
            if query == MATCH_ALL
            else reduce(combine, map(build_mask, query.parts))
        )

    postings = index.filter(
        F.col("trigram").isin([trigram.encode() for trigram in query_trigrams])
    )
    postings_map = F.expr(
        "map_from_entries(collect_list(struct(string(trigram), members))) AS lists"
    )
    block_col = unique_column_name(docs, "block")
    bit_col = unique_column_name(docs, "bit")
    masks = postings.groupBy(F.col("block").alias(block_col)).agg(postings_map)
    masks = masks.select(
        block_col, F.array(*map(build_mask, queries)).alias(output_col)
    )
    selective_indices = [i for i, query in enumerate(queries) if query != MATCH_ALL]
    masks = stage(
        masks.filter(
            reduce(or_, (F.col(output_col)[i] != 0 for i in selective_indices))
        ),
        "candidates",
    )

    def is_candidate(query_index: int) -> Column:
        mask = F.coalesce(F.col(output_col)[query_index], F.lit(0))
        return (
            mask.bitwiseAND(F.col(bit_col)) != 0
            if query_index in selective_indices
            else F.lit(True)
        )

    joined = docs.withColumns(
        dict(zip((block_col, bit_col), _block_and_bit(docs)))
    ).join(masks.rows, block_col, "left")
    return joined.withColumn(
        output_col, F.array(*map(is_candidate, range(len(queries))))
    ).drop(block_col, bit_col)


def _block_and_bit(docs: DataFrame) -> tuple[Column, Column]:
    """Derive each row's block and bit from its file position if read from Parquet, otherwise from its id.

    File positions do not depend on the id distribution. Colliding rows share postings, which only adds false positives.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        row_id = F.shiftleft(F.xxhash64(metadata.file_path), 6).bitwiseXOR(
            metadata.row_index
        )
        docs.select(row_id)
    except AnalysisException:
        row_id = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), row_id.bitwiseAND(63).cast("int")
    )
    return F.shiftright(row_id, 6), bit
