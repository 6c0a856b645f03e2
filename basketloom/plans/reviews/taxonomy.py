"""Parse the manually labelled corpus and derive its taxonomy of categories, subcategories and tags."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.json_values import (
    allow_duplicate_keys,
    as_string,
    get_json_path,
    truncate_long_numbers,
    string_elements,
)
from basketloom.functions.text import truncate_text
from basketloom.operators.ranking import add_row_number, top_per_group
from basketloom.operators.skew import build_skew_safe_lookup
from basketloom.plans.reviews.vocabulary import (
    CATEGORY_KEY,
    REVIEW_KEY,
    SUBCATEGORY_KEY,
    TAGS_KEY,
)
from basketloom.sources.framing import CLOSING_BRACES
from basketloom.sources.storage import StagedTable, stage
from basketloom.sources.text_files import TextFolder

CATEGORY = "category"
SUBCATEGORY = "subcategory"
TAG = "tag"
# Categories counted over all corpus rows. CATEGORY counts only the rows that have a review.
ANY_CATEGORY = "any_category"

# The closing brace is optional so that a truncated file's tail is scanned once, not once per opening brace.
_JSON_SPAN_PATTERN = r"\{[^}]*+\}?"


def labelled_corpus(files: DataFrame) -> DataFrame:
    """Parse labelled records from hand-edited JSON files. `file_id` and `pos` define the corpus order.

    These files are often malformed, so each span from a '{' to the next '}' is parsed independently.
    """
    return _parse_labelled_objects(_extract_json_spans(files))


def read_labelled_folder(folder: TextFolder) -> DataFrame:
    """Parse a folder's files like `labelled_corpus`. Large files are read in ranges, never as a single row."""
    span = F.nullif(F.regexp_extract("text", _JSON_SPAN_PATTERN, 0), F.lit(""))
    large_file_spans = folder.records(F.lit(True), CLOSING_BRACES, span).select(
        "file_id", "pos", "text"
    )
    return _parse_labelled_objects(
        _extract_json_spans(folder.small_files()).union(large_file_spans)
    )


def _extract_json_spans(files: DataFrame) -> DataFrame:
    return files.select(
        "file_id",
        F.posexplode(
            F.regexp_extract_all("content", F.lit(_JSON_SPAN_PATTERN), 0)
        ).alias("pos", "span"),
    )


def _parse_labelled_objects(spans: DataFrame) -> DataFrame:
    allow_duplicate_keys(spans.sparkSession)
    # Rebalance to distribute the parsing of a very large file across many tasks.
    rebalanced = spans.hint("rebalance")
    parsed = F.try_parse_json(truncate_long_numbers(F.col("span")))
    objects = rebalanced.withColumn(
        "object", F.explode(F.array_compact(F.array(parsed)))
    )
    return objects.select(
        "file_id",
        "pos",
        as_string(get_json_path("object", REVIEW_KEY)).alias("review"),
        as_string(get_json_path("object", CATEGORY_KEY)).alias("category"),
        as_string(get_json_path("object", SUBCATEGORY_KEY)).alias("subcategory"),
        F.coalesce(string_elements(get_json_path("object", TAGS_KEY)), F.array()).alias(
            "tags"
        ),
    )


def category_examples(
    corpus: DataFrame, count: int = 3, max_chars: int = 200
) -> DataFrame:
    """Return the first `count` reviews of each category in corpus order, truncated for use in a prompt."""
    valid_reviews = corpus.filter("review IS NOT NULL AND category IS NOT NULL")
    return top_per_group(
        valid_reviews, ["category"], ["file_id", "pos"], count, "example_no"
    ).select(
        "category",
        "example_no",
        truncate_text(F.col("review"), max_chars).alias("example"),
        F.expr("coalesce(subcategory, '') AS subcategory"),
        "tags",
    )


def get_manual_labels(corpus: DataFrame) -> DataFrame:
    """Return `hand_category` and `hand_subcategory` per distinct `review`, from its first row with a category."""
    valid_reviews = corpus.filter("review IS NOT NULL AND category IS NOT NULL")
    deduplicated = build_skew_safe_lookup(
        valid_reviews,
        ["review"],
        F.expr("min(struct(file_id, pos, category, subcategory)) AS row"),
    )
    return deduplicated.selectExpr(
        "review", "row.category AS hand_category", "row.subcategory AS hand_subcategory"
    )


@dataclass(frozen=True)
class Taxonomy:
    """A corpus and its labels: `kind`, `label`, the count `n`, and `prominence`.

    `prominence` is a sort key that orders labels by descending frequency, breaking ties by first occurrence.
    """

    corpus: DataFrame
    labels: StagedTable

    @classmethod
    def learn(cls, corpus: DataFrame) -> Taxonomy:
        """Stage the parsed corpus and count its labels. Staging avoids reparsing for examples and manual labels."""
        return cls.count_labels(stage(corpus, "corpus").rows)

    @classmethod
    def count_labels(cls, corpus: DataFrame) -> Taxonomy:
        """Build a taxonomy without staging the corpus, for jobs that read only the labels."""
        labels_by_kind = corpus.selectExpr(
            "file_id",
            "pos",
            f"""explode(map(
                '{CATEGORY}', array(if(review IS NULL, NULL, category)), '{ANY_CATEGORY}', array(category),
                '{SUBCATEGORY}', array(subcategory), '{TAG}', tags)) AS (kind, labels)""",
        )
        label_counts = (
            labels_by_kind.selectExpr(
                "file_id", "pos", "kind", "posexplode(labels) AS (place, label)"
            )
            .filter("label IS NOT NULL")
            .groupBy("kind", "label")
            .agg(
                F.expr("count(*) AS n"),
                F.expr(
                    "struct(-count(*) AS rarity, min(struct(file_id, pos, place)) AS first_seen) AS prominence"
                ),
            )
        )
        return cls(corpus, stage(label_counts, "taxonomy"))

    def known(self, kind: str) -> DataFrame:
        return self.labels.rows.filter(F.col("kind") == kind)

    def most_frequent(self, kind: str) -> Column:
        """Return the most frequent label of a kind as a scalar subquery, which is null if there is none."""
        return self.known(kind).select(F.min_by("label", "prominence")).scalar()

    def ranked(self) -> DataFrame:
        """Return categories, subcategories and tags with their count and their `label_rank` within the kind."""
        ranked_labels = add_row_number(
            self.labels, ["prominence"], "label_rank", within=["kind"]
        )
        return ranked_labels.filter(F.col("kind") != ANY_CATEGORY).selectExpr(
            "kind", "label", "n", "int(label_rank) AS label_rank"
        )
