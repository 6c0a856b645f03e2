"""Review annotation: build the prompt, run inference, and resolve the responses against the taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.text import has_text
from basketloom.operators.inference import Model, Pacing, InferenceTask, batch_infer
from basketloom.plans.reviews.profiles import ADVANCED, Profile
from basketloom.plans.reviews.prompts import prompt_template
from basketloom.plans.reviews.repair import with_repaired_label
from basketloom.plans.reviews.taxonomy import SUBCATEGORY, Taxonomy

OUTCOME_COLUMNS = ("accepted", "attempts", "category", "subcategory", "tags")


class Annotator:
    """Labels reviews using a given model and profile. The prompt template is built once, at initialization."""

    def __init__(
        self,
        taxonomy: Taxonomy,
        model: Model,
        profile: Profile = ADVANCED,
        pacing: Pacing = Pacing(),
    ):
        self.taxonomy = taxonomy
        self.model = model
        self.profile = profile
        self.pacing = pacing
        template = prompt_template(taxonomy, profile)
        self._question = InferenceTask(
            "review",
            profile.read_answer,
            template,
            tries=profile.tries,
            max_tokens=profile.max_tokens,
        )

    def ask(self, reviews: DataFrame, cache_path: str) -> DataFrame:
        """Run `batch_infer` on non-blank reviews. Responses are cached under `cache_path`, keyed by `review_id`."""
        non_blank_reviews = reviews.filter(has_text("review"))
        return batch_infer(
            non_blank_reviews,
            "review_id",
            self._question,
            self.model,
            cache_path,
            self.pacing,
        )

    def label(self, reviews: DataFrame, cache_path: str) -> DataFrame:
        """Return all reviews with `OUTCOME_COLUMNS`. Rejected reviews have null labels and a reason in `failure`."""
        responses = self.ask(reviews, cache_path).drop("response")
        accepted = self._settle(responses.filter("parsed IS NOT NULL"))
        shared_cols = [
            column for column in reviews.columns if column in responses.columns
        ]
        blank_reviews = reviews.filter(~has_text("review")).selectExpr(
            *shared_cols, "0 AS attempts", "'blank' AS failure"
        )
        rejected = responses.filter("parsed IS NULL").unionByName(
            blank_reviews, allowMissingColumns=True
        )
        all_reviews = accepted.unionByName(rejected, allowMissingColumns=True)
        return all_reviews.withColumn("accepted", F.col("failure").isNull()).drop(
            "parsed"
        )

    def _settle(self, responses: DataFrame) -> DataFrame:
        resolved = resolve_labels(
            resolve_tags(responses, self.taxonomy, self.profile),
            self.taxonomy,
            self.profile,
        )
        return resolved.withColumn(
            "tags",
            F.coalesce("tags", F.array(self.profile.default_tag(F.col("category")))),
        )


def resolve_labels(
    responses: DataFrame, taxonomy: Taxonomy, profile: Profile
) -> DataFrame:
    """Add `category` and `subcategory` from `parsed`, with flags indicating whether each was repaired."""
    raw_category = F.col("parsed.category")
    raw_subcategory = F.col("parsed.subcategory")
    categories = taxonomy.known(profile.categories.kind)
    fallback_category = profile.other_category(raw_category)
    df = with_repaired_label(
        responses, raw_category, categories, fallback_category, "category"
    )
    fallback_subcategory = profile.other_subcategory(
        raw_subcategory, F.col("category"), taxonomy.most_frequent(SUBCATEGORY)
    )
    return with_repaired_label(
        df,
        raw_subcategory,
        taxonomy.known(SUBCATEGORY),
        fallback_subcategory,
        "subcategory",
    )


def resolve_tags(
    responses: DataFrame, taxonomy: Taxonomy, profile: Profile
) -> DataFrame:
    """Add `tags`: up to `profile.max_tags` taxonomy matches, preserving order and duplicates, or null if none match."""
    raw_tags = responses.selectExpr(
        "review_id", "posexplode(parsed.tags) AS (place, raw_tag)"
    )
    ordered_tags = F.expr("sort_array(collect_list(struct(place, tag))).tag")
    capped_tags = (
        ordered_tags
        if profile.max_tags is None
        else F.slice(ordered_tags, 1, profile.max_tags)
    )
    matched_tags = raw_tags.join(profile.tag_mapping(raw_tags, taxonomy), "raw_tag")
    return responses.join(
        matched_tags.groupBy("review_id").agg(capped_tags.alias("tags")),
        "review_id",
        "left",
    )
