"""The three labelling profiles, each configuring prompt labels, retries, response parsing and label repair."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.plans.reviews import answers, repair
from basketloom.plans.reviews.taxonomy import (
    ANY_CATEGORY,
    CATEGORY,
    SUBCATEGORY,
    TAG,
    Taxonomy,
)
from basketloom.plans.reviews.vocabulary import GENERAL, GENERAL_PRAISE, GENERAL_TAG


@dataclass(frozen=True)
class LabelListSpec:
    """A prompt's label list for one taxonomy kind, sorted by frequency or alphabetically, with an optional `limit`."""

    kind: str
    limit: int | None = None
    alphabetical: bool = False


@dataclass(frozen=True)
class Profile:
    name: str
    categories: LabelListSpec
    subcategories: LabelListSpec
    tags: LabelListSpec
    read_answer: Callable[[DataFrame], DataFrame]
    other_subcategory: Callable[[Column, Column, Column], Column]
    """Fallback for an unknown subcategory, given the raw value, resolved category and most frequent subcategory."""
    other_category: Callable[[Column], Column] = lambda raw: F.lit(GENERAL)
    """Fallback for an unknown category."""
    tag_mapping: Callable[[DataFrame, Taxonomy], DataFrame] = repair.exact_tags
    default_tag: Callable[[Column], Column] = lambda category: F.lit(GENERAL_TAG)
    max_tags: int | None = None
    tags_asked: tuple[int, int] | None = None
    examples: int = 0
    """Number of few-shot examples per category in the prompt, shown with the category's review count."""
    tries: int = 1
    max_tokens: int = 200
    max_prompt_entries: int = 250_000
    """Building a prompt with more labels or examples than this fails, as it would exceed any context window."""

    @property
    def offers(self) -> dict[str, LabelListSpec]:
        return {
            CATEGORY: self.categories,
            SUBCATEGORY: self.subcategories,
            TAG: self.tags,
        }


ADVANCED = Profile(
    "advanced",
    LabelListSpec(CATEGORY),
    LabelListSpec(SUBCATEGORY, 15),
    LabelListSpec(TAG, 30),
    read_answer=answers.read_first_flat_object,
    other_category=repair.repair_category,
    other_subcategory=repair.repair_subcategory,
    tag_mapping=repair.match_tags,
    default_tag=repair.sentiment_tag,
    max_tags=5,
    tags_asked=(2, 5),
    examples=2,
    tries=3,
    max_tokens=300,
)
BASIC = Profile(
    "basic",
    LabelListSpec(ANY_CATEGORY),
    LabelListSpec(SUBCATEGORY),
    LabelListSpec(TAG, alphabetical=True),
    read_answer=answers.read_outer_object_verbatim,
    other_subcategory=lambda raw, category, most_frequent: F.when(
        category == GENERAL, GENERAL_PRAISE
    ).otherwise(most_frequent),
    tags_asked=(1, 6),
)
NOTEBOOK = Profile(
    "notebook",
    LabelListSpec(CATEGORY, 5),
    LabelListSpec(SUBCATEGORY, 10),
    LabelListSpec(TAG, 20, alphabetical=True),
    read_answer=answers.read_outer_object,
    other_subcategory=lambda raw, category, most_frequent: F.lit(GENERAL_PRAISE),
    max_tags=4,
)
PROFILES = {profile.name: profile for profile in (ADVANCED, BASIC, NOTEBOOK)}
