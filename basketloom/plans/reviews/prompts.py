"""Build the label lists and prompt template for a labelling profile."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from basketloom.operators.inference import PromptTemplate
from basketloom.operators.ranking import add_row_number
from basketloom.plans.reviews.profiles import Profile
from basketloom.plans.reviews.taxonomy import (
    CATEGORY,
    SUBCATEGORY,
    TAG,
    Taxonomy,
    category_examples,
)
from basketloom.plans.reviews.vocabulary import CATEGORY_KEY, SUBCATEGORY_KEY, TAGS_KEY
from basketloom.session import run_concurrently
from basketloom.sources.storage import StagedTable


def prompt_labels(taxonomy: Taxonomy, profiles: Sequence[Profile]) -> DataFrame:
    """Return `profile`, `kind`, `place` and `label` for every label in the profiles' prompts."""
    specs_sql = ", ".join(
        f"""struct('{profile.name}' AS profile, '{kind}' AS list, '{spec.kind}' AS source,
                   int({spec.limit or "NULL"}) AS last_place, {spec.alphabetical} AS alphabetical)"""
        for profile in profiles
        for kind, spec in profile.offers.items()
    )
    candidates = taxonomy.labels.rows.selectExpr(
        "*", f"inline(array({specs_sql}))"
    ).filter("kind = source")
    order_by = [F.expr("if(alphabetical, NULL, prominence)"), "label"]
    ranked = add_row_number(
        StagedTable(candidates, taxonomy.labels.count * len(profiles)),
        order_by,
        "place",
        within=["profile", "list"],
    )
    return ranked.filter("last_place IS NULL OR place <= last_place").selectExpr(
        "profile", "list AS kind", "int(place) AS place", "label"
    )


def prompt_template(taxonomy: Taxonomy, profile: Profile) -> PromptTemplate:
    """Build a template with instructions and label lists before the review and the response format after it."""
    labels, examples = run_concurrently(
        taxonomy.corpus.sparkSession,
        lambda: _collect_lists(
            prompt_labels(taxonomy, [profile]).select("kind", "place", "label"), profile
        ),
        lambda: _collect_examples(taxonomy, profile),
    )
    lines = ["Разметь отзыв покупателя о сервисе доставки продуктов.", "", "Категории:"]
    for category in labels[CATEGORY]:
        example_rows = examples[category]
        lines.append(
            f"- {category} (размечено отзывов: {example_rows[0].n})"
            if example_rows
            else f"- {category}"
        )
        lines += [f"  Пример: {row.example}" for row in example_rows]
    lines += [
        "",
        "Подкатегории:",
        *(f"- {subcategory}" for subcategory in labels[SUBCATEGORY]),
    ]
    lines += ["", f"Теги: {', '.join(labels[TAG])}", "", "Текст отзыва:", ""]

    tag_count_text = (
        "от {} до {} тегов".format(*profile.tags_asked)
        if profile.tags_asked
        else "несколько тегов"
    )
    response_format = f'{{"{CATEGORY_KEY}": "...", "{SUBCATEGORY_KEY}": "...", "{TAGS_KEY}": ["...", "..."]}}'
    instruction = f"Выбери из списков выше одну категорию, одну подкатегорию и {tag_count_text}. Верни только JSON:"
    return PromptTemplate("\n".join(lines), f"\n\n{instruction}\n{response_format}")


def _collect_examples(taxonomy: Taxonomy, profile: Profile) -> dict[str, list[Row]]:
    """Collect the first examples of each category, each with the category's review count `n`."""
    if not profile.examples:
        return defaultdict(list)
    counts = taxonomy.known(CATEGORY).selectExpr("label AS category", "n")
    examples = category_examples(taxonomy.corpus, profile.examples).join(
        counts, "category"
    )
    return _collect_lists(
        examples.selectExpr("category", "example_no", "struct(example, n)"), profile
    )


def _collect_lists(entries: DataFrame, profile: Profile) -> dict[str, list]:
    """Collect (list name, position, value) rows into lists keyed by name and ordered by position."""
    rows = entries.limit(profile.max_prompt_entries + 1).collect()
    if len(rows) > profile.max_prompt_entries:
        raise ValueError(
            f"the prompt would list over {profile.max_prompt_entries} entries; use a profile with limits"
        )
    values_by_name = defaultdict(list)
    for name, _, value in sorted(rows):
        values_by_name[name].append(value)
    return values_by_name
