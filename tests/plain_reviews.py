"""Pure-Python reference implementations of the review jobs, used to verify the Spark jobs."""

from __future__ import annotations

import csv
import io
import json
import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cached_property

from basketloom.functions.text import WHITE_SPACE
from basketloom.plans.reviews.vocabulary import (
    CATEGORY_RULES,
    GENERAL,
    GENERAL_PRAISE,
    SUBCATEGORY_RULES,
)
from tests.support import read_source_rows

INVALID = object()
REJECTED = (None, None, None)


def strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def trimmed(text):
    return (text or "").strip(WHITE_SPACE)


def text_or_none(value):
    return value if isinstance(value, str) else None


def filter_strings(value):
    return (
        [item for item in value if isinstance(item, str)]
        if isinstance(value, list)
        else []
    )


def extract_reply_text(provider, reply):
    if not reply or reply["status"] is None or reply["status"] >= 400:
        return None
    match provider, strict_json(reply["body"]):
        case (
            ("ollama", {"response": str(text)})
            | ("llamafile", {"content": str(text)})
            | ("text_gen_webui", {"results": [{"text": str(text)}, *_]})
            | (
                "lm_studio" | "localai",
                {"choices": [{"message": {"content": str(text)}}, *_]},
            )
        ):
            return trimmed(text) or None
    return None


def extract_answers(review):
    return [
        extract_reply_text(review["provider"], reply)
        for reply in review["replies"] or []
    ]


def parse_answer(answer):
    objects = (strict_json(span) for span in re.findall(r"\{[^{}]*\}", answer or ""))
    parsed = next((value for value in objects if value is not INVALID), None)
    if parsed is None:
        return None
    match {"категория": "", "подкатегория": "", "теги": []} | parsed:
        case {
            "категория": str(category),
            "подкатегория": str(subcategory),
            "теги": list(tags),
        }:
            return (
                trimmed(category),
                trimmed(subcategory),
                [trimmed(tag) for tag in filter_strings(tags)],
            )
    return None


def parse_outer_object(review):
    answer = [*extract_answers(review), None][0] or ""
    parsed = strict_json(answer[answer.find("{") : answer.rfind("}") + 1])
    is_valid = (
        trimmed(review["review"])
        and isinstance(parsed, dict)
        and isinstance(parsed.get("теги", []), list)
    )
    return parsed if is_valid else None


def match_keyword_rules(label, rules):
    return next(
        result
        for result, stems in rules.items()
        if not stems or any(s in label.lower() for s in stems)
    )


def safe_ratio(numerator, denominator):
    return numerator / denominator if denominator else None


class ReferenceReviews:
    """Each public method returns the expected rows for the query of the same name."""

    def __init__(self, data):
        self.files = sorted(
            read_source_rows(data, "review_files"), key=lambda file: file["file_id"]
        )
        self.reviews = sorted(
            read_source_rows(data, "reviews"), key=lambda review: review["review_id"]
        )

    def read_review_lines(self):
        return [
            (file_id, pos, line)
            for file_id, content in self._inbox(
                lambda name: not name.endswith((".json", ".csv"))
            )
            for pos, line in enumerate(
                filter(None, map(trimmed, re.split(r"\r\n|\r|\n", content)))
            )
        ]

    def read_review_json(self):
        """Return the expected rows, with the parsed item in place of its JSON text."""
        rows = []
        for file_id, content in self._inbox(lambda name: name.endswith(".json")):
            root = strict_json(content)
            for pos, item in enumerate(
                root if isinstance(root, list) else [] if root is INVALID else [root]
            ):
                is_record = isinstance(root, list) and isinstance(item, dict)
                review = text_or_none(item.get("отзыв") if is_record else item)
                rows.append((file_id, pos, review, [item] if review is None else None))
        return rows

    def read_review_csv(self):
        rows = []
        for file_id, content in self._inbox(lambda name: name.endswith(".csv")):
            header, *records = list(
                filter(None, csv.reader(io.StringIO(content, newline="")))
            ) or [[]]
            if "review_column" in header:
                idx = header.index("review_column")
                rows += [
                    (file_id, pos, "".join(record[idx : idx + 1]) or None)
                    for pos, record in enumerate(records)
                ]
        return rows

    def labelled_corpus(self):
        return self._corpus

    def review_taxonomy(self):
        return [
            (kind, label, n, rank)
            for kind in ("category", "subcategory", "tag")
            for rank, (label, n) in enumerate(self._known[kind].items(), 1)
        ]

    def category_examples(self):
        rows, example_counts = [], Counter()
        for _, _, review, category, subcategory, tags in self._corpus:
            if (
                review is not None
                and category is not None
                and example_counts[category] < 3
            ):
                example_counts[category] += 1
                example = review[:200] + "..." * (len(review) > 200)
                rows.append(
                    (
                        category,
                        example_counts[category],
                        example,
                        subcategory or "",
                        tags,
                    )
                )
        return rows

    def prompt_label_lists(self):
        categories, subcategories, tags, all_categories = map(
            list, self._known.values()
        )
        labels_by_profile = {
            "advanced": (categories, subcategories[:15], tags[:30]),
            "notebook": (categories[:5], subcategories[:10], sorted(tags)[:20]),
            "basic": (all_categories, subcategories, sorted(tags)),
        }
        return [
            (profile, kind, position, label)
            for profile, label_lists in labels_by_profile.items()
            for kind, labels in zip(("category", "subcategory", "tag"), label_lists)
            for position, label in enumerate(labels, 1)
        ]

    def reply_texts(self):
        return [
            (r["review_id"], attempt, text)
            for r in self.reviews
            for attempt, text in enumerate(extract_answers(r), 1)
        ]

    def parsed_answers(self):
        parsed = (
            (review_id, attempt, parse_answer(text))
            for review_id, attempt, text in self.reply_texts()
        )
        return [
            (review_id, attempt, labels is not None, *(labels or REJECTED))
            for review_id, attempt, labels in parsed
        ]

    def endpoint_reliability(self):
        outcomes = defaultdict(lambda: [0] * 5)
        for review in self.reviews:
            for reply, text in zip(review["replies"] or [], extract_answers(review)):
                status = reply and reply["status"]
                conditions = [
                    status is None,
                    (status or 0) >= 400,
                    text is None,
                    parse_answer(text) is None,
                    True,
                ]
                outcomes[review["provider"]][conditions.index(True)] += 1
        return [
            (provider, sum(counts), *counts, counts[-1] / sum(counts))
            for provider, counts in outcomes.items()
        ]

    def category_repair(self):
        counts = Counter(category for category, _, _ in self._usable)
        return [
            (raw, self._category(raw), raw not in self._known["category"], n)
            for raw, n in counts.items()
        ]

    def subcategory_repair(self):
        counts = Counter(
            (self._category(category), subcategory)
            for category, subcategory, _ in self._usable
        )
        return [
            (category, raw, self._subcategory(raw, category), n)
            for (category, raw), n in counts.items()
        ]

    def tag_matches(self):
        counts = Counter(tag for _, _, tags in self._usable for tag in tags if tag)
        matched = ((raw, self._tag(raw), n) for raw, n in counts.items())
        return [
            (raw, tag, {raw: "exact", None: "none"}.get(tag, "contains"), n)
            for raw, tag, n in matched
        ]

    def batch_inference(self):
        return [
            (r["review_id"], *self._tries(extract_answers(r)))
            for r in self.reviews
            if trimmed(r["review"])
        ]

    def annotate_reviews(self):
        return [
            (r["review_id"], *self._outcome(r["review"], extract_answers(r)))
            for r in self.reviews
        ]

    def annotate_review_files(self):
        answers = {
            review["review"]: extract_answers(review)
            for review in reversed(self.reviews)
        }
        rows = (
            self.read_review_lines() + self.read_review_json() + self.read_review_csv()
        )
        return [
            (file_id, pos, text, *self._outcome(text, answers.get(text, [])))
            for file_id, pos, text, *_ in rows
        ]

    def annotate_reviews_basic(self):
        rows = []
        for review in self.reviews:
            parsed = parse_outer_object(review)
            if parsed is None or any(
                isinstance(parsed.get(key), list | dict)
                for key in ("категория", "подкатегория")
            ):
                continue
            category = self._known_or("any_category", parsed.get("категория"), GENERAL)
            fallback = GENERAL_PRAISE if category == GENERAL else self._top_subcategory
            subcategory = self._known_or(
                "subcategory", parsed.get("подкатегория"), fallback
            )
            rows.append(
                (
                    review["review_id"],
                    review["review"],
                    category,
                    subcategory,
                    self._exact_tags(parsed),
                )
            )
        return rows

    def annotate_reviews_notebook(self):
        rows = []
        for review in self.reviews:
            parsed = parse_outer_object(review)
            if parsed is None or not all(
                isinstance(parsed.get(key, ""), str)
                for key in ("категория", "подкатегория")
            ):
                continue
            labels = {
                key: trimmed(value)
                for key, value in parsed.items()
                if isinstance(value, str)
            }
            category = self._known_or("category", labels.get("категория"), GENERAL)
            subcategory = self._known_or(
                "subcategory", labels.get("подкатегория"), GENERAL_PRAISE
            )
            tags = ", ".join(self._exact_tags(parsed)[:4])
            rows.append(
                (review["review_id"], review["review"], category, subcategory, tags)
            )
        return rows

    def annotation_stats(self):
        labels = [labels for _, labels in self._accepted]
        counts = {
            "category": Counter(row[0] for row in labels),
            "subcategory": Counter(row[1] for row in labels),
            "tag": Counter(tag for row in labels for tag in row[2]),
            "total": Counter({"": len(labels)}),
        }
        return [
            (kind, *entry, rank)
            for kind in counts
            for rank, entry in enumerate(counts[kind].most_common(), 1)
        ]

    def annotation_accuracy(self):
        gold = {
            row[2]: row[3:5] for row in reversed(self._corpus) if row[3] is not None
        }
        pairs = [
            (gold[review["review"]], labels)
            for review, labels in self._accepted
            if review["review"] in gold
        ]
        rows = []
        for category in {side[0] for pair in pairs for side in pair}:
            gold_count, predicted_count = (
                sum(pair[side][0] == category for pair in pairs) for side in (0, 1)
            )
            true_positives = [
                (a[1], b[1]) for a, b in pairs if a[0] == b[0] == category
            ]
            subcategory_matches = sum(
                a == b and a is not None for a, b in true_positives
            )
            rates = (
                safe_ratio(len(true_positives), predicted_count),
                safe_ratio(len(true_positives), gold_count),
            )
            rows.append(
                (
                    category,
                    gold_count,
                    predicted_count,
                    len(true_positives),
                    subcategory_matches,
                    *rates,
                )
            )
        return rows

    def annotation_profile_agreement(self):
        profiles = [
            {review["review_id"]: labels for review, labels in self._accepted},
            {row[0]: row[2:] for row in self.annotate_reviews_basic()},
            {row[0]: row[2:] for row in self.annotate_reviews_notebook()},
        ]
        counts, subcategory_matches = Counter(), Counter()
        for review in self.reviews:
            categories, subcategories, _ = zip(
                *(labels.get(review["review_id"], REJECTED) for labels in profiles)
            )
            counts[categories] += 1
            subcategory_matches[categories] += (
                len(set(subcategories)) == 1 and None not in subcategories
            )
        return [
            (*categories, n, subcategory_matches[categories])
            for categories, n in counts.items()
        ]

    def review_topic_trend(self):
        dated = [
            (review["written_at"].date(), labels)
            for review, labels in self._accepted
            if review["written_at"]
        ]
        topic_counts = Counter(
            (day - timedelta(day.weekday()), *labels[:2]) for day, labels in dated
        )
        weekly_totals = Counter(week for week, _, _ in topic_counts.elements())
        rows = []
        for (week, *topic), n in topic_counts.items():
            previous_count = topic_counts[(week - timedelta(7), *topic)]
            rows.append(
                (
                    week,
                    *topic,
                    n,
                    n / weekly_totals[week],
                    previous_count,
                    n - previous_count,
                )
            )
        return rows

    def _inbox(self, predicate):
        return [
            (f["file_id"], f["content"])
            for f in self.files
            if f["folder"] == "inbox" and predicate(f["file_name"])
        ]

    @cached_property
    def _corpus(self):
        return [
            (file["file_id"], pos)
            + tuple(
                text_or_none(parsed.get(key))
                for key in ("отзыв", "категория", "подкатегория")
            )
            + (filter_strings(parsed.get("теги")),)
            for file in self.files
            if file["folder"] == "labelled"
            for pos, parsed in enumerate(
                map(strict_json, re.findall(r"\{[^}]*\}", file["content"]))
            )
            if parsed is not INVALID
        ]

    @cached_property
    def _known(self):
        labels_by_kind = {
            "category": [row[3] for row in self._corpus if row[2] is not None],
            "subcategory": [row[4] for row in self._corpus],
            "tag": [tag for row in self._corpus for tag in row[5]],
            "any_category": [row[3] for row in self._corpus],
        }
        return {
            kind: dict(
                Counter(label for label in labels if label is not None).most_common()
            )
            for kind, labels in labels_by_kind.items()
        }

    @cached_property
    def _top_subcategory(self):
        return next(iter(self._known["subcategory"]), None)

    @cached_property
    def _usable(self):
        return [row[3:] for row in self.parsed_answers() if row[2]]

    @cached_property
    def _accepted(self):
        return [
            (review, row[3:])
            for review, row in zip(self.reviews, self.annotate_reviews())
            if row[1]
        ]

    def _known_or(self, kind, label, fallback):
        return label if label in self._known[kind] else fallback

    def _exact_tags(self, parsed):
        return [
            tag
            for tag in filter_strings(parsed.get("теги"))
            if tag in self._known["tag"]
        ] or ["общий"]

    def _category(self, raw):
        return self._known_or("category", raw, match_keyword_rules(raw, CATEGORY_RULES))

    def _subcategory(self, raw, category):
        rules = SUBCATEGORY_RULES.get(category, {self._top_subcategory: ()})
        return self._known_or("subcategory", raw, match_keyword_rules(raw, rules))

    def _tag(self, raw):
        text = raw.lower()
        substring_matches = (
            tag
            for tag in self._known["tag"]
            if tag and (tag.lower() in text or text in tag.lower())
        )
        return self._known_or("tag", raw, next(substring_matches, None))

    def _tries(self, answers):
        for attempt, answer in enumerate([*answers, None, None, None][:3], 1):
            if parse_answer(answer):
                return attempt, answer, None
        return 3, None, "no_answer" if answer is None else "unparsable"

    def _outcome(self, text, answers):
        attempts, response, _ = (
            self._tries(answers) if trimmed(text) else (0, None, None)
        )
        if response is None:
            return False, attempts, *REJECTED
        raw_category, raw_subcategory, raw_tags = parse_answer(response)
        category = self._category(raw_category)
        tags = [tag for tag in map(self._tag, filter(None, raw_tags)) if tag][:5]
        sentiment = (
            "позитив"
            if re.search("положительный|отличн|хорош", category.lower())
            else "негатив"
        )
        return (
            True,
            attempts,
            category,
            self._subcategory(raw_subcategory, category),
            tags or [sentiment],
        )
