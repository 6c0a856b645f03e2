"""Test quality counts against a pure-Python reference, and line rules on synthetic and labelled documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from basketloom.llm import line_quality, queries
from basketloom.llm.line_quality import (
    LINE_RULES,
    QualityRules,
    assess_quality,
    clean_documents,
)
from tests.llm.corpus import (
    assert_preserves_columns,
    write_data_folder,
    documents,
    make_edge_case_corpus,
    prose,
    split_words,
)
from tests.support import assert_same_rows, data_folder, collect_sorted_rows

FAILING_LINES = {
    "Home | Shop | About us | Contact.": "navigation",
    "Start » Garden » Spades": "navigation",
    "« Previous page": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "Alle Rechte vorbehalten.": "boilerplate",
    "(c) 2021 ООО Пример. Все права защищены.": "boilerplate",
    "Licensed under the Apache License, Version 2.0.": "boilerplate",
    "A heading without an end": "punctuation",
    "Buy$$$ cheap### pills*** now.": "punctuation",
    "BEST!! DEAL!! EVER!!": "punctuation",
}
PASSING_LINES = (
    "",
    "  \t",
    "She said “go home.”\r",
    "It ended. Then the text was cut of",
    "これは文です。それから",
    "The pipe in a | b means that either of the two may follow, while in a | b | c there are three choices to make.",
    "Doctors are licensed under state law.",
    "Her grandmother would use cookies for the crust.",
    "What a wonderful day it has been for all of us!!",
    f"{prose(5, 29)} That is why we changed our privacy policy.",
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def reference_filter_result(text: str | None) -> tuple[bool, str]:
    def violates_rules(line: str) -> bool:
        n_words = len(split_words(line))
        n_separators = len(re.findall(line_quality.MENU_SEPARATOR, line, re.ASCII))
        phrases = re.finditer("|".join(line_quality.BOILERPLATE_PHRASES), line.lower())
        is_boilerplate = sum(len(phrase[0]) for phrase in phrases) >= 0.4 * len(line)
        violations = [
            n_separators >= 2 and n_words - n_separators <= 3 * (n_separators + 1),
            re.fullmatch(
                rf"[\W_]*({'|'.join(line_quality.NAVIGATION_LABELS)})[\W_]*",
                line.lower(),
            ),
            n_words <= 30
            and (
                is_boilerplate
                or re.search("|".join(line_quality.NOTICE_PATTERNS), line.lower())
            ),
            not re.search(
                rf"{line_quality.SENTENCE_END}(\s|$)|[。！？]", line, re.ASCII
            ),
            sum(map(line.count, "#*$%&|<>")) > 0.5 * n_words
            or len(re.findall("[!?]{2,}", line)) > 0.3 * n_words,
        ]
        return any(violations)

    lines = (text or "").split("\n")
    clean_lines = [
        line
        for i, line in enumerate(lines)
        if not split_words(line) or not (violates_rules(line) or line in lines[:i])
    ]
    clean_words, (_, word_chars, *_, base_failed) = split_words(
        "\n".join(clean_lines)
    ), reference_counts(text)
    return not base_failed and len(clean_words) >= 50 and 2 * sum(
        map(len, clean_words)
    ) >= word_chars, "\n".join(clean_lines)


def test_verdicts_and_cleaned_text_match_reference(spark):
    rng = random.Random(1)
    lines = [*FAILING_LINES, *PASSING_LINES, *(prose(seed, 10) for seed in range(15))]
    docs = make_edge_case_corpus(300) + [
        (key, "\n".join(rng.choices(lines, k=rng.randrange(30))))
        for key in range(100, 400)
    ]
    verdicts_df = documents(spark, docs).select(
        "doc_id", assess_quality().alias("verdict")
    )
    expected = [(key, *reference_filter_result(text)) for key, text in docs]
    assert_same_rows(
        verdicts_df.select("doc_id", "verdict.kept", "verdict.clean_text"), expected
    )


def test_counts_match_reference_on_edge_case_documents(spark, tmp_path, no_documents):
    unique_words = [f"w{i}" for i in range(45)]
    boundary_cases = [
        unique_words + unique_words[:15],
        unique_words[:44] + unique_words[:15],
        unique_words + ["a"] * 4,
        unique_words + list("abcde"),
    ]
    texts = [
        "a b c\n\na b c\n \n \na b c\r\nA b c",
        "a b",
        "c a b c",
        "x x x x #<|>*",
        *map(" ".join, boundary_cases),
    ]
    docs = make_edge_case_corpus() + list(enumerate(texts, 100))
    verdicts_df = queries.quality_verdicts(
        spark, write_data_folder(tmp_path, documents=documents(spark, docs))
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert_same_rows(
        verdicts_df.select("doc_id", *metric_columns),
        [(key, *reference_counts(text)) for key, text in docs],
    )
    assert verdicts_df.where("base_failed AND kept").count() == 0
    assert queries.quality_verdicts(spark, no_documents).count() == 0


def test_each_failing_line_is_removed_by_expected_rule(spark):
    expected_rules = {**FAILING_LINES, **dict.fromkeys(PASSING_LINES)}
    verdicts = (
        documents(spark, list(enumerate(expected_rules)))
        .select("text", assess_quality().alias("verdict"))
        .collect()
    )
    for line, verdict in verdicts:
        assert [rule for rule in LINE_RULES if verdict[f"n_{rule}_lines"]] == [
            expected_rules[line]
        ] * bool(expected_rules[line]), line
        assert verdict.clean_text == ("" if expected_rules[line] else line)


def test_cleans_documents_and_drops_those_exceeding_max_lost_share(spark):
    body = prose(1, 150)
    menu = " | ".join(f"entry{i}" for i in range(170))
    noisy_text = "\n".join(
        ["Home | Shop | About", body, "", body.split("\n")[0], "All rights reserved."]
    )
    docs_df = documents(
        spark,
        [(1, noisy_text)] * 2
        + [(None, body), (2, f"{body}\n{menu}"), (3, None), (4, "Hi.")],
    )
    cleaned_df = clean_documents(docs_df)
    assert_preserves_columns(cleaned_df, docs_df)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (None, body),
        (1, f"{body}\n"),
        (1, f"{body}\n"),
    ]
    assert (2, body) in collect_sorted_rows(
        clean_documents(docs_df, QualityRules(max_lost_share=0.9)), "doc_id", "text"
    )


def test_verdicts_agree_with_labels_on_supplied_documents(spark):
    data_dir = data_folder("sf0.1")
    labelled_df = queries.quality_verdicts(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = (
        labelled_df.where("n_words >= 50").toPandas().groupby("quality").kept.mean()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.01
