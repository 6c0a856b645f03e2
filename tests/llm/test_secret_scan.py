"""Compare the indexed secret scan with a brute-force scan. All credentials here are fake."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketloom.llm import queries
from basketloom.llm.secret_scan import RULES, Rule, find_secrets, redact_secrets
from basketloom.llm.trigram_index import build_index, mark_candidates
from basketloom.llm.trigram_queries import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.llm.corpus import (
    assert_preserves_columns,
    write_data_folder,
    documents,
    make_edge_case_corpus,
    prose,
)
from tests.support import assert_same_rows, collect_sorted_rows

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "MADEUP" * 3
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
OTHER_SECRETS = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "made-up-" * 2,
    "stripe": "sk_live_" + "X" * 20,
    "google": "AIza" + "_" * 35,
    "jwt": "eyJmadeupmadeup.eyJmadeupmadeup.sig",
    "url_login": "://user:madeup@",
}


def matches_query(text: str, query) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(text, part) for part in query.parts
    )


def reference_scan_result(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = (sum(span[3] == kind for span in spans) for kind in REFERENCE_RULES)
    return *counts, sha256(serialized_spans.encode()).hexdigest(), serialized_spans


def test_builds_trigram_queries_for_simple_patterns():
    assert build_trigram_query(r"\bAKIA\w+") == AllOf(frozenset({"aki", "kia"}))
    assert build_trigram_query("(?:one|tw[oO])x*") == AnyOf(frozenset({"one", "two"}))
    assert build_trigram_query("ab?cd") == AnyOf(
        frozenset({"acd", AllOf(frozenset({"abc", "bcd"}))})
    )
    java_only = (r"\p{L}abc", "[a[bc]]def", "(?iu)secret")
    for pattern in (
        "[0-9a-f]{16,}",
        "abc|d",
        "(abc)*",
        "a.c",
        "éèê",
        "(?!abc)x",
        *java_only,
    ):
        assert build_trigram_query(pattern) == MATCH_ALL
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in RULES),
        "x(ab|c+d){2,4}y",
        "a{2}[b-d]{3}(ef)?g",
        "[^a]bcd",
    ],
)
@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True)),
        build_trigram_query(pattern),
    )


def test_index_marks_exactly_the_matching_documents(spark):
    texts = [
        None,
        "",
        "ak",
        "aki",
        "xAKIa",
        "kia aki",
        "PassWord",
        "🙂token",
        *map(prose, range(150)),
    ]
    docs_df = documents(spark, list(enumerate(texts, -70)))
    trigram_queries = [build_trigram_query(rule.pattern) for rule in RULES]
    marked_df = mark_candidates(docs_df, build_index(docs_df), trigram_queries, "marks")
    expected = [
        (text, [matches_query(text or "", query) for query in trigram_queries])
        for text in texts
    ]
    assert_same_rows(marked_df.select("text", "marks"), expected)


def test_stored_rows_with_sparse_ids_share_index_blocks(spark, tmp_path):
    docs_df = documents(
        spark, [(i * 7919**2, f"abc {ACCESS * (i == 70)}") for i in range(200)]
    ).coalesce(1)
    stored_df = queries.read_table(
        spark, write_data_folder(tmp_path, documents=docs_df), "documents"
    ).filter("doc_id > 0")
    index_df = build_index(stored_df)
    assert index_df.select("block").distinct().count() == 4
    marked_df = mark_candidates(
        stored_df, index_df, [build_trigram_query("AKIA")], "marks"
    )
    assert marked_df.columns == [*docs_df.columns, "marks"]
    assert collect_sorted_rows(marked_df.filter("marks[0]"), "doc_id") == [
        (70 * 7919**2,)
    ]


def test_spans_match_reference_on_edge_cases(spark, tmp_path, no_documents):
    rng = random.Random(1)
    fragments = [
        "PassWord",
        "token",
        "api_key",
        "APIKEY",
        "secret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "🙂",
        "İ",
    ]
    fragments += ["AKIA", "Z9Z9Z9Z", "abcdef01", "x" * 11, HEX]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(150)]
    texts += [
        HEX,
        HEX[1:],
        f"token=secret= {'z' * 12}",
        f"token={HEX} token={ACCESS}",
        f"🙂 {HEX}" * 20_000,
    ]
    docs = make_edge_case_corpus() + [
        (i % 100 or None, text) for i, text in enumerate(texts)
    ]
    spans_df = queries.secret_spans(
        spark, write_data_folder(tmp_path, documents=documents(spark, docs))
    )
    assert_same_rows(
        spans_df, [(doc_id, *reference_scan_result(text)) for doc_id, text in docs]
    )
    assert not re.search(
        "Python|Arrow", spans_df._jdf.queryExecution().executedPlan().toString()
    )
    assert queries.secret_spans(spark, no_documents).count() == 0


def test_detects_other_secret_formats_and_supports_custom_rules(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, f"é {secret} z")
            for doc_id, secret in enumerate(OTHER_SECRETS.values())
        ],
    )
    expected = [
        (doc_id, [(kind, 2, 2 + len(secret))])
        for doc_id, (kind, secret) in enumerate(OTHER_SECRETS.items())
    ]
    assert collect_sorted_rows(find_secrets(docs_df), "doc_id", "spans") == expected
    assert collect_sorted_rows(
        find_secrets(docs_df, [Rule("first", "^.")]).select("spans").distinct()
    ) == [([("first", 0, 1)],)]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_by_text = {
        f"🙂 token={HEX}.{HEX} \ufeffé": "🙂 [SECRET] \ufeffé",
        f"{HEX}\ufeff{ACCESS}{HEX}{HEX}": "[SECRET]\ufeff[SECRET]",
        f"{HEX} " * 3000: "[SECRET] " * 3000,
        prose(3): prose(3),
        "": "",
        None: None,
    }
    docs_df = documents(spark, [(None, text) for text in expected_by_text] * 2)
    redacted_df = redact_secrets(docs_df)
    assert_preserves_columns(redacted_df, docs_df)
    assert_same_rows(
        redacted_df.select("text"), [(text,) for text in expected_by_text.values()] * 2
    )
