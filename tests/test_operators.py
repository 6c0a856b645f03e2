"""Tests for the generic operators against brute-force results, on both the small-input and distributed code paths."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from basketloom.functions.text import sanitize_filename, strip
from basketloom.operators.components import connected_components
from basketloom.operators.containment import KEY_CHARS, containment_join
from basketloom.operators.ranking import (
    add_row_number,
    quantile_score,
    add_exclusive_prefix_sum,
)
from basketloom.operators.rolling import TrailingCount, rolling_distinct
from basketloom.operators.skew import ListUnion
from basketloom.sources.storage import stage
from basketloom.sources.tables import create_small_df
from tests.rows import august
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("window_rows", [0, 10_000])
@pytest.mark.parametrize("within", [[], ["team"]])
def test_add_row_number(spark, window_rows, within):
    rng = random.Random(1)
    rows = [
        (rng.choice(["big"] * 8 + ["small", None]), rng.randrange(20), key)
        for key in range(3000)
    ]
    staged = stage(
        create_small_df(spark, rows, "team string, score int, key int").repartition(3),
        "test",
    )
    numbered_df = add_row_number(
        staged, [F.desc("score"), "key"], "place", within, window_rows
    )

    def get_partition_key(row):
        return str(row[0]) if within else ""

    partitions = groupby(
        sorted(rows, key=lambda row: (get_partition_key(row), -row[1], row[2])),
        get_partition_key,
    )
    assert_same_rows(
        numbered_df,
        [
            (*row, row_number)
            for _, partition_rows in partitions
            for row_number, row in enumerate(partition_rows, 1)
        ],
    )


def test_connected_components(spark):
    rng = random.Random(2)
    expected_components = [
        [f"{prefix}{i:03}" for i in range(size)]
        for prefix, size in zip("abcd", (300, 200, 40, 2))
    ]
    chain, star, random_graph, pair = expected_components
    edges = [
        *zip(chain, chain[1:]),
        *((star[7], node) for node in star),
        pair,
        pair[::-1],
        ("alone", "alone"),
    ]
    edges += [
        (node, rng.choice(random_graph[:index]))
        for index, node in enumerate(random_graph)
        if index
        for _ in range(2)
    ]

    components_df = connected_components(
        create_small_df(spark, edges, "a string, b string")
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(components_df, "node", "component"):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == expected_components
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_containment_join(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(
        "basketloom.operators.containment.BROADCAST_BYTES", broadcast_bytes
    )
    rng = random.Random(3)
    texts = {"".join(rng.choices("аб%.\n🙂", k=rng.randrange(6))) for _ in range(150)}
    texts |= {
        "x" * (KEY_CHARS + extra_chars) + suffix
        for extra_chars in (-1, 0, 1, 40)
        for suffix in ("", "y")
    }
    df = create_small_df(spark, [(text,) for text in [*texts, None]], "whole string")
    joined_df = containment_join(df, "whole", df.toDF("part"), "part")
    assert_same_rows(
        joined_df,
        [
            (text, substring)
            for text in texts
            for substring in texts
            if substring and substring in text
        ],
    )


def test_rolling_distinct(spark):
    rng = random.Random(4)
    days = [august(day) for day in (1, 2, 3, 5, 8, 9, 20, 22)]
    rows = [
        (rng.choice("xy"), rng.randrange(25), rng.choice(days), rng.random() < 0.3)
        for _ in range(150)
    ]
    df = create_small_df(spark, rows, "team string, member int, day date, paid boolean")
    count_specs = [TrailingCount("all_3d", 3), TrailingCount("paid_7d", 7, only="paid")]

    def count_distinct_members(team, day, window_days, only_paid):
        return len(
            {
                m
                for t, m, d, paid in rows
                if t == team and 0 <= (day - d).days < window_days and paid >= only_paid
            }
        )

    expected = {
        (
            day,
            team,
            count_distinct_members(team, day, 3, False),
            count_distinct_members(team, day, 7, True),
        )
        for team, _, day, _ in rows
    }
    assert_same_rows(
        rolling_distinct(df, "team", "member", "day", count_specs), list(expected)
    )


def test_list_union_counts_each_row_once(spark):
    rows = [
        (1, list("edcbaedcbaz")),
        (1, [None, "y"]),
        (1, list("wxyz")),
        (2, []),
        (2, None),
    ]
    union = ListUnion("items")
    chunks_df = union.cut(create_small_df(spark, rows, "key int, items array<string>"))
    assert collect_sorted_rows(
        chunks_df.groupBy("key").agg(union.result(), F.count_if("first_piece"))
    ) == [
        (1, list("abcdewxyz"), 3),
        (2, [], 2),
    ]


def test_text_functions(spark):
    padded = F.lit(
        "\N{IDEOGRAPHIC SPACE}\t a b\N{ZERO WIDTH SPACE}\N{NO-BREAK SPACE}\n"
    )
    row = (
        spark.range(1)
        .select(strip(padded), sanitize_filename(F.lit("../Объём и Ко, 100%/")))
        .first()
    )
    assert tuple(row) == ("a b\N{ZERO WIDTH SPACE}", "Obem-i-Ko-100")


@pytest.mark.parametrize("window_rows", [0, 10_000])
def test_add_exclusive_prefix_sum(spark, window_rows):
    rng = random.Random(4)
    rows = [
        (rng.choice(["hot"] * 5 + ["cold", None]), position, rng.randrange(-3, 9))
        for position in range(300)
    ]
    staged = stage(
        create_small_df(spark, rows, "team string, place int, amount int").repartition(
            4
        ),
        "test",
    )
    expected = [
        (*row, sum(amount for team, _, amount in rows[: row[1]] if team == row[0]))
        for row in rows
    ]
    assert_same_rows(
        add_exclusive_prefix_sum(
            staged, ["place"], "amount", "total", ["team"], window_rows
        ),
        expected,
    )


@pytest.mark.parametrize("window_rows", [0, 10_000])
def test_quantile_scores_are_exact_and_equal_for_ties(spark, window_rows):
    rng = random.Random(5)
    values = [
        Decimal(10**20 + rng.choice([0, rng.randrange(-99, 99)])) / 1000
        for _ in range(203)
    ]
    staged = stage(
        create_small_df(spark, [(value,) for value in values], "value decimal(38,3)"),
        "test",
    )
    expected = [
        (value, 1 + 5 * sum(other < value for other in values) // 203)
        for value in values
    ]
    assert_same_rows(
        staged.rows.select("value", quantile_score(staged, "value", 5, window_rows)),
        expected,
    )
