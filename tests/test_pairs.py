"""Test pair counts and product lift against a brute-force count of all pairs in each basket."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from basketloom.operators.pairs import frequent_pairs
from basketloom.operators.ranking import fraction_sort_key
from basketloom.plans.reports import queries
from basketloom.sources.tables import create_small_df
from tests.rows import order
from tests.support import (
    assert_same_rows,
    largest_shuffle_read,
    collect_sorted_rows,
    write_tables,
)


def make_basket_items_df(spark, baskets: list):
    return create_small_df(
        spark,
        [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
        "basket int, item int",
    )


def brute_force_pairs(baskets: list, min_support: int) -> list[tuple]:
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    return [
        (*pair, count, *map(item_counts.get, pair))
        for pair, count in pair_counts.items()
        if count >= min_support
    ]


@pytest.mark.parametrize("minimum, block_items", [(1, 3), (3, 7), (3, 1000), (70, 2)])
def test_pair_counts_are_independent_of_block_size_and_large_basket_handling(
    spark, minimum, block_items
):
    rng = random.Random(minimum)
    sizes = [*rng.choices([0, 1, 2, 3, 5, 9], k=250), 40, 40, 90, 300, 300]
    weights = [1 / (1 + item) ** 1.3 for item in range(80)]
    baskets = [set(rng.choices(range(80), weights, k=2 * size)) for size in sizes]
    expected = brute_force_pairs(baskets, minimum)
    assert expected
    assert_same_rows(
        frequent_pairs(make_basket_items_df(spark, baskets), minimum, block_items),
        expected,
    )


def test_full_catalogue_baskets_are_counted_without_pair_explosion(spark):
    baskets = [
        range(30_000),
        range(30_000),
        *((item, item + 1) for item in range(0, 30_000, 2)),
    ]
    with largest_shuffle_read(spark) as max_shuffle:
        pairs_df = frequent_pairs(make_basket_items_df(spark, baskets), 3)
        actual = collect_sorted_rows(
            pairs_df.groupBy(F.expr("item ^ partner"), "together").count()
        )
    assert actual == [(1, 3, 30_000)] and max_shuffle.rows < 100_000


def test_large_basket_pair_generation_is_distributed_across_tasks(spark):
    with largest_shuffle_read(spark) as max_shuffle:
        actual = collect_sorted_rows(
            frequent_pairs(make_basket_items_df(spark, [range(3000)] * 2), 2, 128)
            .groupBy("together")
            .count()
        )
    assert actual == [(2, 3000 * 2999)] and max_shuffle.written < 3000 * 2999 / 2 / 4


def test_fraction_sort_key_is_exact_beyond_double_precision_and_preserves_ties(spark):
    max_denominator = 10**15
    fractions = [
        (max_denominator - 1, max_denominator),
        (max_denominator - 2, max_denominator - 1),
        (1, 3),
        (111, 333),
        (max_denominator // 3, max_denominator),
        (1, 1),
        (1, max_denominator),
    ]
    keyed_df = create_small_df(spark, fractions, "a bigint, b bigint").select(
        "a", "b", fraction_sort_key("a", "b", max_denominator)
    )
    keys = [(Fraction(a, b), tuple(key)) for a, b, key in keyed_df.collect()]
    assert all(
        (left < right) == (left_key < right_key)
        for (left, left_key), (right, right_key) in permutations(keys, 2)
    )


def test_bought_together_ranks_by_exact_lift_then_sku(spark, tmp_path):
    rng = random.Random(1)
    skus = [*map(str, range(14)), "01", "001", "я", "Z"]
    baskets = {
        f"o{i}": rng.choices([*skus, "", None], k=rng.choice([0, 2, 9, 14]))
        for i in range(40)
    }
    orders = [
        order(order_id, list_sku=chunk)
        for order_id, items in baskets.items()
        for chunk in (items[:5], items[3:], items[3:], None)
    ]
    orders += [
        order("o0", "cheat", list_sku=skus),
        order("void", is_cancelled=1, list_sku=skus),
    ]
    data_dir = write_tables(
        tmp_path, order_facts=orders, fraud_users=[{"user_id": "cheat"}]
    )

    pairs = brute_force_pairs(
        [set(items) - {"", None} for items in baskets.values()], 3
    )
    expected = []
    for sku in skus:
        sku_pairs = [pair for pair in pairs if pair[0] == sku]
        sku_pairs.sort(key=lambda pair: (-Fraction(pair[2], pair[4]), pair[1]))
        for rank, (_, partner, pair_count, item_count, partner_count) in enumerate(
            sku_pairs[:10], 1
        ):
            confidence = pair_count / item_count
            expected.append(
                (
                    sku,
                    rank,
                    partner,
                    pair_count,
                    item_count,
                    partner_count,
                    confidence,
                    confidence * 40 / partner_count,
                )
            )
    assert_same_rows(queries.bought_together(spark, data_dir), expected)
