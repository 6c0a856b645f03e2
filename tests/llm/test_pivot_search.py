"""Test top-k vector search against brute-force scoring of every pair."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from basketloom.crosscheck import load_sql
from basketloom.llm import queries
from basketloom.llm.pivot_search import PivotIndex, scan_in_bound_order, score_bounds
from basketloom.llm.vectors import quantize
from basketloom.sources.tables import create_small_df
from tests.llm.corpus import write_data_folder
from tests.support import assert_same_rows, data_folder, collect_sorted_rows

INVALID_ROWS = [
    (None, [1.0]),
    (900, None),
    (901, [None, 1.0]),
    (902, [math.nan]),
    (903, [-math.inf]),
]


def embeddings(spark, rows):
    df = create_small_df(spark, rows, "vec_id bigint, embedding array<float>")
    return df.withColumns(
        dict.fromkeys(("vector", "row", "rank", "score", "x"), F.lit("mine"))
    )


def brute_force_neighbors(rows: list[tuple], k: int) -> list[tuple]:
    vectors = [(key, [math.floor(256 * x) for x in vector]) for key, vector in rows]
    neighbors = []
    for query_id, query in vectors:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in vectors
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:k], 1)
        ]
    return neighbors


@pytest.mark.parametrize("block_rows, max_regions", [(3, 20), (40, 100), (1000, 1)])
def test_search_handles_ties_duplicates_and_mixed_dimensions(
    spark, block_rows, max_regions
):
    rng = np.random.default_rng(1)
    points = (
        rng.integers(-3, 4, (150, 4)) / 8 * rng.choice([1, 1, 1000], (150, 1))
    ).tolist()
    rows = list(
        enumerate(
            [
                *points,
                *[points[0]] * 30,
                [],
                [0.0] * 4,
                [-0.001953125],
                [0.5] * 6,
                [2.0**21] * 4,
            ]
        )
    )
    rows += [rows[3], (4, points[9])]
    vectors_df = quantize(embeddings(spark, rows + INVALID_ROWS))
    index = PivotIndex.build(vectors_df, block_rows=block_rows, max_regions=max_regions)
    assert_same_rows(index.search(vectors_df, 5), brute_force_neighbors(rows, 5))


def test_large_norm_vectors_are_included_when_scores_do_not_overflow(spark, tmp_path):
    rows = [(0, [1.0, 0.0]), (1, [1e7, 0.0]), (2, [0.5, 0.0]), (50, [0.0, 1e7])]
    neighbors_df = queries.nearest_vectors(
        spark, write_data_folder(tmp_path, embeddings=embeddings(spark, rows))
    )
    assert_same_rows(
        neighbors_df,
        [row for row in brute_force_neighbors(rows, 5) if row[0] % 50 == 0],
    )


@pytest.mark.parametrize(
    "size, message", [(1e8, "a score does not fit"), (1e30, "too large for a bigint")]
)
def test_raises_on_bigint_overflow(spark, size, message):
    vectors_df = quantize(embeddings(spark, [(0, [size]), (1, [size])]))
    with pytest.raises(Exception, match=message):
        PivotIndex.build(vectors_df).search(vectors_df, 5).collect()


def test_search_prunes_most_blocks_on_clustered_data_with_full_recall(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    original_search_blocks = PivotIndex._search_blocks
    visit_counts = []
    points = rng.normal(size=(20, 24))[np.arange(3000) % 20] + rng.normal(
        0, 0.05, (3000, 24)
    )
    quantized = np.floor(256 * points / np.linalg.norm(points, axis=1)[:, None]).astype(
        int
    )
    vectors_df = quantize(
        embeddings(spark, list(enumerate((quantized / 256).tolist())))
    )

    def search_blocks_spy(index, visits_df, k):
        visit_counts.append(visits_df.count())
        return original_search_blocks(index, visits_df, k)

    monkeypatch.setattr(PivotIndex, "_search_blocks", search_blocks_spy)
    neighbors_df = PivotIndex.build(vectors_df, block_rows=50).search(
        vectors_df.filter("vec_id < 100"), 5
    )
    scores = quantized[:100] @ quantized.T - 10**9 * np.eye(100, 3000, dtype=int)
    top_k_ids = np.argsort(-scores, kind="stable")[:, :5].tolist()
    expected = [
        (key, rank, row, scores[key, row])
        for key in range(100)
        for rank, row in enumerate(top_k_ids[key], 1)
    ]
    assert_same_rows(neighbors_df, expected)
    assert sum(visit_counts) < 0.15 * 100 * 60


@pytest.mark.parametrize("size", [2**4 - 1, 2**5, 2**18 - 1, 2**19])
def test_distinguishes_scores_differing_by_one_at_any_magnitude(spark, size):
    rows = [(key, [float(size), key / 256]) for key in range(8)]
    vectors_df = quantize(embeddings(spark, rows))
    assert_same_rows(
        PivotIndex.build(vectors_df).search(vectors_df, 5),
        brute_force_neighbors(rows, 5),
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        pytest.param([], [], id="no rows"),
        pytest.param(INVALID_ROWS, [], id="no usable rows"),
        pytest.param([(0, [1.0])], [], id="no candidates"),
        pytest.param([(1, [1.0])], [], id="no queries"),
        pytest.param([(0, [1.0]), (7, [-1.0])], [(0, 1, 7, -65536)], id="fewer than k"),
    ],
)
def test_handles_empty_and_small_tables(spark, tmp_path, rows, expected):
    assert (
        collect_sorted_rows(
            queries.nearest_vectors(
                spark, write_data_folder(tmp_path, embeddings=embeddings(spark, rows))
            )
        )
        == expected
    )


def test_supplied_embeddings_match_reference_sql_with_full_recall(spark):
    data_dir = data_folder("sf0.1")
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'")
        expected = conn.execute(load_sql("nearest_vectors")).fetchall()
    assert_same_rows(queries.nearest_vectors(spark, data_dir), expected)


def test_score_upper_bounds_hold_and_prune_most_candidates_on_clustered_data():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-100, 100, (20, 32))[np.arange(4000) % 20] + rng.integers(
        -5, 5, (4000, 32)
    )
    pivot_distances = np.array(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in vectors[:20]], np.float32
    )
    squared_norms = (vectors**2).sum(axis=1)
    for row in (33, 500, 2718):
        bounds = score_bounds(
            squared_norms[row], pivot_distances[:, row], squared_norms, pivot_distances
        )
        _, scores, n_scored = scan_in_bound_order(
            vectors[row], vectors, np.arange(4000), bounds, 5
        )
        assert (bounds >= vectors @ vectors[row]).all()
        assert (
            scores.tolist() == sorted(vectors @ vectors[row], reverse=True)[:5]
            and n_scored <= 400
        )
