"""Test product quantization against a pure-Python Lloyd's algorithm with brute-force search."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketloom.llm import queries
from basketloom.llm.equal_average import nearest_entries
from basketloom.llm.product_codes import Codebooks
from basketloom.llm.vectors import quantize
from basketloom.sources.tables import create_small_df
from tests.llm.corpus import write_data_folder
from tests.support import (
    assert_same_rows,
    data_folder,
    collect_sorted_rows,
    read_source_rows,
)

INVALID_ROWS = [
    (900, None, 1),
    (901, [None, 1.0], 1),
    (-902, [math.nan], None),
    (-903, [-math.inf, 0.0], 2),
]


def embeddings(spark, rows):
    df = create_small_df(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(
            ("vector", "code", "error", "group", "uses", "carried", "x"), F.lit("mine")
        )
    )


def nearest(point: list[int], codebook: list[list[int]]) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), index)
        for index, centroid in enumerate(codebook)
    )


def brute_force_codes(rows: list[tuple]) -> list[tuple]:
    subvector_dim = -(-max(len(vector) for _, vector, _ in rows) // 4)
    quantized = [
        (key, [math.floor(1024 * x) for x in vector], label)
        for key, vector, label in rows
    ]
    quantized.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    assignments, components = [], []
    for subspace in range(4):
        points = [
            (vector + [0] * 4 * subvector_dim)[
                subspace * subvector_dim : (subspace + 1) * subvector_dim
            ]
            for _, vector, _ in quantized
        ]
        codebook = points[:256]
        for _ in range(4):
            codes = [nearest(point, codebook)[1] for point in points]
            clusters = [
                [point for point, code in zip(points, codes) if code == index]
                for index in range(len(codebook))
            ]
            codebook = [
                [sum(x) // len(cluster) for x in zip(*cluster)] if cluster else centroid
                for cluster, centroid in zip(clusters, codebook)
            ]
        assignments.append([nearest(point, codebook) for point in points])
        components += sum(codebook, [])
    errors = [sum(error for error, _ in parts) for parts in zip(*assignments)]
    error_by_label = Counter()
    for (_, _, label), error in zip(quantized, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    codes = [bytes(index for _, index in parts).hex() for parts in zip(*assignments)]
    return [
        (key, code, error, error_by_label[label], digest)
        for (key, _, label), code, error in zip(quantized, codes, errors)
    ]


def points_strategy(max_size: int):
    return st.lists(
        st.lists(st.integers(-3, 3), min_size=3, max_size=3),
        min_size=1,
        max_size=max_size,
    )


@settings(deadline=None)
@given(
    points_strategy(12),
    points_strategy(40),
    st.sampled_from([1, 2, 16]),
    st.sampled_from([1, 2**12, 2**26, 2**60]),
)
def test_search_matches_brute_force_with_ties_at_any_magnitude(
    points, codebook, step, scale
):
    points, codebook = np.array(points) * scale + 1, np.array(codebook) * scale
    result = nearest_entries(points, codebook, step)
    expected = [nearest(point, codebook.tolist()) for point in points.tolist()]
    assert list(zip(result.distances.tolist(), result.indexes.tolist())) == expected


def test_compares_centroids_at_bound_and_prunes_those_beyond():
    result = nearest_entries(
        np.array([[0, 0]]), np.array([[-1, -1], [1, 1], [2, 1], [-2, -1]]), step=1
    )
    assert (result.indexes.tolist(), result.distances.tolist(), result.computed) == (
        [0],
        [2],
        2,
    )


def test_sum_bound_prunes_most_distance_computations_for_correlated_components():
    rng = np.random.default_rng(0)
    points = rng.integers(-1000, 1000, (2000, 1)) + rng.integers(-20, 20, (2000, 16))
    assert nearest_entries(points, points[:256]).computed < 0.15 * 2000 * 256


def test_encoding_handles_duplicates_null_labels_and_mixed_dimensions(spark, tmp_path):
    rng = np.random.default_rng(1)
    points = (rng.integers(-900, 900, (330, 7)) / 4096).tolist() + [[0.25] * 7] * 150
    rows = [
        (key * 37 % 487, point, (None, 1, 1, 2)[key % 4])
        for key, point in enumerate(points)
    ]
    rows += [rows[0], (3, [], 5), (None, [-0.5], 5), (-4, [2.0**24, -(2.0**30)], 6)]
    data_dir = write_data_folder(
        tmp_path, embeddings=embeddings(spark, rows + INVALID_ROWS)
    )
    assert_same_rows(queries.vector_codes(spark, data_dir), brute_force_codes(rows))


def test_codes_match_brute_force_on_supplied_embeddings(spark):
    rows = [
        tuple(row.values())
        for row in read_source_rows(data_folder("sf0.01"), "embeddings")
    ]
    assert_same_rows(
        queries.vector_codes(spark, data_folder("sf0.01")), brute_force_codes(rows)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [], None)], [(2, [0.5] * 4, 1), (1, [0.5] * 4, 1)]]
)
def test_handles_empty_and_small_tables(spark, tmp_path, rows):
    data_dir = write_data_folder(
        tmp_path, embeddings=embeddings(spark, rows + INVALID_ROWS)
    )
    assert_same_rows(
        queries.vector_codes(spark, data_dir), brute_force_codes(rows) if rows else []
    )


def test_restored_codebooks_decode_with_reported_reconstruction_error(spark):
    points = np.random.default_rng(2).normal(size=(200, 6)).tolist()
    vectors_df = quantize(
        embeddings(spark, [(key, point, 0) for key, point in enumerate(points)]), 64
    )
    codebooks = Codebooks.learn(vectors_df, parts=3, entries=20, passes=1)
    restored = Codebooks.from_table(codebooks.as_table(spark))
    encoded_df = codebooks.encode(vectors_df, "vector").select(
        "vector", restored.decode(), "error"
    )
    assert restored.sha256() == codebooks.sha256()
    assert [
        nearest(vector, [decoded])[0] - error
        for vector, decoded, error in collect_sorted_rows(encoded_df)
    ] == [0] * 200


def test_raises_when_reconstruction_error_overflows_bigint(spark):
    vectors_df = quantize(embeddings(spark, [(1, [0.0], 0), (2, [1e10], 0)]), 1)
    with pytest.raises(Exception, match="an error does not fit into a bigint"):
        Codebooks.learn(vectors_df, entries=1, passes=0).encode(vectors_df).collect()
