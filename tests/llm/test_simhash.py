"""Compare SimHash fingerprints and near-duplicate groups with a brute-force pairwise reference."""

from __future__ import annotations

import random
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketloom.llm import queries
from basketloom.llm.frames import salted_left_join
from basketloom.llm.pigeonring import Ring, find_spanning_edges
from basketloom.llm.simhash import drop_near_duplicates
from basketloom.sources.storage import stage
from basketloom.sources.tables import create_small_df
from tests.llm.corpus import (
    assert_preserves_columns,
    write_data_folder,
    documents,
    make_edge_case_corpus,
    prose,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, session_settings

NEAR_DUPLICATES = [(500 + i, f"{prose(7, 600)} {prose(i, 8)}") for i in range(40)]
EXACT_DUPLICATES = [(1000 + i, prose(8)) for i in range(400)]
CORPUS = make_edge_case_corpus() + NEAR_DUPLICATES + EXACT_DUPLICATES


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, has_edge) -> dict[int, frozenset]:
    components: list[frozenset] = []
    for node in set(nodes):
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [frozenset([node]).union(*adjacent)]
    return {node: component for component in components for node in component}


def within_hamming_distance(max_distance: int):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= max_distance


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in CORPUS]
    groups = reference_components(
        [value for _, value in fingerprints], within_hamming_distance(4)
    )
    min_id_by_group = {
        group: min(
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        )
        for group in groups.values()
    }
    return [
        (doc_id, f"{value:016x}", min_id_by_group[groups[value]])
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize("distance", range(1, 6))
def test_every_bit_difference_pattern_has_matching_key_within_chain_budgets(distance):
    ring = Ring(distance)
    for differing_segments in combinations_with_replacement(
        range(ring.segments), distance
    ):
        rotations = [
            [(segment - start) % ring.segments for segment in differing_segments]
            for start in range(ring.segments)
        ]
        lengths = range(ring.segments)
        viable = [
            steps
            for steps in rotations
            if all(sum(step < n for step in steps) <= ring.budget(n) for n in lengths)
        ]
        for key_segments in range(1, distance + 1):
            assert any(
                set(steps).isdisjoint(key)
                for steps in viable
                for key in ring.equal_steps(key_segments)
            )


@pytest.mark.parametrize(
    "distance, key_segments, block_rows",
    [(4, 1, 16), (4, 2, 1024), (4, 4, 4), (3, 2, 8), (0, 1, 8)],
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, distance, key_segments, block_rows
):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size in [300, *[8] * 40]:
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
            for _ in range(cluster_size)
        }
    fingerprints = {value - 2**63 for value in fingerprints}
    staged = stage(
        create_small_df(
            spark, [(value,) for value in fingerprints], "fingerprint bigint"
        ),
        "test",
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        edges = set(
            map(
                frozenset,
                find_spanning_edges(
                    staged, distance, key_segments, block_rows
                ).collect(),
            )
        )
    assert reference_components(
        fingerprints, lambda *pair: frozenset(pair) in edges
    ) == reference_components(fingerprints, within_hamming_distance(distance))


def test_key_segment_count_grows_with_corpus_size():
    assert [
        Ring(4).key_segments(count) for count in (0, 10**6, 10**8, 10**11, 10**13)
    ] == [1, 2, 3, 4, 4]


def test_groups_match_reference_on_edge_cases_and_duplicates(
    spark, tmp_path, no_documents, expected
):
    assert len({row[1] for row in expected if row[2] == 500}) > 5
    assert_same_rows(
        queries.simhash_groups(
            spark, write_data_folder(tmp_path, documents=documents(spark, CORPUS))
        ),
        expected,
    )
    assert queries.simhash_groups(spark, no_documents).count() == 0


def test_deduplication_keeps_one_row_per_group(spark, expected):
    docs_df = documents(spark, [*CORPUS, (None, prose(60)), (None, prose(60))])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_preserves_columns(deduplicated_df, docs_df)
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, min_id in expected
        if doc_id == min_id
    }
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(None,), *((doc_id,) for doc_id, _ in representatives)],
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("id", "if(id < 6000, 0, id) AS key")
    lookup_df = stage(
        skewed_df.groupBy("key").agg(
            F.count("*").alias("uses"), F.max("id").alias("last")
        ),
        "test",
    ).rows
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = salted_left_join(
            skewed_df, lookup_df, "key", F.col("id"), 9000
        ).filter("last = greatest(id, 5999)")
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 2500
