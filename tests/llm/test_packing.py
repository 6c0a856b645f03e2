"""Test that packing preserves every token, leaves no gaps, and uses fewer sequences than best-fit decreasing."""

from __future__ import annotations

import math
import random
import zlib
from itertools import accumulate, combinations, groupby, pairwise

import pytest

from basketloom.llm import queries
from basketloom.llm.bin_search import best_fit_decreasing, improve_packing, pack
from basketloom.llm.packing import tokenize_and_split, assemble_sequences, pack_pieces
from basketloom.sources.tables import create_small_df
from tests.llm.corpus import (
    token_ids_to_bytes,
    documents,
    encode_text,
    make_edge_case_corpus,
    prose,
)
from tests.support import assert_same_rows, data_folder, collect_sorted_rows


def validate_and_count_sequences(rows: list, capacity: int) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity, then return the sequence count."""
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(pieces) for _, pieces in groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for pieces in sequences:
        *offsets, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert [
            piece.offset for piece in pieces
        ] == offsets and total_length <= capacity
    return len(sequences)


@pytest.mark.parametrize(
    "bins",
    [
        pytest.param([[6], [4]], id="move"),
        pytest.param([[4, 4], [3, 3, 3], [3]], id="one for two"),
        pytest.param([[6, 3], [7], [4]], id="one for one"),
        pytest.param([[5, 2, 2], [6], [5]], id="two for one"),
    ],
)
def test_each_local_search_move_can_eliminate_a_bin(bins):
    assert [sum(bin_items) for bin_items in improve_packing(bins, 10)] == [10] * (
        len(bins) - 1
    )


def test_local_search_beats_best_fit_and_reaches_local_optimum():
    rng = random.Random(1)
    sizes = [rng.randint(25, 45) for _ in range(300)]
    bins = pack(sizes, 100)
    assert sorted(sum(bins, [])) == list(range(300)) and len(bins) < len(
        best_fit_decreasing(sizes, 100)
    )
    bins_by_load = sorted(
        ([sizes[item] for item in bin_items] for bin_items in bins),
        key=sum,
        reverse=True,
    )
    assert sum(bins_by_load[0]) <= 100
    for target_bin, source_bin in combinations(bins_by_load, 2):
        swap_sizes = [0, *target_bin, *map(sum, combinations(target_bin, 2))]
        assert not any(
            0 < size - swap_size <= 100 - sum(target_bin)
            for size in source_bin
            for swap_size in swap_sizes
        )


def test_small_inputs_nearly_always_reach_brute_force_optimum():
    def find_min_bins(sizes: list[int], loads: tuple[int, ...] = ()) -> int:
        if not sizes:
            return len(loads)
        candidates = {
            (*loads[:i], load + sizes[0], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        }
        return min(
            find_min_bins(sizes[1:], candidate)
            for candidate in candidates
            if max(candidate) <= 100
        )

    rng = random.Random(2)
    cases = [[rng.randint(20, 60) for _ in range(8)] for _ in range(200)]
    excess_bins = [len(pack(sizes, 100)) - find_min_bins(sizes) for sizes in cases]
    assert set(excess_bins) <= {0, 1} and sum(excess_bins) <= 10


def test_edge_case_documents_are_split_with_short_piece_first(
    spark, odd_documents, no_documents
):
    expected = []
    for key, text in make_edge_case_corpus():
        token_ids = [*encode_text(text), 0]
        for piece, (start, stop) in enumerate(
            pairwise([0, *reversed(range(len(token_ids), 0, -2048))])
        ):
            expected.append(
                (
                    key,
                    piece,
                    start,
                    stop - start,
                    zlib.crc32(token_ids_to_bytes(token_ids[start:stop])),
                )
            )
    packed_df = queries.packed_sequences(spark, odd_documents)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        validate_and_count_sequences(packed_df.collect(), 2048)
        <= math.ceil(sum(row[3] for row in expected) / 2048) + 1
    )
    assert queries.packed_sequences(spark, no_documents).count() == 0


def test_small_groups_pack_within_one_percent_of_lower_bound(spark):
    pieces_df = tokenize_and_split(
        queries.read_table(spark, data_folder("sf0.01"), "documents")
    ).drop("ids")
    rows = pack_pieces(pieces_df, group_pieces=400).collect()
    assert (
        validate_and_count_sequences(rows, 2048)
        <= 1.01 * sum(row.length for row in rows) / 2048
    )


def test_rows_with_invalid_length_remain_unassigned(spark):
    pieces_df = create_small_df(
        spark,
        [(length, "old") for length in (None, 0, 11, 10, 5, 5)],
        "length int, offset string",
    )
    assert collect_sorted_rows(pack_pieces(pieces_df, 10), "length", "offset") == [
        (None, None),
        (0, None),
        (10, 0),
        (11, None),
        (5, 0),
        (5, 5),
    ]
    assert collect_sorted_rows(pack_pieces(pieces_df.filter("length IS NULL"), 10)) == [
        (None, None, None)
    ]


def test_assembled_sequences_contain_every_document(spark):
    docs = [(key, prose(key, 3 + key)) for key in range(20)]
    sequences = assemble_sequences(
        pack_pieces(tokenize_and_split(documents(spark, docs), capacity=128), 128)
    ).collect()
    token_bytes_by_doc = {
        key: row.ids[4 * start : 4 * stop]
        for row in sequences
        for key, (start, stop) in zip(row.doc_ids, pairwise([*row.offsets, 128]))
    }
    assert token_bytes_by_doc == {
        key: token_ids_to_bytes([*encode_text(text), 0]) for key, text in docs
    }
