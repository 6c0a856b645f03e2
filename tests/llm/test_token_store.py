"""Test lossless write/read round trips through the token store."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from basketloom.llm import queries
from basketloom.llm.plane_files import PlaneLayout, ShardReader, ShardWriter
from basketloom.llm.task_files import whole_file
from basketloom.llm.token_store import read_documents, read_id_range, write_token_store
from tests.llm.corpus import (
    LONG_TEXT,
    token_ids_to_bytes,
    documents,
    encode_text,
    make_edge_case_corpus,
    prose,
)
from tests.support import assert_same_rows, session_settings


def serialize_shard(token_ids: np.ndarray, layout: PlaneLayout) -> bytes:
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, layout, level=1)
    for chunk in np.array_split(token_ids.astype("<u4"), 3):
        writer.add(pa.array([7]), chunk, np.array([0, len(chunk)]))
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize(
    "layout", [(16, 8, 100), (17, 8, 1000), (17, 1, 77), (32, 1, 2000), (32, 8, 1)]
)
def test_range_reads_return_original_token_ids(layout):
    token_ids = np.random.default_rng(1).integers(2 ** layout[0], size=1000)
    reader = ShardReader(
        pa.BufferReader(serialize_shard(token_ids, PlaneLayout(*layout)))
    )
    for start, stop in [(0, 1000), (0, 1), (99, 101), (100, 200), (999, 1000)]:
        assert reader.ids(start, stop).tolist() == token_ids[start:stop].tolist()


def test_constant_planes_compress_to_negligible_size():
    token_ids = 0x4500 + np.random.default_rng(2).integers(256, size=50_000)
    assert len(serialize_shard(token_ids, PlaneLayout())) < 1.01 * len(token_ids)


def test_rejects_corrupt_shards_and_out_of_range_token_ids():
    # The shard is deliberately truncated and corrupted below.
    shard = serialize_shard(np.arange(5000) * 13, PlaneLayout())
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(shard[:-1]))
    with pytest.raises(zstandard.ZstdError):
        ShardReader(
            pa.BufferReader(shard[:50] + bytes([shard[50] ^ 1]) + shard[51:])
        ).ids(0, 10)
    with pytest.raises(ValueError, match="more than 16 bits"):
        serialize_shard(np.array([1, 2, 2**16]), PlaneLayout())


def test_edge_case_documents_are_stored_in_doc_id_order(
    spark, odd_documents, no_documents
):
    stored_df = queries.token_planes(spark, odd_documents)
    encoded = [
        (doc_id, [*encode_text(text), 0]) for doc_id, text in make_edge_case_corpus()
    ]
    assert_same_rows(
        stored_df.drop("start"),
        [
            (doc_id, len(token_ids), zlib.crc32(token_ids_to_bytes(token_ids)))
            for doc_id, token_ids in encoded
        ],
    )
    rows = stored_df.orderBy("start").collect()
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in encoded if doc_id is not None),
    ]
    assert queries.token_planes(spark, no_documents).count() == 0


def test_multi_shard_store_reads_as_contiguous_stream(spark, tmp_path):
    docs = [(doc_id, prose(doc_id)) for doc_id in range(60)]
    path = f"{tmp_path}/a store 100%"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            documents(spark, docs), path, end_id=50256, layout=PlaneLayout(16, 1, 500)
        )
    token_ids = [
        token_id for _, text in docs for token_id in [*encode_text(text), 50256]
    ]

    def collect_token_bytes(df) -> bytes:
        return b"".join(row.ids for row in df.orderBy("start").collect())

    assert len(list(tmp_path.rglob("*.planes"))) > 4
    assert collect_token_bytes(read_documents(spark, path)) == token_ids_to_bytes(
        token_ids
    )
    for start, stop in [
        (1234, 9876),
        (len(token_ids) - 3, len(token_ids) + 5),
        (50, 50),
    ]:
        assert collect_token_bytes(
            read_id_range(spark, path, start, stop)
        ) == token_ids_to_bytes(token_ids[start:stop])
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, docs), path)


def test_shard_count_scales_with_text_size_and_large_shards_split_across_tasks(
    spark, tmp_path
):
    docs = [
        *((doc_id, prose(doc_id)) for doc_id in range(60)),
        (60, LONG_TEXT),
        (61, None),
    ]
    write_token_store(
        documents(spark, docs), str(tmp_path), shard_bytes=len(LONG_TEXT) // 20
    )
    stored_df = read_documents(spark, str(tmp_path), task_ids=200_000)
    assert (
        stored_df.rdd.getNumPartitions()
        > spark.read.parquet(f"{tmp_path}/manifest").count()
        >= 20
    )
    assert_same_rows(
        stored_df.select("doc_id", "ids"),
        [
            (doc_id, token_ids_to_bytes([*encode_text(text), 0]))
            for doc_id, text in docs
        ],
    )


def test_file_writes_are_atomic_and_idempotent(tmp_path):
    uri = f"file:{tmp_path}/part"
    with pytest.raises(RuntimeError), whole_file(uri) as stream:
        stream.write(b"half")
        raise RuntimeError("made-up loss of an executor")
    assert not list(tmp_path.glob("[!.]*"))
    for _ in range(2):
        with whole_file(uri) as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("[!.]*")] == [b"whole"]
