"""Test the pipeline end to end on a synthetic corpus with a case targeting each stage."""

from __future__ import annotations

import zlib

import pytest

import corpus_pipeline
from basketloom.sources.tables import create_small_df
from tests.llm.corpus import (
    LONG_TEXT,
    token_ids_to_bytes,
    assert_preserves_columns,
    write_data_folder,
    documents,
    encode_text,
    make_edge_case_corpus,
    prose,
)
from tests.support import assert_same_rows

CLEAN_DOCS = [(key, prose(key, 300)) for key in range(120)]
TOXIC_DOCS = [(key, f"{prose(key, 300)} You grumkin.") for key in range(200, 240)]


def write_pipeline_inputs(spark, folder, docs) -> str:
    label_rows = [(key, 0) for key, _ in CLEAN_DOCS] + [
        (key, 1) for key, _ in TOXIC_DOCS[:30]
    ]
    labels_df = create_small_df(spark, label_rows, "doc_id bigint, toxic int")
    return write_data_folder(folder, documents=documents(spark, docs), labels=labels_df)


def test_applies_every_stage_and_leaves_clean_documents_unchanged(spark, tmp_path):
    low_quality_docs = [
        (300, None),
        (301, "Too short."),
        (302, " | ".join(f"entry{i}" for i in range(80))),
    ]
    duplicates = [
        CLEAN_DOCS[0],
        (310, CLEAN_DOCS[1][1]),
        (311, CLEAN_DOCS[2][1].replace(" ", "  ")),
    ]
    duplicates.append((312, f"Home | Shop | About\n{CLEAN_DOCS[3][1]}"))
    dirty_docs = [
        (320, f"{prose(320)}\nAll rights reserved."),
        (321, f"Use token=made-up-for-test now. {prose(321)}"),
    ]
    packed_df = corpus_pipeline.run(
        spark,
        write_pipeline_inputs(
            spark,
            tmp_path,
            CLEAN_DOCS + TOXIC_DOCS + low_quality_docs + duplicates + dirty_docs,
        ),
    )
    expected = [
        *CLEAN_DOCS,
        (320, prose(320)),
        (321, f"Use [SECRET] now. {prose(321)}"),
    ]
    checksums = [
        (key, zlib.crc32(token_ids_to_bytes([*encode_text(text), 0])))
        for key, text in expected
    ]
    assert_same_rows(packed_df.select("doc_id", "ids_crc32"), checksums)


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, tmp_path, name, apply
):
    docs_df = documents(spark, make_edge_case_corpus())
    result_df = apply(
        spark, docs_df, write_pipeline_inputs(spark, tmp_path, CLEAN_DOCS + TOXIC_DOCS)
    )
    assert_preserves_columns(result_df, docs_df)
    assert {prose(seed) for seed in range(30)} <= {
        row.text for row in result_df.collect()
    }


def test_packing_stage_preserves_tokens_of_edge_cases_and_text_exceeding_block_size(
    spark,
):
    docs = [*make_edge_case_corpus(), (77, LONG_TEXT)]
    packed_pdf = corpus_pipeline.pack_sequences(
        spark, documents(spark, docs), ""
    ).toPandas()
    assert packed_pdf.length.sum() == sum(
        len(encode_text(text)) + 1 for _, text in docs
    )
    assert b"".join(
        packed_pdf[packed_pdf.doc_id == 77].sort_values("piece").ids
    ) == token_ids_to_bytes([*encode_text(LONG_TEXT), 0])


def test_stages_process_end_of_text_exceeding_block_size(spark, tmp_path):
    data_dir = write_pipeline_inputs(spark, tmp_path, CLEAN_DOCS + TOXIC_DOCS)
    stages = dict(corpus_pipeline.STAGES)

    def run_stage(name: str, *texts: str) -> list[str]:
        result_df = stages[name](
            spark, documents(spark, list(enumerate(texts))), data_dir
        )
        return [
            row.text.replace(LONG_TEXT, "…")
            for row in result_df.orderBy("doc_id").collect()
        ]

    assert run_stage("quality_rules", f"{LONG_TEXT}\nAll rights reserved.") == ["…"]
    assert run_stage("toxicity", f"{LONG_TEXT} You grumkin.", f"{LONG_TEXT} Bye.") == [
        "… Bye."
    ]
    assert run_stage("secret_scan", f"{LONG_TEXT} token=made-up-for-test") == [
        "… [SECRET]"
    ]
    suffixes = ["", " Bye.", " ha" * 100_000]
    assert run_stage(
        "simhash_near_dedup", *(LONG_TEXT + suffix for suffix in suffixes)
    ) == ["…", f"…{suffixes[2]}"]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_pipeline_inputs(spark, tmp_path, [])).collect()
        == []
    )
