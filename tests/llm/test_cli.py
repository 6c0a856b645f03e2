"""Test each corpus job through the CLI on synthetic documents."""

from __future__ import annotations

from basketloom.llm.cli import main
from basketloom.llm.product_codes import Codebooks
from basketloom.llm.token_store import read_documents
from basketloom.sources.tables import create_small_df
from tests.llm.corpus import (
    token_ids_to_bytes,
    write_data_folder,
    documents,
    encode_text,
    prose,
)
from tests.support import collect_sorted_rows


def make_runner(folder):
    def run(job: str, source: str, *options: str) -> str:
        main(
            [
                job,
                "--source",
                f"{folder}/{source}.parquet",
                "--target",
                f"{folder}/{job}.parquet",
                *options,
            ]
        )
        return f"{folder}/{job}.parquet"

    return run


def test_document_pipeline_end_to_end(spark, tmp_path):
    docs = documents(
        spark,
        [(1, f"{prose(1)} {'f' * 20}."), (2, f"{prose(1)} {'f' * 20}."), (3, "Menu")],
    )
    write_data_folder(
        tmp_path,
        documents=docs,
        labels=create_small_df(spark, [(1, 0)], "doc_id bigint, toxic int"),
    )
    run = make_runner(tmp_path)
    expected_text = f"{prose(1)} [SECRET]."
    run("clean", "documents")
    run("detox", "clean", "--labels", f"{tmp_path}/labels.parquet")
    run("deduplicate", "detox")
    redacted_path = run("redact", "deduplicate")
    run("encode", "redact")
    assert collect_sorted_rows(spark.read.parquet(run("decode", "encode"))) == [
        (1, expected_text)
    ]

    expected_ids = [(token_ids_to_bytes([*encode_text(expected_text), 50256]),)]
    assert (
        collect_sorted_rows(
            spark.read.parquet(run("pack", "redact", "--end-id", "50256")), "ids"
        )
        == expected_ids
    )
    store_path = run("store", "redact", "--end-id", "50256", "--plane-bits", "1")
    assert collect_sorted_rows(read_documents(spark, store_path), "ids") == expected_ids
    assert (
        0
        < spark.read.parquet(run("score", "redact", "--training", redacted_path))
        .first()
        .bits_per_byte
        < 3
    )


def test_web_archive_and_embedding_jobs(spark, tmp_path):
    pages = create_small_df(
        spark,
        [(1, "http://a.example", "<p>")],
        "page_id bigint, url string, html string",
    )
    vectors = create_small_df(
        spark,
        [(1, [1.0]), (2, [0.5]), (3, [0.25])],
        "vec_id bigint, embedding array<float>",
    )
    run = make_runner(write_data_folder(tmp_path, pages=pages, embeddings=vectors))
    run("archive", "pages")
    assert collect_sorted_rows(
        spark.read.parquet(run("captures", "archive")), "response.payload"
    ) == [(b"<p>",)]
    neighbours_path = run(
        "search",
        "embeddings",
        "--queries",
        f"{tmp_path}/embeddings.parquet",
        "--top",
        "1",
    )
    assert collect_sorted_rows(
        spark.read.parquet(neighbours_path), "query_id", "vec_id"
    ) == [(1, 2), (2, 1), (3, 1)]
    folder = run("compress", "embeddings", "--parts", "1")
    codes, codebooks = (
        spark.read.parquet(f"{folder}/{name}") for name in ("codes", "codebooks")
    )
    decoded = codes.select("vec_id", Codebooks.from_table(codebooks).decode())
    assert collect_sorted_rows(decoded) == [(1, [1024]), (2, [512]), (3, [256])]


def test_selects_and_ranks_documents(spark, tmp_path):
    docs = documents(spark, [(1, prose(1)), (2, "BUY!! NOW!! " * 30), (3, prose(3))])
    labels = create_small_df(spark, [(1, 1), (2, 0)], "doc_id bigint, quality int")
    items = create_small_df(
        spark, [(7, f"buy {prose(3, 30)}")], "item_id bigint, text string"
    )
    run = make_runner(
        write_data_folder(tmp_path, documents=docs, labels=labels, items=items)
    )
    run("select", "documents", "--labels", f"{tmp_path}/labels.parquet")
    ranked_path = run("rank", "select", "--queries", f"{tmp_path}/items.parquet")
    assert collect_sorted_rows(spark.read.parquet(ranked_path), "rank", "doc_id") == [
        (1, 3),
        (2, 1),
    ]
