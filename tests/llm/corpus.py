"""Small synthetic corpora with the edge cases that every operator must handle."""

from __future__ import annotations

import os
import random
import re
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketloom.llm.workers import BLOCK_BYTES
from basketloom.sources.tables import create_small_df

Doc = tuple[int | None, str | None]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "ids",
    "length",
    "start",
    "offset",
    "sequence_id",
    "score",
    "kept",
    "verdict",
    "fingerprint",
    "component",
    "identity",
    "place",
    "block",
    "candidate",
    "spans",
    "found",
    "row",
    "toxic",
    "uses",
    "Held_Out",
    "with.dot",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\v\f",
    "one",
    "Two Words",
    "ÉCOLE Straße İstanbul ǅ",
    "a\x00b\x1cc\x85d\xa0e\u2003f",
    "it's we'll I'M 'd 12 3.5e7 x\n\n y  z   ",
    "日本語のテキスト。🙂🙂 \ufeff end",
    "a  <|endoftext|> b<|endoftext|><|endoftext",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 40,
)
# Exceeds the text block size and contains no duplicate words.
LONG_TEXT = "\n".join(
    f"Line{number} says{number} this{number}." for number in range(BLOCK_BYTES // 16)
)


def prose(seed: int, words: int = 120) -> str:
    """Generate text from random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    syllables = (
        "ka",
        "lo",
        "mi",
        "ren",
        "tas",
        "vu",
        "sho",
        "é",
        "pin",
        "or",
        "ul",
        "zi",
    )
    parts = []
    for position in range(1, words + 1):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        separator = ".\n" if position % 30 == 0 else ". " if position % 10 == 0 else " "
        parts.append((word.capitalize() if position % 10 == 1 else word) + separator)
    return "".join(parts).rstrip(".\n ") + "."


def make_edge_case_corpus(long_doc_words: int = 30_000) -> list[Doc]:
    """Build a corpus of normal, edge-case, long and duplicate texts, duplicate rows, and duplicate, null and extreme ids."""
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *map(prose, range(30)),
                prose(99, long_doc_words),
                prose(1),
                prose(1),
            ]
        )
    )
    edge_case_id_docs = [
        (21, prose(50)),
        (None, prose(2)),
        (None, None),
        (-(2**63), "low"),
        (2**63 - 1, "high"),
    ]
    return [*docs, docs[20], docs[20], *edge_case_id_docs]


def documents(spark: SparkSession, docs: list[Doc]) -> DataFrame:
    """Create a three-partition DataFrame of `docs`, with extra columns to expose column name collisions."""
    df = create_small_df(spark, docs, "doc_id bigint, text string").repartition(3)
    extra_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("bigint"),
    }
    return df.withColumns(
        extra_columns | {name: F.lit("mine") for name in CLASHING_COLUMNS}
    )


def write_data_folder(folder, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def assert_preserves_columns(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    for row in result.collect():
        assert {row[name] for name in CLASHING_COLUMNS} == {"mine"}
        assert row.n_chars == (None if row.text is None else len(row.text))


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def encode_text(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
