"""Test block-wise text UDF execution and memory release in Python workers."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from basketloom.llm.workers import (
    iter_block_slices,
    apply_text_udf,
    release_memory_after,
)
from tests.llm.corpus import documents
from tests.support import assert_same_rows

STATM_PATH = Path("/proc/self/statm")


def test_block_slices_cover_all_texts_without_splitting_oversized_ones():
    texts = pa.array(["aaa", "bbb", "c" * 50, "", "d"])
    assert [texts[block].to_pylist() for block in iter_block_slices(texts, 8)] == [
        ["aaa", "bbb"],
        ["c" * 50],
        ["", "d"],
    ]


def test_multiple_text_udfs_preserve_row_alignment(spark):
    docs_df = documents(spark, [(1, "one"), (2, None), (3, "three" * 9)])
    result_df = docs_df.select(
        "doc_id",
        apply_text_udf(pc.utf8_length, "int", 8),
        apply_text_udf(pc.utf8_upper, "string", 8),
    )
    assert_same_rows(result_df, [(1, 3, "ONE"), (2, 0, ""), (3, 45, "THREE" * 9)])


@pytest.mark.skipif(not STATM_PATH.exists(), reason="needs Linux")
def test_releases_memory_to_os_after_last_result():
    def get_resident_pages() -> int:
        return int(STATM_PATH.read_text().split()[1])

    def allocate_arrays():
        arrays = [pc.negate(np.arange(2**16)) for _ in range(200)]
        yield len(arrays), get_resident_pages()

    list(release_memory_after([]))
    baseline = get_resident_pages()
    ((_, peak),) = release_memory_after(allocate_arrays())
    assert get_resident_pages() - baseline < (peak - baseline) / 4
