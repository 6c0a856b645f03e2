from __future__ import annotations

import pytest

from tests.llm.corpus import write_data_folder, documents, make_edge_case_corpus


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory) -> str:
    """Return a data folder containing the documents from `make_edge_case_corpus`."""
    return write_data_folder(
        tmp_path_factory.mktemp("corpus"),
        documents=documents(spark, make_edge_case_corpus()),
    )


@pytest.fixture(scope="session")
def no_documents(spark, tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("no-corpus"), documents=documents(spark, [])
    )
