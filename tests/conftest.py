from __future__ import annotations

import pytest

from basketloom.session import start_session
from tests.odd_rows import make_edge_case_tables
from tests.support import data_folder, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("basketloom-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=7))


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data(request) -> str:
    """Return a folder of either the sample tables or generated ones with many nulls, duplicates and malformed texts."""
    return (
        request.getfixturevalue("odd_data")
        if request.param == "odd"
        else data_folder(request.param)
    )
