"""Fixtures shared by all tests.

``TEST_DATA_DIR`` holds the sample tables. ``TEST_TABLES`` is an optional comma-separated list of its
folders to run the query tests on; ``awkward`` selects the small edge-case tables that the tests generate.
"""

import os
from pathlib import Path

import pytest

from bathecast.session import build_session
from bathecast.sources.warehouse import Warehouse
from tests.support import awkward

TABLE_SETS = os.environ.get("TEST_TABLES", "awkward").split(",")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST, because results must not depend on the session time zone.
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=TABLE_SETS)
def folder(request) -> str:
    if request.param == "awkward":
        return request.getfixturevalue("awkward_folder")
    return str(request.getfixturevalue("sample_tables") / request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
