from __future__ import annotations

import os

import pytest

from riskgrove.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    session = build_session(
        "riskgrove-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large, fractional-hour UTC offset to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture
def tiny_slices():
    with made_up.like_large_tables():
        yield
