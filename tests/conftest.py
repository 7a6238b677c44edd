"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from brinelab.session import build_session
from tests.support import awkward

DEFAULT_TABLES = ("sf0.001", "awkward")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="a folder below TEST_DATA_DIR, or 'awkward' or 'empty' for tables that the tests build; repeatable",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("tables", None) or DEFAULT_TABLES
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "brinelab-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This zone has a DST gap at midnight, which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, data_root, tmp_path_factory) -> str:
    """Return the directory of each dataset used in end-to-end query tests."""
    if request.param in ("awkward", "empty"):
        folder = tmp_path_factory.mktemp(request.param)
        awkward.write_tables(folder, empty=request.param == "empty")
        return str(folder)
    return str(data_root / request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
