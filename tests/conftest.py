from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from fleetledger.sources import scratch
from tests.support.messy import make_messy_tables
from tests.support.session import local_session
from tests.support.tables import write_tables


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture(scope="session")
def tiny() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def typical() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy(
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
    pytestconfig: pytest.Config,
) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"),
        make_messy_tables(pytestconfig.getoption("messy_seed", 1)),
    )


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--messy-seed",
        type=int,
        default=1,
        help="seed of the random inventory with odd rows",
    )


@pytest.fixture
def scratch_writes(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Record the paths of scratch tables written during a test, so it can count loop iterations."""
    written_paths = []
    original_new_folder = scratch.new_folder

    def record_new_folder(spark: SparkSession) -> str:
        written_paths.append(original_new_folder(spark))
        return written_paths[-1]

    monkeypatch.setattr(scratch, "new_folder", record_new_folder)
    return written_paths
