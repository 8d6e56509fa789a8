import os
from pathlib import Path

import pytest

from tests import awkward
from tests.support import TABLE_SCHEMAS, start_session, write_tables
from ultralake.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir, tmp_path_factory) -> str:
    """Write the sample tables plus synthetic edge-case rows and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("sample"),
        awkward.ROWS_BY_TABLE,
        base=data_dir / "sf0.01",
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write an empty version of every input table and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing_folder(tmp_path) -> Path:
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder
