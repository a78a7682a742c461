import os
from pathlib import Path

import pytest

from gaugeway.session import configured
from gaugeway.sources.schemas import TABLE_SCHEMAS
from tests.awkward import EDGE_CASE_TABLES
from tests.support import LARGE_INPUT_CONF, start_spark, write_tables


@pytest.fixture(scope="session")
def spark():
    session = start_spark()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_INPUT_CONF):
        yield
