from __future__ import annotations

import os

import pytest

from claimdock.session import build_session
from claimdock.sources.store import Store
from tests.support.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    options = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    return build_session("local[*]", {**options, "spark.log.level": "ERROR"})


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
