from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.support.compare import TINY_LIMITS, create_isolated_session


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session with broadcast joins disabled and a large-group threshold of only a few rows."""
    return create_isolated_session(spark, TINY_LIMITS)
