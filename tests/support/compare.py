"""Helpers for comparing query results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimdock.session import (
    MAX_BROADCAST_BYTES,
    MAX_EDGES_IN_MEMORY,
    MAX_GROUP_ROWS,
    REPLAY_BLOCK_SIZE,
    apply_sql_settings,
)

#: Thresholds low enough for a few dozen rows to exercise the code paths for very large groups.
TINY_LIMITS = {
    MAX_GROUP_ROWS.key: 3,
    REPLAY_BLOCK_SIZE.key: 4,
    MAX_BROADCAST_BYTES.key: 0,
    MAX_EDGES_IN_MEMORY.key: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
STRESS_SETTINGS = {**TINY_LIMITS, "spark.sql.session.timeZone": "America/New_York"}

#: Expected output schema (column names and types) for each query.
RESULT_COLUMNS = dict(
    " ".join(entry.split()).split(": ", 1)
    for entry in Path(__file__)
    .with_name("result_columns.txt")
    .read_text()
    .split("\n\n")
)

#: Free-text columns, compared only on whether they are non-empty.
_ERROR_MESSAGE_COLUMNS = ("error", "error_message")


def collect_normalized_rows(df: DataFrame) -> list[tuple]:
    error_flags = {
        name: F.expr(f"nvl({name}, '') != ''")
        for name in _ERROR_MESSAGE_COLUMNS
        if name in df.columns
    }
    return [_normalize_value(row) for row in df.withColumns(error_flags).collect()]


def assert_same_rows(
    actual: DataFrame | list[tuple], *expected_results: Iterable
) -> None:
    actual_counts = Counter(
        actual if isinstance(actual, list) else collect_normalized_rows(actual)
    )
    for i, expected in enumerate(expected_results):
        expected_counts = Counter(map(_normalize_value, expected))
        unexpected = list(actual_counts - expected_counts)
        missing = list(expected_counts - actual_counts)
        assert not unexpected and not missing, (
            f"against answer {i}: {len(unexpected)} unexpected rows, such as {unexpected[:3]}\n"
            f"and {len(missing)} missing rows, such as {missing[:3]}"
        )


def run_in_duckdb(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.execute(sql).fetchall()


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Create a separate session so that `settings` do not leak into other tests."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return apply_sql_settings(session)


@contextmanager
def running_ahead(
    spark: SparkSession, data_dir: str, queries: Mapping
) -> Iterator[dict]:
    """Run queries concurrently, check their schemas and yield futures of their rows by query name.

    Running one small query at a time would leave most cores idle.
    """

    def run_query(name, query):
        result_df = query(spark, data_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == RESULT_COLUMNS[name]
        return collect_normalized_rows(result_df)

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, query) for name, query in queries.items()
        }
        pool.shutdown(cancel_futures=True)


def get_selected_names(request, test_func) -> list[str]:
    """Return the `name` parameters of the selected `test_func` cases for the current fixture value."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.function is test_func
    )
    return [
        case["name"] for case in cases if case[request.fixturename] == request.param
    ]


def _normalize_value(value):
    if isinstance(value, (list, tuple, dict)):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return float(f"{value:.12g}") if isinstance(value, float) else value
