"""Helpers for running jobs on a cluster whose executors may be lost at any time."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimdock.session import MAX_BROADCAST_BYTES
from claimdock.sources.files import Folder

#: Size in bytes of one ID in a broadcast hash table.
BYTES_PER_ID = 32

T = TypeVar("T")

_spill_roots: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes, as configured by `spark.checkpoint.dir`.

    The setting is optional only for local sessions, which fall back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="claimdock-"))
    return configured_dir or sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/claimdock/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def spill(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `df` as a Parquet table, which supports pruning and has a measured size.

    Iterative jobs need this: a checkpoint keeps the optimizer's size estimate, which squares with every
    self-join until the planner stalls on the arithmetic. The table is deleted when the application exits.
    """
    path = f"{_get_spill_root(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism only if it has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def broadcast_if_small(df: DataFrame, measured_bytes: int) -> DataFrame:
    """Add a broadcast hint if `measured_bytes` is within the threshold; otherwise leave `df` to be shuffled."""
    return (
        F.broadcast(df)
        if measured_bytes <= MAX_BROADCAST_BYTES.of(df.sparkSession)
        else df
    )


def broadcast_if_few_rows(
    df: DataFrame, bytes_per_row: int = 4 * BYTES_PER_ID
) -> DataFrame:
    """Apply `broadcast_if_small` based on row count. Use for narrow DataFrames that are cheap to count."""
    return broadcast_if_small(df, df.count() * bytes_per_row)


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so both sides are shuffled regardless of Spark's size estimates.

    Estimates based on compressed files can be many times too low, and the resulting broadcast
    would collect all of those rows in a single process.
    """
    return df.hint("merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them, and raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _get_spill_root(spark: SparkSession) -> str:
    """Get or create this application's spill folder, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _spill_roots:
        root = Folder(spark, new_shared_path(spark, "spills"))
        root.create_until_exit()
        _spill_roots[app_id] = root.path
    return _spill_roots[app_id]
