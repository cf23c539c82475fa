"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimdock.runtime import broadcast_if_small, spill

#: Composite key that identifies a document even when `doc_id` is null or duplicated.
IDENTITY_COLUMNS = ("doc_id", "text_hash")
#: Estimated size of a narrow row in a broadcast hash table.
ROW_BYTES = 96
#: Typical size of a Parquet row group, the smallest unit a task can read.
_ROW_GROUP_BYTES = 128 << 20


def nest_row(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `columns` alongside the input row, nested in a `row` struct to avoid name collisions."""
    return rows.select(F.struct("*").alias("row"), *columns)


def unnest_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct, adding `columns` or replacing fields with the same name."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def nest_with_identity(docs: DataFrame, *columns: str) -> DataFrame:
    """Nest each document in a `row` struct alongside `IDENTITY_COLUMNS` and any extra `columns`."""
    return nest_row(docs, "doc_id", F.xxhash64("text").alias("text_hash"), *columns)


def nulls_last_sort_key(key: str, *tie_breakers: str) -> Column:
    """Build a struct that sorts by `key` with nulls last, then by `tie_breakers`."""
    return F.struct(F.isnull(key).alias("unnamed"), key, *tie_breakers)


def materialize_for_join(
    rows: DataFrame, row_bytes: int | Column = ROW_BYTES
) -> DataFrame:
    """Materialize `rows` and mark them for a broadcast join only if their estimated size is small."""
    materialized = spill(rows)
    estimated_bytes = materialized.agg(F.sum(F.lit(row_bytes))).first()[0]
    return broadcast_if_small(materialized, estimated_bytes or 0)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files so that it is not processed by a single task."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not 0 < len(files) < parallelism:
        return df
    large_file_rows = df.filter(
        df.metadataColumn("_metadata").file_size > _ROW_GROUP_BYTES // len(files)
    )
    return df.repartition(parallelism) if large_file_rows.isEmpty() else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it for each array element."""
    return F.transform(F.array(value), body)[0]
