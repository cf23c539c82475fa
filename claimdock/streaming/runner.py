"""Helpers for writing a stream to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimdock.sources.store import Draft, Store, Version
from claimdock.tables import Table

#: Spark ignores files older than `maxFileAge` (one week by default) relative to the newest file.
_NO_AGE_LIMIT = "36500000d"


def stream_table(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Stream the Parquet files under `path` with the schema of `table`, regardless of file age."""
    reader = spark.readStream.schema(table.schema).option("maxFileAge", _NO_AGE_LIMIT)
    return reader.parquet(path, recursiveFileLookup=True)


def process_available_batches(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    process_batch: Callable[[Draft, DataFrame], None],
) -> Version:
    """Write each available micro-batch to a draft with `process_batch` and commit it.

    Progress is checkpointed in the store under `stream_name`. Spark may replay a batch after a restart,
    so the batch ID is committed together with the tables, and an already committed batch is skipped.
    """
    checkpoint = store.root / f"streams/{stream_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so qualify them with the query ID in its metadata.
        progress = {
            "query": checkpoint.read_text("metadata").strip(),
            "batch": batch_id,
        }
        draft = store.draft()
        if draft.notes.get(f"stream {stream_name}") != progress:
            process_batch(draft, batch_df)
            draft.notes[f"stream {stream_name}"] = progress
            draft.commit()

    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(availableNow=True)
    writer.start(checkpointLocation=checkpoint.path).awaitTermination()
    return store.latest()
