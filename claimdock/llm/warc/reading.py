"""Read web archives whose records may be segmented across multiple files."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimdock.llm.batches import BLOCK_SIZE, map_blocks
from claimdock.llm.rows import ROW_BYTES, materialize_for_join
from claimdock.llm.warc.framing import extract_http_payload, split_records
from claimdock.llm.warc.writing import payload_digest
from claimdock.operators.skew import (
    join_group_aggregates,
    sum_before,
    with_running_aggregates,
)
from claimdock.runtime import spill
from claimdock.session import SizeThreshold
from claimdock.sources.files import resolve_arrow_file_system

#: Maximum size of a file that Spark passes to a task as a single value. Larger files are streamed.
MAX_WHOLE_FILE_BYTES = SizeThreshold("spark.claimdock.wholeArchiveBytes", 64 << 20)

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "header": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)
_ORIGIN_ID_EXPR = "coalesce(header['warc-segment-origin-id'], header['warc-record-id'])"
_IS_SEGMENT = (
    f"{_ORIGIN_ID_EXPR} IS NOT NULL"
    " AND (header['warc-segment-number'] IS NOT NULL OR header['warc-type'] <=> 'continuation')"
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records under `path` as `file`, `header` (keyed by lowercase field name) and `block`.

    Files are read in parallel and can be any size: those over `MAX_WHOLE_FILE_BYTES` are streamed through
    pyarrow one record at a time. Corrupt bytes produce a record of type "malformed".
    """
    files = spark.read.format("binaryFile").load(path)
    max_bytes = MAX_WHOLE_FILE_BYTES.of(spark)
    small_files = files.filter(F.col("length") <= max_bytes).select("path", "content")
    large_files = files.filter(F.col("length") > max_bytes).select("path")
    files = small_files.unionByName(large_files, allowMissingColumns=True)
    return files.mapInArrow(
        _split_files, "file string, header map<string, string>, block binary"
    )


def reassemble(records: DataFrame) -> DataFrame:
    """Reassemble segmented records, returning `record_id`, `header`, `block`, `segments` and `status`.

    Only segments are shuffled, keyed by origin id, and only after their numbers and lengths are validated.
    A task therefore collects at most a record's declared length, however many segments reference it.
    Duplicate segments are counted once. The status is "ok", "malformed", "conflicting_segments",
    "missing_segment" or "length_mismatch", and only "ok" records have a block. The header is null if the
    first segment is missing. For records too large for a single value, see `place_segments`.
    """
    unsegmented = records.filter(~F.expr(_IS_SEGMENT)).selectExpr(
        f"{_ORIGIN_ID_EXPR} AS record_id",
        "header",
        "IF(header['warc-type'] = 'malformed', NULL, block) AS block",
        "1 AS segments",
        "IF(header['warc-type'] = 'malformed', 'malformed', 'ok') AS status",
    )
    valid_segments, invalid_records = _verify_segments(records)
    return unsegmented.unionByName(_reassemble_segments(valid_segments)).unionByName(
        invalid_records, allowMissingColumns=True
    )


def place_segments(records: DataFrame) -> DataFrame:
    """Return `record_id`, `number`, `offset` and `block` for the distinct segments of valid segmented records.

    Like `reassemble`, but without concatenating the bytes. `offset` is the segment's byte position in the
    record's block. It is a running sum computed range by range, so a record need not fit in a single task.
    """
    valid_segments, _ = _verify_segments(records)
    deduplicated = valid_segments.select("record_id", "number", "block").distinct()
    with_offsets = with_running_aggregates(
        deduplicated, ["record_id"], ["number"], offset=sum_before(F.length("block"))
    )
    return with_offsets.select("record_id", "number", "offset", "block")


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per reassembled record under `path`, with its decoded and verified `payload`.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `refers_to_id`, `segments`, `payload`,
    `payload_digest` and `status`. In addition to the statuses from `reassemble`, the status can be
    "bad_chunking" (null payload) or "digest_mismatch". Use `resolve_revisits` to populate revisit payloads.
    """
    is_http = F.expr("header['content-type'] RLIKE '^(?i)application/http'")
    body = map_blocks(F.when(is_http, F.col("block")), _extract_payloads, "binary")
    captures = reassemble(read_records(spark, path)).selectExpr(
        "*", "header['warc-type'] AS record_type"
    )
    captures = captures.withColumn(
        "payload", F.when(is_http, body).otherwise(F.col("block"))
    )
    return captures.withColumn("payload_digest", payload_digest("payload")).selectExpr(
        "record_id",
        "record_type",
        "try_cast(header['warc-page-id'] AS bigint) AS page_id",
        "header['warc-target-uri'] AS url",
        "header['warc-refers-to'] AS refers_to_id",
        "segments",
        "payload",
        "payload_digest",
        """CASE WHEN status != 'ok' OR record_type = 'revisit' THEN status
                WHEN payload IS NULL THEN 'bad_chunking'
                WHEN header['warc-payload-digest'] RLIKE '^sha1:[A-Z2-7]{32}$'
                     AND header['warc-payload-digest'] != 'sha1:' || payload_digest THEN 'digest_mismatch'
                ELSE 'ok' END AS status""",
    )


def resolve_revisits(
    captures: DataFrame,
    inherited_columns: Sequence[str] = ("payload", "payload_digest"),
) -> DataFrame:
    """Populate each revisit with its referenced response's `inherited_columns` and `page_id` (as `refers_to`).

    If no valid response has the referenced id, these columns are null and the status is "unresolved_revisit".
    """
    captures = spill(captures)
    is_revisit = F.expr("record_type <=> 'revisit'")
    revisits = captures.filter(is_revisit).drop(*inherited_columns)
    responses = captures.filter(~is_revisit & (F.col("status") == "ok")).select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        *inherited_columns,
    )
    referenced_ids = revisits.select("refers_to_id").distinct()
    originals = responses.join(
        referenced_ids, "refers_to_id", "left_semi"
    ).dropDuplicates(["refers_to_id"])
    resolved = join_group_aggregates(
        revisits, originals.withColumn("found", F.lit(True)), ["refers_to_id"], "left"
    )
    resolved = resolved.withColumn(
        "status", F.expr("IF(found, status, 'unresolved_revisit')")
    ).drop("found")
    return captures.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _verify_segments(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the segments of all valid records, and one row per invalid record."""
    parsed = records.filter(_IS_SEGMENT).selectExpr(
        f"{_ORIGIN_ID_EXPR} AS record_id",
        "try_cast(header['warc-segment-number'] AS int) AS number",
        "try_cast(header['warc-segment-total-length'] AS bigint) AS total",
        "xxhash64(block) AS checksum",
        "length(block) AS bytes",
        "header",
        "block",
    )
    header_fields = F.expr("IF(number = 1, sort_array(map_entries(header)), NULL)")
    segments = spill(parsed.withColumn("fields", header_fields).drop("header"))
    invalid_records = spill(_compute_record_status(segments).filter("status != 'ok'"))
    invalid_ids = materialize_for_join(
        invalid_records.select("record_id"), ROW_BYTES + F.octet_length("record_id")
    )
    return segments.join(invalid_ids, "record_id", "left_anti"), invalid_records


def _compute_record_status(segments: DataFrame) -> DataFrame:
    """Compute `header`, `segments` and `status` per origin record using order-independent aggregates."""
    by_number = segments.groupBy("record_id", "number").agg(
        F.expr("min(checksum) != max(checksum) AS conflicts"),
        F.expr("max(bytes) AS bytes"),
        F.expr("max(total) AS total"),
        F.expr("min(fields) AS fields"),
    )
    status = """CASE WHEN any(conflicts) THEN 'conflicting_segments'
                     WHEN max(total) IS NULL OR count_if(number >= 1) < count(*) OR max(number) > count(*)
                          THEN 'missing_segment'
                     WHEN sum(bytes) != max(total) THEN 'length_mismatch'
                     ELSE 'ok' END AS status"""
    return by_number.groupBy("record_id").agg(
        F.expr("map_from_entries(min(fields)) AS header"),
        F.expr("int(count(*)) AS segments"),
        F.expr(status),
    )


def _reassemble_segments(valid_segments: DataFrame) -> DataFrame:
    """Group validated segments by origin record and concatenate them in segment number order."""
    grouped = valid_segments.groupBy("record_id").agg(
        F.expr(
            "sort_array(collect_set(struct(number, string(block) AS bytes))) AS parts"
        ),
        F.expr("map_from_entries(min(fields)) AS header"),
    )
    block = "binary(array_join(parts.bytes, '')) AS block"
    return grouped.selectExpr(
        "record_id", "header", block, "size(parts) AS segments", "'ok' AS status"
    )


def _split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, size = [], 0
    for path, header, block in _iter_file_records(batches):
        records.append((path, header, block))
        size += len(block) + len(path) + sum(map(len, header.values()))
        if size >= BLOCK_SIZE:
            yield pa.record_batch(list(zip(*records)), schema=_RECORD_SCHEMA)
            records, size = [], 0
    if records:
        yield pa.record_batch(list(zip(*records)), schema=_RECORD_SCHEMA)


def _iter_file_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, dict[str, str], bytes]]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with (
                io.BytesIO(content.as_py()) if content.is_valid else _open_file(path)
            ) as file:
                yield from ((path, *record) for record in split_records(file))


def _open_file(path: str) -> BinaryIO:
    file_system, file_path = resolve_arrow_file_system(path)
    return io.BufferedReader(file_system.open_input_file(file_path), 8 * BLOCK_SIZE)


def _extract_payloads(blocks: pa.Array) -> pa.Array:
    return pa.array(
        [block and extract_http_payload(block) for block in blocks.to_pylist()],
        pa.binary(),
    )
