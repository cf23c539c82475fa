"""Write pages as web archives.

Records are built with Spark SQL functions and written by Spark's text writer, using the WARC record
separator as the line separator. This works on any file system, and failed tasks leave no partial files.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimdock.llm.rows import materialize_for_join, let, nulls_last_sort_key
from claimdock.operators.skew import join_group_aggregates
from claimdock.runtime import spill

_CRLF = "\r\n"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: str | Column) -> Column:
    """Return the SHA-1 digest of a payload in uppercase base32, the format used by web archives."""

    def to_base32(hex_digest: Column) -> Column:
        groups = (
            F.lpad(F.conv(F.substring(hex_digest, pos, 10), 16, 32), 8, "0")
            for pos in range(1, 41, 10)
        )
        return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_ALPHABET)

    return let(F.sha1(payload), to_base32)


def write_archives(
    pages: DataFrame,
    path: str,
    segment_bytes: int = 8192,
    chunk_bytes: int = 4096,
    least_revisit_bytes: int = 0,
    file_bytes: int = 32 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (page_id, url, html) row to gzipped files in the new directory `path`.

    The payload is the UTF-8 encoded HTML (empty if null), in chunks of `chunk_bytes`. Blocks larger than
    `segment_bytes` are split into continuation records, so a file's blocks never exceed `file_bytes`.
    Identical payloads of at least `least_revisit_bytes` are deduplicated: the row with the smallest
    `page_id` (nulls last) is written as a response and the rest, including exact duplicate rows, as
    revisits of it. A null `url` becomes "about:blank", and line breaks in URLs are percent-encoded. Other
    columns are ignored, and empty input produces an archive with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    body = F.when(
        F.isnull("original"), _encode_chunked(F.col("payload"), chunk_bytes)
    ).otherwise(F.lit(b""))
    captures = _with_originals(pages, least_revisit_bytes)
    segments = _slice_bytes(F.concat(F.lit(_HTTP_HEAD.encode()), body), segment_bytes)
    records = captures.select("*", F.inline(segments)).select(_format_record(date))
    options = {
        "maxRecordsPerFile": max(1, file_bytes // segment_bytes),
        "zlib.compress.level": "BEST_SPEED",
    }
    records.write.options(**options).text(path, compression="gzip", lineSep=2 * _CRLF)


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add a `record_id` to each page and, for revisits, a reference to the `original` record."""
    url = F.coalesce("url", F.lit("about:blank"))
    url = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", url.alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", payload_digest("payload"))
    counts = pages.filter(F.length("payload") >= min_bytes).groupBy("digest").count()
    duplicate_digests = materialize_for_join(
        counts.filter("count > 1").select("digest")
    )

    # Materialize the ids that other records reference so that a task retry cannot change them.
    duplicates = spill(
        pages.join(duplicate_digests, "digest", "left_semi").withColumn(
            "record_id", _new_record_id()
        )
    )
    originals = duplicates.groupBy("digest").agg(
        F.min(nulls_last_sort_key("page_id", "url", "record_id")).alias("first")
    )
    original = F.expr("IF(first.record_id != record_id, first, NULL)")
    duplicates = (
        join_group_aggregates(duplicates, originals, ["digest"])
        .withColumn("original", original)
        .drop("first")
    )
    unique_pages = pages.join(duplicate_digests, "digest", "left_anti").withColumn(
        "record_id", _new_record_id()
    )
    return unique_pages.unionByName(duplicates, allowMissingColumns=True)


def _format_record(date: str) -> Column:
    """Format one segment of a capture as a WARC record, without the trailing separator."""
    is_first = F.col("number") == 1
    is_revisit = F.isnotnull("original")
    is_segmented = F.length("bytes") < F.col("total_bytes")
    fields = {
        "WARC-Type": F.when(~is_first, "continuation")
        .when(is_revisit, "revisit")
        .otherwise("response"),
        "WARC-Record-ID": F.when(is_first, F.col("record_id")).otherwise(
            _new_record_id()
        ),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.when(is_first, F.col("page_id")),
        "WARC-Payload-Digest": F.when(is_first, F.concat(F.lit("sha1:"), "digest")),
        "WARC-Profile": F.when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Segment-Origin-ID": F.when(~is_first, F.col("record_id")),
        "WARC-Segment-Number": F.when(is_segmented, F.col("number")),
        "WARC-Segment-Total-Length": F.when(
            is_segmented & F.col("is_last"), F.col("total_bytes")
        ),
        "Content-Type": F.when(is_first, "application/http; msgtype=response"),
        "Content-Length": F.length("bytes"),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(
        _CRLF, F.lit("WARC/1.1"), *lines, F.lit(""), F.col("bytes").cast("string")
    )


def _encode_chunked(payload: Column, size: int) -> Column:
    """Encode a payload with HTTP chunked transfer encoding."""

    def encode_chunk(chunk: Column) -> Column:
        return F.concat_ws(
            _CRLF, F.hex(F.length(chunk.bytes)), chunk.bytes.cast("string"), F.lit("")
        )

    return F.concat_ws(
        "",
        F.transform(_slice_bytes(payload, size), encode_chunk),
        F.lit("0" + 2 * _CRLF),
    ).cast("binary")


def _slice_bytes(data: Column, size: int) -> Column:
    """Split `data` into slices of at most `size`, with `bytes`, one-based `number`, `is_last` and `total_bytes`."""

    def build_slices(value: Column) -> Column:
        total = F.length(value)
        return F.transform(
            F.array_repeat(F.lit(0), F.ceil(total / size).cast("int")),
            lambda _, index: F.struct(
                F.substring(value, index * size + 1, size).alias("bytes"),
                (index + 1).alias("number"),
                (total - index * size <= size).alias("is_last"),
                total.alias("total_bytes"),
            ),
        )

    return let(data, build_slices)


def _new_record_id() -> Column:
    return F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))
