from __future__ import annotations

import gzip
import random
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1
from io import BytesIO

import pyarrow.parquet as pq
import pytest

from claimdock.llm import queries, warc
from claimdock.llm.warc.framing import (
    MALFORMED_HEADER,
    extract_http_payload,
    split_records,
)
from claimdock.llm.warc.reading import MAX_WHOLE_FILE_BYTES
from tests.llm.corpus import add_conflicting_columns, random_text
from tests.support.compare import assert_same_rows, create_isolated_session

# All archives, pages and URLs here are synthetic, and some are intentionally corrupted.
PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5\r\nhello\r\n7;note=1\r\n\r\nworld\r\n0\r\nExpires: never\r\n\r\n"
)


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def make_record(block: bytes, **fields) -> bytes:
    lines = [
        f"WARC-{name.replace('_', '-')}: {value}"
        for name, value in fields.items()
        if value is not None
    ]
    lines += [
        "Content-Type:",
        " application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_segments(
    record_id: str, block: bytes = CHUNKED_RESPONSE, total: int | None = None, **fields
) -> list[bytes]:
    first, *rest = (block[offset : offset + 8] for offset in range(0, len(block), 8))
    records = [
        make_record(
            first, Type="response", Record_ID=record_id, Segment_Number=1, **fields
        )
    ]
    for number, part in enumerate(rest, 2):
        total_length = (total or len(block)) if number > len(rest) else None
        segment_headers = {
            "Segment_Origin_ID": record_id,
            "Segment_Number": number,
            "Segment_Total_Length": total_length,
        }
        records.append(
            make_record(
                part,
                Type="continuation",
                Record_ID=f"{record_id}-{number}",
                **segment_headers,
            )
        )
    return records


@pytest.mark.parametrize(
    "block, payload",
    [
        (CHUNKED_RESPONSE, b"hello\r\nworld"),
        (b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\n0\r\nx", b"0\r\nx"),
        (CHUNKED_HEADERS + b"0\r\n\r\n", b""),
        (CHUNKED_HEADERS + b"5\r\nhello\r\n", None),
        (CHUNKED_HEADERS + b"4\r\nhello\r\n0\r\n\r\n", None),
        (CHUNKED_HEADERS + b"FFFF\r\nhello", None),
        (CHUNKED_HEADERS + b"-1\r\n\r\n0\r\n\r\n", None),
    ],
)
def test_decodes_valid_chunked_encoding_and_rejects_malformed(block, payload):
    assert extract_http_payload(block) == payload


def test_parsing_resumes_after_malformed_records():
    valid_record = make_record(b"WARC/1.0\r\n\r\n", Type="resource")
    content = valid_record.join(
        [
            b"",
            b"junk\r\nmore\r\n",
            b"WARC/1.0\r\nContent-Length: x\r\n\r\n",
            valid_record[:-9],
        ]
    )
    assert [
        header is MALFORMED_HEADER for header, _ in split_records(BytesIO(content))
    ] == [False, True] * 3
    assert (
        list(split_records(BytesIO(gzip.compress(valid_record)[:-5])))[-1][0]
        is MALFORMED_HEADER
    )


CORRUPTIONS = {
    "header": lambda member: b"??" + member[2:],
    "data": lambda member: member[:10] + b"\xff" * 8 + member[18:],
    "checksum": lambda member: member[:-8] + bytes(8),
    "cut_off": lambda member: member[:20],
    "overwritten": lambda member: random.Random(0).randbytes(50_000),
}


@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_corrupt_gzip_member_does_not_affect_other_records(damage):
    blocks = [random_text(n, 100).encode() for n in range(5)]
    members = [
        gzip.compress(make_record(block, Type="resource"), mtime=0) for block in blocks
    ]
    members[2] = CORRUPTIONS[damage](members[2])
    records = split_records(BytesIO(b"".join(members) + bytes(40_000)))
    blocks[2] = None
    assert [
        None if header is MALFORMED_HEADER else block for header, block in records
    ] == blocks


@pytest.mark.parametrize("member_bytes", [1_000, 70_000, 10_000_000])
def test_parses_records_not_aligned_with_gzip_members(member_bytes):
    blocks = [b"", random.Random(0).randbytes(100_000), b"x" * 3_000_000, b"end"]
    content = b"".join(make_record(block, Type="resource") for block in blocks)
    members = (
        gzip.compress(content[offset : offset + member_bytes])
        for offset in range(0, len(content), member_bytes)
    )
    assert [block for _, block in split_records(BytesIO(b"".join(members)))] == blocks


def test_streaming_large_files_matches_whole_file_read(spark, tmp_path):
    first, *rest = make_segments("spread")
    (tmp_path / "small.warc").write_bytes(first)
    (tmp_path / "large 100%.warc").write_bytes(b"".join(rest[::2]) + b"junk")
    (tmp_path / "large.warc.gz").write_bytes(
        b"junk".join(map(gzip.compress, rest[1::2])) + b"junk"
    )
    limits = dict.fromkeys(
        [MAX_WHOLE_FILE_BYTES.key, "spark.sql.sources.binaryFile.maxLength"], len(first)
    )
    streamed_df, whole_file_df = (
        warc.read_captures(session, str(tmp_path))
        for session in (create_isolated_session(spark, limits), spark)
    )
    assert_same_rows(streamed_df, map(tuple, whole_file_df.collect()))
    assert_same_rows(
        streamed_df.filter("status = 'ok'").select("payload"), [(b"hello\r\nworld",)]
    )


def test_segments_across_files_are_reassembled_and_validated(spark, tmp_path):
    records = [
        *make_segments(
            "sound", Payload_Digest="sha1:" + digest(b"hello\r\nworld"), Page_ID=7
        ),
        *make_segments("twice") * 2,
        *make_segments("headless")[1:],
        *make_segments("endless")[:-1],
        *make_segments("gap")[:3] + make_segments("gap")[4:],
        *make_segments("conflict")
        + make_segments("conflict", CHUNKED_RESPONSE.replace(b"hello", b"jello")),
        *make_segments("short", total=len(CHUNKED_RESPONSE) + 1),
        *make_segments("unframed", CHUNKED_HEADERS + b"hello"),
        *make_segments("altered", Payload_Digest="sha1:" + digest(b"other")),
        make_record(
            CHUNKED_HEADERS, Type="revisit", Record_ID="again", Refers_To="sound"
        ),
        make_record(
            CHUNKED_HEADERS, Type="revisit", Record_ID="orphan", Refers_To="gap"
        ),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "plain.warc").write_bytes(b"".join(records[::2]) + b"junk")
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2]))
    )
    captures_df = warc.resolve_revisits(warc.read_captures(spark, str(tmp_path)))
    expected = [
        *(
            (record_id, "ok", b"hello\r\nworld", None)
            for record_id in ("sound", "twice")
        ),
        *(
            (record_id, "missing_segment", None, None)
            for record_id in ("headless", "endless", "gap")
        ),
        ("conflict", "conflicting_segments", None, None),
        ("short", "length_mismatch", None, None),
        ("unframed", "bad_chunking", None, None),
        ("altered", "digest_mismatch", b"hello\r\nworld", None),
        ("again", "ok", b"hello\r\nworld", 7),
        ("orphan", "unresolved_revisit", None, None),
        (None, "malformed", None, None),
    ]
    assert_same_rows(
        captures_df.select("record_id", "status", "payload", "refers_to"), expected
    )


def make_single_origin_segments(
    spark, num_rows: int, number_expr: str, block: str, total: int
):
    header_expr = f"""map('warc-type', 'continuation', 'warc-segment-origin-id', 'hot',
                     'warc-segment-number', string({number_expr}), 'warc-segment-total-length', '{total}')"""
    return spark.range(num_rows).selectExpr(
        f"{header_expr} AS header", f"binary({block}) AS block"
    )


def test_invalid_record_over_max_value_size_is_not_materialized(spark):
    records_df = make_single_origin_segments(
        spark, 34_000, "id + 1", "repeat('x', 65536)", total=100
    )
    result_df = warc.reassemble(records_df).select(
        "record_id", "block", "segments", "status"
    )
    assert_same_rows(result_df, [("hot", None, 34_000, "length_mismatch")])


@pytest.mark.parametrize(
    "number", ["id", "id + 2", "2 * id - 1", "nullif(id, 0)", "nullif(id, id)"]
)
def test_segment_numbers_must_be_contiguous_from_one(spark, number):
    result_df = warc.reassemble(
        make_single_origin_segments(spark, 3, number, "'x'", total=3)
    )
    assert_same_rows(result_df.select("block", "status"), [(None, "missing_segment")])


def test_large_record_segment_offsets_match_reassembled_block(strained):
    parts = [str(n).encode() for n in range(300)]
    full_block = b"".join(parts)
    records_df = make_single_origin_segments(
        strained, 600, "id % 300 + 1", "string(id % 300)", total=len(full_block)
    )
    expected = [
        ("hot", n + 1, sum(map(len, parts[:n])), part) for n, part in enumerate(parts)
    ]
    assert_same_rows(warc.place_segments(records_df), expected)
    assert_same_rows(
        warc.reassemble(records_df).select("block", "status"), [(full_block, "ok")]
    )


def test_edge_case_pages_round_trip_with_small_segments_and_chunks(strained, tmp_path):
    htmls = [
        "é中🙂" * 50,
        "\r\n\r\nWARC/1.1\r\n0\r\n\r\n\x00",
        random_text(0, 20_000),
        "ab",
        "ab",
        None,
        "",
    ]
    pages = [(n, f"http://example.test/{n}", html) for n, html in enumerate(htmls)]
    pages += [
        (None, None, htmls[0]),
        pages[1],
        (9, "http://example.test/\r\nWARC-Type: x", htmls[0]),
    ]
    options = {
        "segment_bytes": 61,
        "chunk_bytes": 7,
        "least_revisit_bytes": 3,
        "file_bytes": 20_000,
    }
    pages_df = add_conflicting_columns(strained.createDataFrame(pages, PAGES_SCHEMA))
    archive_dir = f"{tmp_path}/archives"
    warc.write_archives(
        pages_df, archive_dir, captured_at=datetime(2024, 5, 6, tzinfo=UTC), **options
    )

    captures_df = warc.resolve_revisits(
        warc.read_captures(strained, archive_dir)
    ).filter("status = 'ok'")
    expected = [
        (page_id, url, (html or "").encode(), "response", None)
        for page_id, url, html in pages[:7]
    ] + [
        (None, "about:blank", htmls[0].encode(), "revisit", 0),
        (1, pages[1][1], htmls[1].encode(), "revisit", 1),
        (9, "http://example.test/%0D%0AWARC-Type: x", htmls[0].encode(), "revisit", 0),
    ]
    assert_same_rows(
        captures_df.select("page_id", "url", "payload", "record_type", "refers_to"),
        expected,
    )
    contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("archives/*.gz")
    ]
    assert len(contents) > 8 and all(
        text.endswith(b"\r\n\r\n") for text in contents if text
    )
    assert b"\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n" in max(contents)


def test_archive_round_trip_returns_metadata_for_every_page(
    spark, sample_dir, tmp_path
):
    pages = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]
    longest_html = max((html for _, _, html in pages), key=len)
    pages += [
        (page_id, None, html)
        for page_id, html in enumerate([None, "", None, *[longest_html] * 150], 10_000)
    ]
    spark.createDataFrame(pages, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        type_and_ref = (
            ("response", None)
            if first_id_by_payload.setdefault(payload, page_id) == page_id
            else ("revisit", first_id_by_payload[payload])
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_ref, "ok"))
    result_df = queries.archive_round_trip(spark, str(tmp_path))
    assert_same_rows(result_df.drop("segments"), expected)
    assert not result_df.filter("segments > 1").isEmpty()
