"""Executor-side functions that process Arrow batches of messages."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

from claimdock.codes import MessageStatus
from claimdock.formats import mime, xlsx

#: Parses a raw message into rows, each paired with its estimated size in cells.
ContentReader = Callable[[bytes], Iterable[tuple[tuple, int]]]

_CELLS_PER_BATCH = 200_000
#: Text length that uses roughly as much memory as one cell.
_TEXT_PER_CELL = 16
_EMPTY_CELL = ("empty", None, None)

HEADERS_TYPE = pa.struct(
    {
        "mail_sender": pa.string(),
        "subject": pa.string(),
        "date": pa.string(),
        "own_id": pa.binary(),
        "reply_id": pa.binary(),
    }
)


def read_headers(header_blocks: pa.Array) -> pa.Array:
    """Parse each message's headers into a `HEADERS_TYPE` struct."""

    def parse_headers(header_block: bytes | None) -> tuple:
        headers = mime.headers(header_block or b"")
        return (
            mime.decode_header_text(headers["from"], first_piece=True),
            mime.decode_header_text(headers["subject"]),
            headers["date"] if headers.get("date", "").isascii() else None,
            mime.extract_first_message_id(headers["message-id"]),
            mime.extract_first_message_id(headers["in-reply-to"]),
        )

    return pa.array(
        map(parse_headers, header_blocks.to_pylist()),
        HEADERS_TYPE,
        size=len(header_blocks),
    )


def attachment_rows(content: bytes) -> Iterator[tuple[tuple, int]]:
    """One (file_name, payload), with nulls if no attachment can be found."""
    try:
        yield mime.get_first_attachment(content), 1
    except mime.UnreadableMessageError:
        yield (None, None), 1


def sheet_rows(content: bytes, reach: int | None = None) -> Iterator[tuple[tuple, int]]:
    """Yield (file_name, status, row_idx, datemode, cells) per sheet row, or one row with an error status.

    If `reach` is set, rows are truncated to that many cells and blank rows other than row 0 are skipped.
    """
    try:
        file_name, payload = mime.get_first_attachment(content)
    except mime.UnreadableMessageError:
        yield (None, MessageStatus.OPEN_FAILED, None, None, None), 1
        return
    if payload is None:
        yield (file_name, MessageStatus.NO_ATTACHMENT, None, None, None), 1
    elif (sheet := xlsx.first_sheet(payload)) is None:
        yield (file_name, MessageStatus.OPEN_FAILED, None, None, None), 1
    elif not sheet.height:
        yield (file_name, MessageStatus.EMPTY_SHEET, None, None, None), 1
    else:
        width = min(sheet.width, reach or sheet.width)
        next_row_idx = 0
        for row_idx, sparse_cells in sheet.rows:
            for blank_idx in range(next_row_idx, min(row_idx, 1) if reach else row_idx):
                yield (
                    file_name,
                    MessageStatus.OPENED,
                    blank_idx,
                    sheet.datemode,
                    [_EMPTY_CELL] * width,
                ), width
            cells = [
                sparse_cells.get(position, _EMPTY_CELL) for position in range(width)
            ]
            text_length = len(file_name) + sum(
                [len(text) for _, _, text in cells if text]
            )
            yield (
                file_name,
                MessageStatus.OPENED,
                row_idx,
                sheet.datemode,
                cells,
            ), width + text_length // _TEXT_PER_CELL
            next_row_idx = row_idx + 1


def passed_over_workbooks(content: bytes) -> Iterator[tuple[tuple, int]]:
    """Yield (leaf_no, named, file_name, row_count) for each workbook other than the first attachment."""
    try:
        leaf_parts, attachment_seen = mime.get_leaf_parts(content), False
    except mime.UnreadableMessageError:
        return
    for leaf_no, part in enumerate(leaf_parts):
        name = mime.get_header_parameter(part, "name")
        has_name = name is not None
        if has_name and not attachment_seen:
            attachment_seen = True
        elif sheet := xlsx.first_sheet(mime.decode_payload(part)):
            file_name = (
                name
                if has_name
                else mime.get_header_parameter(part, "filename", "content-disposition")
            )
            yield (leaf_no, has_name, file_name, sheet.height), 1


def expand_content(
    reader: ContentReader, parsed_schema: pa.Schema
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that replaces `content` with the rows `reader` parses from it.

    Null content yields one row of nulls. Output batch size is bounded regardless of the sheet size
    or the length of the strings repeated across its rows.
    """

    def build_batch(
        passthrough: pa.RecordBatch, source_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        parsed_columns = [
            pa.array(values, field.type)
            for values, field in zip(zip(*rows), parsed_schema)
        ]
        names = [*passthrough.schema.names, *parsed_schema.names]
        return pa.record_batch(
            [*passthrough.take(source_indices).columns, *parsed_columns], names=names
        )

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        null_result = [((None,) * len(parsed_schema), 1)]
        for batch in batches:
            passthrough = batch.drop_columns("content")
            source_indices = []
            rows = []
            buffered_size = 0
            for source_idx, content in enumerate(batch["content"]):
                passthrough_size = (
                    passthrough.slice(source_idx, 1).nbytes // _TEXT_PER_CELL
                )
                for row, row_size in (
                    reader(content.as_py()) if content.is_valid else null_result
                ):
                    source_indices.append(source_idx)
                    rows.append(row)
                    buffered_size += row_size + passthrough_size
                    if buffered_size >= _CELLS_PER_BATCH:
                        yield build_batch(passthrough, source_indices, rows)
                        source_indices, rows, buffered_size = [], [], 0
            if rows:
                yield build_batch(passthrough, source_indices, rows)

    return expand_batches
