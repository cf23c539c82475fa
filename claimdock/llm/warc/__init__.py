"""Read and write web archives (WARC 1.1) with segmented records, chunked HTTP bodies and revisits."""

from claimdock.llm.warc.reading import (
    place_segments,
    read_captures,
    read_records,
    reassemble,
    resolve_revisits,
)
from claimdock.llm.warc.writing import payload_digest, write_archives

__all__ = [
    "payload_digest",
    "place_segments",
    "read_captures",
    "read_records",
    "reassemble",
    "resolve_revisits",
    "write_archives",
]
