"""Parse the headers and attachments of a single message with the `email` package."""

from __future__ import annotations

import re
from collections.abc import Iterator
from email.errors import MessageError
from email.header import decode_header
from email.message import Message
from email.parser import BytesParser
from email.policy import Compat32

_ENCODED_WORD_PATTERN = r"=\?[^?\s]*\?[bBqQ]\?[^?]*\?="
_ADJACENT_WORDS_PATTERN = re.compile(
    rf"({_ENCODED_WORD_PATTERN}(?:[ \t]*{_ENCODED_WORD_PATTERN})*)"
)
_DECODE_ERRORS = (LookupError, ValueError, MessageError)


class UnreadableMessageError(Exception):
    """Raised when a message's MIME structure cannot be parsed, e.g. because it is nested too deeply."""


class _UnfoldedHeaderPolicy(Compat32):
    """Policy that unfolds and trims header values while preserving their 8-bit bytes."""

    def header_fetch_parse(self, name: str, value: str) -> str:
        return value.replace("\r", "").replace("\n", "").strip()


def headers(content: bytes) -> Message:
    return BytesParser(policy=_UnfoldedHeaderPolicy()).parsebytes(
        content, headersonly=True
    )


def get_leaf_parts(content: bytes) -> list[Message]:
    """Return the non-multipart parts in depth-first order, including those of attached messages."""
    try:
        message = BytesParser(policy=_UnfoldedHeaderPolicy()).parsebytes(content)
        return [part for part in message.walk() if not part.is_multipart()]
    except (RecursionError, TypeError, *_DECODE_ERRORS) as exc:
        raise UnreadableMessageError from exc


def decode_header_text(value: str | None, first_piece: bool = False) -> str | None:
    """Decode a header's encoded words. Return None if the header is missing or undecodable.

    With `first_piece`, return only the first chunk: the leading plain text or encoded words of one charset.
    """
    if value is None:
        return None
    try:
        chunks = _iter_header_chunks(_bytes(value).decode().strip())
        return next(chunks, "") if first_piece else "".join(chunks)
    except _DECODE_ERRORS:
        return None


def extract_first_message_id(value: str | None) -> bytes | None:
    """Return the first `<...>` message ID in a header as raw bytes."""
    match = re.search(r"<[^<>]*>", value or "")
    return _bytes(match.group()) if match else None


def get_header_parameter(
    part: Message, name: str, header: str = "content-type"
) -> str | None:
    """Return a decoded header parameter, its raw text if decoding fails, or None if missing or empty."""
    try:
        value = part.get_param(name, header=header)
        if isinstance(value, tuple):
            charset, _, text = value
            return _decode(text.encode("latin-1", "surrogateescape"), charset) or None
    except (TypeError, *_DECODE_ERRORS):
        sections = re.findall(
            rf';\s*{name}\*[\d*]*\s*=\s*"?([^;"]*)', part[header], re.IGNORECASE
        )
        value = "".join(sections)
    if not value:
        return None
    try:
        return "".join(_iter_header_chunks(_bytes(value).decode()))
    except _DECODE_ERRORS:
        return _bytes(value).decode(errors="replace")


def decode_payload(part: Message) -> bytes:
    """Return the part's payload, decoded according to its Content-Transfer-Encoding."""
    return part.get_payload(decode=True) or b""


def get_first_attachment(content: bytes) -> tuple[str, bytes] | tuple[None, None]:
    """Return the name and payload of the first leaf part with a Content-Type name, regardless of media type."""
    for part in get_leaf_parts(content):
        if (name := get_header_parameter(part, "name")) is not None:
            return name, decode_payload(part)
    return None, None


def _iter_header_chunks(text: str) -> Iterator[str]:
    # Pass only encoded words to decode_header, because it corrupts adjacent non-ASCII text.
    for index, segment in enumerate(_ADJACENT_WORDS_PATTERN.split(text)):
        if index % 2:
            yield from (
                _decode(data, charset) for data, charset in decode_header(segment)
            )
        elif segment:
            yield segment


def _decode(data: bytes, charset: str | None) -> str:
    """Decode strictly. The UTF-8 round trip rejects lone surrogates, which Spark cannot represent."""
    return data.decode((charset or "utf-8").partition("*")[0]).encode().decode()


def _bytes(value: str) -> bytes:
    return value.encode("ascii", "surrogateescape")
