"""Term extraction for free text that has no spaces between words."""

from __future__ import annotations

from claimdock.functions.sql import literal

_TERM_PATTERN = literal(r"(?=(\p{IsHan}{2}|(?<!\p{IsLatin})\p{IsLatin}{3,}))")


def extract_terms(text: str) -> str:
    """Build SQL to extract distinct Chinese character bigrams and Latin words of three or more letters."""
    return f"array_distinct(regexp_extract_all(lower(nvl({text}, '')), {_TERM_PATTERN}, 1))"
