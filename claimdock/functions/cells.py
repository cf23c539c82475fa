"""Convert loosely typed spreadsheet cells to text, amounts and timestamps.

A cell is a `struct<kind, num, text>`. It is treated as empty if it is null, has an unknown kind, or
lacks the text or finite number its kind requires. Invalid conversions return null and never raise.

The functions take and return SQL expression strings, for use with `expr` or `selectExpr`. A wide
layout needs thousands of expression nodes, and SQL strings send them to the JVM in a single call.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce

from claimdock.functions.sql import literal, literals
from claimdock.tables import MONEY

NUMERIC_KINDS = ("number", "bool", "error")
KINDS = ("text", *NUMERIC_KINDS, "empty")

#: Characters stripped from keys: space, LF, tab and CR. Other whitespace is preserved.
BLANK_CHARS = " \n\t\r"
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

#: The epoch and first valid date of each date system. The 1900 system includes a nonexistent
#: leap day, so its dates before March 1900 are ambiguous.
DATE_SYSTEM_1900 = (date(1899, 12, 30), date(1900, 3, 1))
DATE_SYSTEM_1904 = (date(1904, 1, 1), date(1904, 1, 2))

_SECONDS_PER_DAY = 86_400
_DECIMAL_PATTERN = literal(
    r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
)
_DATE_PATTERN = literal(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")


def at(position: int) -> str:
    """Return the cell at `position` in the `cells` column, or null if the row is too short."""
    return f"get(cells, {position})"


def strip_blanks(text: str) -> str:
    """Remove all `BLANK_CHARS` from `text`. Unlike `translate`, `replace` avoids decoding the text."""
    return reduce(
        lambda expr, char: f"replace({expr}, {literal(char)})", BLANK_CHARS, text
    )


def get_text(cell: str) -> str:
    """Return the value of a text cell, or null for any other kind."""
    return f"IF({cell}.kind = 'text', {cell}.text, NULL)"


def has_number(cell: str, kinds: Sequence[str] = NUMERIC_KINDS) -> str:
    """Check that the cell is one of `kinds` and holds a finite number. May return null instead of false."""
    return (
        f"({cell}.kind IN ({literals(kinds)}) AND abs({cell}.num) < double('Infinity'))"
    )


def get_kind(cell: str) -> str:
    """Return the cell's kind (one of `KINDS`), treating malformed cells as empty."""
    return (
        f"IF({get_text(cell)} IS NOT NULL OR {has_number(cell)}, {cell}.kind, 'empty')"
    )


def is_non_empty(cell: str) -> str:
    """Check that the cell is neither empty nor ''. May return null instead of false."""
    return f"({cell}.kind = 'text' AND {cell}.text != '' OR {has_number(cell)})"


def as_text(cell: str, formatted_number: str | None = None) -> str:
    """Return text unchanged, or a number in its shortest plain form (7, not 7.0). '' becomes null.

    Pass `formatted_number` if the cell's `num` has already been formatted by `format_plain_numbers`.
    """
    return f"""CASE WHEN {cell}.kind = 'text' AND {cell}.text != '' THEN {cell}.text
                    {_when_numeric(cell, formatted_number)} END"""


def as_key(cell: str, formatted_number: str | None = None) -> str:
    """Return `as_text` with `BLANK_CHARS` removed, or null if the result is empty."""
    return f"""CASE WHEN {cell}.kind = 'text' AND ltrim({literal(BLANK_CHARS)}, {cell}.text) != ''
                    THEN {strip_blanks(f"{cell}.text")} {_when_numeric(cell, formatted_number)} END"""


def as_amount(cell: str) -> str:
    """Convert a number or ASCII decimal string to an amount, rounded to cents (half away from zero).

    Text is range-checked as a double first, since an extreme exponent would stall the decimal parser.
    """
    text_amount = f"""CASE WHEN NOT typed RLIKE {_DECIMAL_PATTERN} THEN NULL
                         WHEN abs(double(typed)) < 1e-3 THEN 0
                         WHEN abs(double(typed)) < 1e17 THEN try_cast(typed AS {MONEY}) END"""
    return f"""CASE {cell}.kind
               WHEN 'number' THEN try_cast({cell}.num AS {MONEY})
               WHEN 'text' THEN transform(array({cell}.text), typed -> {text_amount})[0] END"""


def as_date(cell: str, system: str) -> str:
    """Convert a date serial in the given `date_system` to a timestamp, rounded to seconds (half to even)."""
    serial = f"{cell}.num"
    seconds = f"floor({serial}) * {_SECONDS_PER_DAY}L + bigint(rint({serial} % 1d * {_SECONDS_PER_DAY}d))"
    return f"""CASE WHEN {cell}.kind = 'number' AND {serial} >= {system}.start AND {serial} < {system}.stop
                    THEN timestampadd(SECOND, {seconds}, {system}.day_zero) END"""


def strip_thousands_separators(cell: str) -> str:
    """Return the cell with commas between digits (as in 1,234.50) removed from its text."""
    text = f"regexp_replace({cell}.text, '(?<=[0-9]),(?=[0-9])', '')"
    return f"named_struct('kind', {cell}.kind, 'num', {cell}.num, 'text', {text})"


def parse_text_date(cell: str, system: str) -> str:
    """Parse yyyy-MM-dd text as a midnight timestamp, if it is a valid date in the given `date_system`."""
    midnight = f"try_cast({cell}.text AS timestamp_ntz)"
    return f"""CASE WHEN {get_text(cell)} RLIKE {_DATE_PATTERN}
                    AND timestampdiff(DAY, {system}.day_zero, {midnight}) >= {system}.start
                    THEN {midnight} END"""


def date_system(datemode: str) -> str:
    """Return the date system struct for `as_date`: 1904 if `datemode` is 1, otherwise 1900."""

    def build_struct(epoch: date, min_date: date) -> str:
        start = (min_date - epoch).days
        stop = (date.max - epoch).days + 1
        return f"""named_struct('day_zero', TIMESTAMP_NTZ '{epoch}',
            'start', {_min_date_serial(start)!r}d, 'stop', {_min_date_serial(stop)!r}d)"""

    return f"IF({datemode} = 1, {build_struct(*DATE_SYSTEM_1904)}, {build_struct(*DATE_SYSTEM_1900)})"


def format_plain_numbers(numbers: str) -> str:
    """Format an array of doubles in their shortest plain form, with a fast path if all are integers."""
    integers = f"try_cast({numbers} AS array<bigint>)"
    in_safe_range = f"greatest(array_max({numbers}), -array_min({numbers}), 0d) < 1e15"
    return f"""IF({in_safe_range} AND CAST({integers} AS array<double>) = {numbers},
                  CAST({integers} AS array<string>),
                  transform({numbers}, number -> {_format_plain_number("number")}))"""


def _when_numeric(cell: str, formatted_number: str | None) -> str:
    formatted_number = formatted_number or _format_plain_number(f"{cell}.num")
    return f"WHEN {cell}.kind IN ({literals(NUMERIC_KINDS)}) THEN {formatted_number}"


def _min_date_serial(day: int) -> float:
    """Return the smallest date serial that falls on `day` after rounding to seconds."""
    serial = math.nextafter(day - 0.5 / _SECONDS_PER_DAY, 0)
    while round(serial % 1 * _SECONDS_PER_DAY) < _SECONDS_PER_DAY:
        serial = math.nextafter(serial, day)
    return serial


def _format_plain_number(number: str) -> str:
    """Format a finite `number` with the fewest digits that round-trip, without scientific notation.

    Casting a double to a string guarantees neither. Instead, split the number into an integer
    significand and a power of ten, then round off trailing digits while the value still round-trips.
    """
    magnitude = f"abs({number})"
    is_integer = f"{number} = rint({number})"
    scientific = f"split(replace(format_string('%.16e', {magnitude}), '.'), 'e')"
    parts = f"""IF({is_integer} AND {magnitude} < 9.2e18,
        named_struct('digits', bigint({magnitude}), 'power', 0),
        named_struct('digits', bigint({scientific}[0]), 'power', int({scientific}[1]) - 16))"""
    nearest, ceiling = (
        f"(parts.digits + {offset}) DIV unit * unit"
        for offset in ("unit DIV 2", "unit - 1")
    )
    candidates = f"filter(array({nearest}, {ceiling}), d -> double(d || 'e' || parts.power) = {magnitude})"
    shortest = f"""aggregate(
        array({", ".join(f"{10**places}L" for places in range(1, 17))}), parts.digits,
        (best, unit) -> coalesce(get({candidates}, 0), best),
        best -> {_expand_exponent("string(best)", "parts.power")})"""
    return f"""CASE WHEN {is_integer} AND {magnitude} < 1e15 THEN string(bigint({number}))
        WHEN {magnitude} < double('Infinity')
        THEN IF({number} < 0, '-', '') || transform(array({parts}), parts -> {shortest})[0] END"""


def _expand_exponent(digits: str, exponent: str) -> str:
    """Format `digits` * 10^`exponent` in plain decimal notation, without redundant zeros."""
    padded = f"repeat('0', 1 - {exponent} - length({digits})) || {digits} || repeat('0', {exponent})"
    with_decimal_point = (
        f"overlay({padded}, '.', greatest(length({digits}) + {exponent}, 1) + 1, 0)"
    )
    return f"rtrim('.', rtrim('0', {with_decimal_point}))"
