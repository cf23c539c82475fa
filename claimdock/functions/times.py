"""Email date handling and calendar arithmetic on TIMESTAMP_NTZ, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The only UTC offset accepted in a Date header. Timestamps are stored as local time at this offset.
MAIL_UTC_OFFSET = "+0800"

_WEEKDAYS = "mon tue wed thu fri sat sun".split()
_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_DATE_HEADER_PATTERN = (
    rf"(?i)\A(?:{'|'.join(_WEEKDAYS)}),\s+(\d\d?)\s+({'|'.join(_MONTHS)})\s+(?!0000)(\d{{4}})"
    rf"\s+(\d\d?):(\d\d?):([0-5]?\d)\s+\Q{MAIL_UTC_OFFSET}\E\z"
)


def parse_mail_date(header: Column) -> Column:
    """Parse a header like 'Tue, 02 Jan 2024 09:00:00 +0800' as local time, or return null if invalid.

    The weekday is required but is not validated against the date.
    """
    day, month, year, *time_parts = (
        F.regexp_extract(header, _DATE_HEADER_PATTERN, i) for i in range(1, 7)
    )
    month_num = F.find_in_set(F.lower(month), F.lit(",".join(_MONTHS)))
    return F.try_make_timestamp_ntz(
        *(part.try_cast("int") for part in (year, month_num, day, *time_parts))
    )


def format_mail_date(timestamp: Column) -> Column:
    """Format a Date header in English with the correct weekday. Inverse of `parse_mail_date`.

    The time of day is taken from a string cast, since `date_format` would shift a time that falls in a
    daylight saving gap of the session time zone.
    """
    date_part = F.date_format(timestamp.cast("date"), "EEE, dd MMM yyyy ")
    return F.concat(
        date_part,
        F.substring(timestamp.cast("string"), 12, 8),
        F.lit(f" {MAIL_UTC_OFFSET}"),
    )


def truncate_to_day(column: str) -> Column:
    return F.col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(column), "month")


def truncate_to_quarter(column: str) -> Column:
    """Return the first day of the calendar quarter."""
    return F.trunc(truncate_to_day(column), "quarter")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference between two timestamps in whole seconds."""
    return (end - start).cast("bigint")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain `lit` would apply the time zone of the Python process."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
