"""Status, error and action codes stored in the tables."""


class MessageStatus:
    """Processing status of a message. Every status except `LOADED` leaves it pending."""

    BAD_HEADER = "bad_header"
    UNKNOWN_SENDER = "unknown_sender"
    UNROUTED = "unrouted"
    ROUTED = "routed"
    NO_ATTACHMENT = "no_attachment"
    OPEN_FAILED = "open_failed"
    EMPTY_SHEET = "empty_sheet"
    OPENED = "ok"
    LOADED = "loaded"


class FileRejectReason:
    """Reason an inbox file was not accepted as a message."""

    BAD_NAME = "bad_name"
    REPEATED_ID = "repeated_id"


class RowErrorCode:
    """Reason a sheet row failed validation."""

    SHORT_ROW = "short_row"
    BAD_DATE = "bad_date"
    BAD_NUMBER = "bad_number"
    MISSING_REQUIRED = "missing_required"
    TOO_LONG = "too_long"


class MergeAction:
    """Action an upsert applied to a row."""

    INSERTED = "inserted"
    UPDATED = "updated"
    SKIPPED = "skipped"
    UNTOUCHED = "untouched"
