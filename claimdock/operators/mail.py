"""Parse raw messages, route them to feeds, and extract attachments and sheet rows.

Each transformation takes a DataFrame with the raw bytes in `content` and preserves its other columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from claimdock.codes import MessageStatus
from claimdock.feeds import Feed
from claimdock.formats import tasks
from claimdock.functions.sql import literal
from claimdock.functions.times import parse_mail_date
from claimdock.tables import CELLS


def decode_mail_headers() -> Column:
    """Decode headers to a `tasks.HEADERS_TYPE` struct. Only headers leave the JVM, not attachments."""
    header_section = F.expr(r"binary(substring_index(string(content), '\r\n\r\n', 1))")
    decode_udf = F.arrow_udf(tasks.read_headers, from_arrow_type(tasks.HEADERS_TYPE))
    # Prevent the optimizer from duplicating the UDF call in every filter on a header.
    return decode_udf.asNondeterministic()(header_section)


def parse_envelopes(mail: DataFrame) -> DataFrame:
    """Add `mail_sender`, `subject`, `mail_time` and an `error` listing missing or unreadable headers.

    The sender is the first segment of the From header: the display name alone if it is encoded, or
    the entire header if it is plain text.
    """
    invalid_headers_sql = """concat_ws(', ', IF(mail_sender IS NULL, 'From', NULL),
        IF(subject IS NULL, 'Subject', NULL), IF(mail_time IS NULL, 'Date', NULL))"""
    return (
        mail.withColumn("_headers", decode_mail_headers())
        .select(
            *mail.columns,
            "_headers.mail_sender",
            "_headers.subject",
            parse_mail_date(F.col("_headers.date")).alias("mail_time"),
        )
        .withColumn(
            "error",
            F.expr(f"'missing or unreadable: ' || nullif({invalid_headers_sql}, '')"),
        )
    )


def with_reply_address(mail: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Add `reply_to` for allowlisted senders, matched case-insensitively; it is null for all others.

    A display name is easy to forge, so this is a filter and not authentication.
    """
    join_condition = F.lower("mail_sender") == F.col("sender_key")
    return mail.join(
        allowlist.select("sender_key", "reply_to"), join_condition, "left"
    ).drop("sender_key")


def filter_and_route(
    envelopes: DataFrame, allowlist: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Add `reply_to`, `status` and, for routed mail, the `feeds` whose keyword appears in the subject."""
    matched_feeds_sql = ", ".join(
        f"IF(contains(subject, {literal(feed.keyword)}), {literal(feed.name)}, NULL)"
        for feed in feeds
    )
    status_sql = f"""CASE WHEN mail_sender IS NULL THEN '{MessageStatus.BAD_HEADER}'
                      WHEN reply_to IS NULL THEN '{MessageStatus.UNKNOWN_SENDER}'
                      WHEN subject IS NULL OR mail_time IS NULL THEN '{MessageStatus.BAD_HEADER}'
                      WHEN size(feeds) = 0 THEN '{MessageStatus.UNROUTED}'
                      ELSE '{MessageStatus.ROUTED}' END"""
    return (
        with_reply_address(envelopes, allowlist)
        .withColumn("feeds", F.expr(f"array_compact(array({matched_feeds_sql}))"))
        .withColumn("status", F.expr(status_sql))
        .withColumn(
            "feeds", F.expr(f"IF(status = '{MessageStatus.ROUTED}', feeds, NULL)")
        )
    )


def explode_feeds(routed: DataFrame) -> DataFrame:
    """Explode to one row per message and `feed`. An unrouted message gets one row with a null feed."""
    return routed.withColumn("feed", F.explode_outer("feeds")).drop("feeds")


def extract_attachments(mail: DataFrame) -> DataFrame:
    """Replace `content` with the `file_name` and `payload` of the first named MIME part, or nulls."""
    return _expand_content(
        mail, tasks.attachment_rows, "file_name string, payload binary"
    )


def read_workbooks(mail: DataFrame, reach: int | None = None) -> DataFrame:
    """Replace `content` with the rows of the attachment's first sheet.

    A message whose `sheet_status` is not 'ok' gets a single row without cells. Attachments are
    extracted and parsed in the same task, so their bytes are never shuffled or stored.

    A load ignores blank rows and cells beyond its feeds' column limit, `reach`. If `reach` is given,
    both are skipped, so that one distant cell does not produce billions of empty ones.
    """
    added_ddl = f"file_name string, sheet_status string, row_idx bigint, datemode int, cells {CELLS}"
    return _expand_content(mail, partial(tasks.sheet_rows, reach=reach), added_ddl)


def passed_over_workbooks(mail: DataFrame) -> DataFrame:
    """Replace `content` with one row per readable workbook that is not the first named MIME part."""
    added_ddl = "leaf_no int, named boolean, file_name string, row_count bigint"
    return _expand_content(mail, tasks.passed_over_workbooks, added_ddl)


def _expand_content(
    mail: DataFrame, reader: tasks.ContentReader, added_ddl: str
) -> DataFrame:
    added_schema = StructType.fromDDL(added_ddl)
    output_schema = StructType([*mail.drop("content").schema, *added_schema])
    return mail.mapInArrow(
        tasks.expand_content(reader, to_arrow_schema(added_schema)), output_schema
    )
