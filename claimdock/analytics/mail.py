"""Audits of raw mail: arrival order, duplicate attachments, skipped workbooks and reply threads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.operators.graph import find_roots
from claimdock.operators.mail import (
    decode_mail_headers,
    extract_attachments,
    parse_envelopes,
    passed_over_workbooks,
)
from claimdock.operators.skew import (
    join_group_aggregates,
    count_before,
    first_before,
    with_group_size,
    with_running_aggregates,
)
from claimdock.runtime import materialize

_ARRIVAL_ORDER = ["arrived_at", "message_id"]


def build_inventory(mail: DataFrame) -> DataFrame:
    """Return each message's size, SHA-256 digest and arrival sequence number."""
    metadata = mail.selectExpr(
        "message_id", "arrived_at", *size_and_digest_exprs("content")
    )
    numbered = with_running_aggregates(
        metadata, [], _ARRIVAL_ORDER, earlier=count_before()
    )
    return numbered.selectExpr(*metadata.columns, "earlier + 1 AS arrival_no")


def size_and_digest_exprs(column: str) -> list[str]:
    return [f"bigint(length({column})) AS size_bytes", f"sha2({column}, 256) AS sha256"]


def find_duplicate_attachments(mail: DataFrame) -> DataFrame:
    """Find messages whose attachment duplicates an earlier one. Only digests are shuffled, not payloads."""
    envelopes = parse_envelopes(mail).drop("subject", "error")
    attachments = extract_attachments(envelopes).filter("length(payload) > 0")
    return (
        with_running_aggregates(
            attachments.selectExpr(
                *_ARRIVAL_ORDER,
                "mail_sender",
                "mail_time",
                "sha2(payload, 256) AS digest",
            ),
            ["digest"],
            _ARRIVAL_ORDER,
            copy_no=count_before(),
            original=first_before(_ARRIVAL_ORDER, "mail_sender", "mail_time"),
        )
        .filter("copy_no > 0")
        .selectExpr(
            "message_id",
            "original.message_id AS first_message_id",
            "copy_no",
            "(mail_sender = original.mail_sender) IS TRUE AS same_sender",
            "(mail_time = original.mail_time) IS TRUE AS same_mail_time",
        )
    )


def find_skipped_workbooks(mail: DataFrame) -> DataFrame:
    """Find readable workbooks that loads skip because they are unnamed or not the first attachment."""
    return passed_over_workbooks(mail.select("message_id", "content")).selectExpr(
        "message_id",
        "leaf_no",
        "IF(named, 'not_first', 'unnamed') reason",
        "file_name",
        "row_count",
    )


def build_threads(mail: DataFrame) -> DataFrame:
    """Resolve each message's parent from In-Reply-To, along with its thread root, depth and thread size.

    The parent is the first message with the referenced ID, and must have arrived before the reply.
    """
    messages = mail.select(*_ARRIVAL_ORDER, decode_mail_headers().alias("headers"))
    messages = materialize(
        messages.select(*_ARRIVAL_ORDER, "headers.own_id", "headers.reply_id")
    )
    arrival_key = F.struct(*_ARRIVAL_ORDER)
    first_per_id = (
        messages.groupBy("own_id").agg(F.min(arrival_key)).toDF("reply_id", "owner")
    )
    parent_edges = materialize(
        join_group_aggregates(
            messages.filter("reply_id IS NOT NULL"), first_per_id, ["reply_id"]
        )
        .filter(F.col("owner") < arrival_key)
        .selectExpr("message_id AS node", "owner.message_id AS parent")
    )
    threaded_messages = (
        messages.selectExpr("message_id AS node")
        .join(parent_edges.join(find_roots(parent_edges), "node"), "node", "left")
        .selectExpr(
            "node AS message_id",
            "parent AS parent_message_id",
            "nvl(root, node) AS root_message_id",
            "nvl(depth, 0) AS depth",
        )
    )
    return with_group_size(threaded_messages, ["root_message_id"], "thread_size")
