"""Ledger queries that determine which messages are pending and which replies are due."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.codes import MessageStatus
from claimdock.functions.replies import (
    CHINESE,
    LINE_BREAK,
    Wording,
    encoded_words,
    reply_body,
    reply_subject,
)
from claimdock.functions.times import format_mail_date
from claimdock.runtime import (
    BYTES_PER_ID,
    broadcast_if_small,
    materialize,
    force_shuffle_join,
)

#: Ledger rows with the same values in these columns are duplicates.
ATTEMPT_KEYS = ["message_id", "feed", "run_at"]

IS_LOADED = f"status = '{MessageStatus.LOADED}'"

#: Statuses that trigger a reply to the sender.
REPLY_STATUSES = (
    MessageStatus.LOADED,
    MessageStatus.OPEN_FAILED,
    MessageStatus.EMPTY_SHEET,
)

_SMALL_BATCH_ROWS_PER_CORE = 2000
#: File pruning is applied to a mailbox table scan only if at most this many files have pending mail.
_MAX_FILES_FOR_PRUNING = 10_000


def get_pending_messages(mail: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return messages that were never loaded. A load for any feed permanently marks a message as processed."""
    return exclude_processed_messages(mail, ledger.filter(IS_LOADED))


def exclude_processed_messages(mail: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the messages whose ID is not in `processed`, deduplicated by message ID.

    Only IDs are compared, and files that contain only processed mail are pruned from further reads.
    Usually either the pending or the processed side is small and is broadcast, which avoids shuffling
    the content of a large mailbox. A small pending batch is repartitioned across all cores.
    """
    file_id = _source_file_id_expr(mail)
    processed_ids = processed.selectExpr("message_id", "true AS done").distinct()
    ids = mail.groupBy("message_id").agg(
        F.count("*").alias("copies"), F.min(F.expr(file_id)).alias("file")
    )
    ids = materialize(ids.join(force_shuffle_join(processed_ids), "message_id", "left"))
    n_processed, n_pending, has_duplicates, pending_files = ids.selectExpr(
        "count(done)",
        "count_if(done IS NULL)",
        "any(done IS NULL AND copies > 1)",
        f"slice(collect_set(IF(done, NULL, file)), 1, {_MAX_FILES_FOR_PRUNING + 1})",
    ).first()
    if (
        n_processed
        and not has_duplicates
        and len(pending_files) <= _MAX_FILES_FOR_PRUNING
    ):
        mail = mail.filter(
            f"{file_id} IN ({', '.join(map(str, pending_files)) or 'NULL'})"
        )
    id_filter, how = (
        ("done", "left_anti")
        if n_processed < n_pending
        else ("done IS NULL", "left_semi")
    )
    pending = mail.join(
        broadcast_if_small(
            ids.filter(id_filter), min(n_processed, n_pending) * BYTES_PER_ID
        ),
        "message_id",
        how,
    )
    if has_duplicates:
        first_row = F.min(F.struct(*pending.drop("message_id").columns)).alias("first")
        pending = (
            pending.groupBy("message_id").agg(first_row).select("message_id", "first.*")
        )
    n_cores = mail.sparkSession.sparkContext.defaultParallelism
    return (
        pending.repartition(n_cores, "message_id")
        if n_pending <= n_cores * _SMALL_BATCH_ROWS_PER_CORE
        else pending
    )


def get_pending_with_attempts(mail: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return pending messages with their attempt count and the time of the last attempt."""
    attempt_stats = ledger.groupBy("message_id").agg(
        F.expr(f"any({IS_LOADED}) AS loaded"),
        F.count_distinct("run_at").alias("attempts"),
        F.max("run_at").alias("last_run_at"),
    )
    return (
        mail.join(attempt_stats, "message_id", "left")
        .filter("loaded IS NOT TRUE")
        .selectExpr(
            "message_id",
            "arrived_at",
            "coalesce(attempts, 0) AS attempts",
            "last_run_at",
        )
    )


def receipts(ledger: DataFrame, wording: Wording = CHINESE) -> DataFrame:
    """Build one outbox row per ledger row that requires a reply. Nothing is sent."""
    return ledger.filter(
        F.col("reply_to").isNotNull() & F.col("status").isin(*REPLY_STATUSES)
    ).select(
        *ATTEMPT_KEYS,
        F.col("mail_sender").alias("to_name"),
        F.col("reply_to").alias("to_address"),
        reply_subject(wording).alias("subject"),
        reply_body(wording).alias("body"),
    )


def build_reply_messages(outbox: DataFrame, from_address: str) -> DataFrame:
    """Render each outbox row as a plain-text MIME message in `content`, ready for a mail relay to send."""
    sanitized_address = F.regexp_replace("to_address", r"[\r\n<>]", "")
    headers = {
        "From": F.lit(from_address),
        "To": F.format_string(
            f"%s{LINE_BREAK} <%s>", encoded_words(F.col("to_name")), sanitized_address
        ),
        "Subject": encoded_words(F.col("subject")),
        "Date": format_mail_date(F.col("run_at")),
        "MIME-Version": F.lit("1.0"),
        "Content-Type": F.lit("text/plain; charset=utf-8"),
        "Content-Transfer-Encoding": F.lit("base64"),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()
    )
    content = F.concat_ws(
        LINE_BREAK, *header_lines, F.lit(""), F.base64("body"), F.lit("")
    )
    return outbox.select(
        *ATTEMPT_KEYS, "to_address", content.cast("binary").alias("content")
    )


def _source_file_id_expr(mail: DataFrame) -> str:
    """Return SQL for a numeric ID of each row's source file, or a constant 0 if `mail` is not a file scan."""
    try:
        mail.metadataColumn("_metadata")
    except AnalysisException:
        return "0"
    return "xxhash64(_metadata.file_path)"
