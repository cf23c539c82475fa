"""Queries on raw email messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimdock.analytics import mail as audits
from claimdock.codes import MessageStatus
from claimdock.feeds import CLAIM_FEEDS, EX_GRATIA, TOTAL_LOSS
from claimdock.operators import mail
from claimdock.plans import ingest
from claimdock.queries.common import CLAIM_TABLES, LOAD_TIME
from claimdock.runtime import repartition_small_scan
from claimdock.sources.dataset import Dataset
from claimdock.tables import ALLOWLIST, ATTACHMENTS, LEDGER, MAILBOX, OUTBOX

OUTCOME_COLUMNS = ["message_id", "feed", "status", "imported", "failed", "merged"]


def ingest_mailbox(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Ingest all pending mail and return the outcome of each message."""
    return _ingest(spark, data_dir, load_time).outcomes.select(*OUTCOME_COLUMNS)


def mailbox_to_total_loss(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Ingest all pending mail and return the total-loss table."""
    return _ingest(spark, data_dir, load_time).version.read(TOTAL_LOSS.table)


def mailbox_to_ex_gratia(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Ingest all pending mail and return the ex-gratia table."""
    return _ingest(spark, data_dir, load_time).version.read(EX_GRATIA.table)


def mailbox_to_receipts(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Ingest all pending mail and return the replies written to the outbox."""
    return _ingest(spark, data_dir, load_time).version.read(OUTBOX).drop("run_at")


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sender, subject and date of every message."""
    return mail.parse_envelopes(Dataset(spark, data_dir).read(MAILBOX)).drop(
        "arrived_at", "content"
    )


def admit_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each message against the sender allowlist and route it to feeds by subject."""
    data = Dataset(spark, data_dir)
    envelopes_df = mail.parse_envelopes(data.read(MAILBOX))
    routed_df = mail.explode_feeds(
        mail.filter_and_route(envelopes_df, data.read(ALLOWLIST), CLAIM_FEEDS)
    )
    return routed_df.select(
        "message_id", "feed", "status", "mail_sender", "mail_time", "reply_to"
    )


def extract_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each message's first named attachment and return its name, size and digest."""
    data = Dataset(spark, data_dir)
    attachments_df = data.new_store().save(
        ATTACHMENTS, mail.extract_attachments(_read_mailbox(data))
    )
    return attachments_df.selectExpr(
        "message_id", "file_name", *audits.size_and_digest_exprs("payload")
    )


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first sheet of every attachment into rows of typed cells."""
    sheet_rows_df = mail.read_workbooks(
        _read_mailbox(Dataset(spark, data_dir)).drop("arrived_at")
    )
    return sheet_rows_df.filter(
        F.col("sheet_status") != MessageStatus.NO_ATTACHMENT
    ).selectExpr("message_id", "sheet_status AS status", "row_idx", "datemode", "cells")


def resent_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose attachment duplicates a previously received file."""
    return audits.find_duplicate_attachments(_read_mailbox(Dataset(spark, data_dir)))


def missed_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readable workbooks that are skipped because only the first attachment is loaded."""
    return audits.find_skipped_workbooks(_read_mailbox(Dataset(spark, data_dir)))


def correction_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's position in its thread of replies and corrections."""
    return audits.build_threads(Dataset(spark, data_dir).read(MAILBOX))


def _read_mailbox(data: Dataset) -> DataFrame:
    return repartition_small_scan(data.read(MAILBOX))


def _ingest(spark: SparkSession, data_dir: str, load_time: datetime) -> ingest.MailRun:
    """Ingest both feeds together, since a message loaded by one feed counts as processed for all."""
    data = Dataset(spark, data_dir)
    store = data.new_store(LEDGER, *CLAIM_TABLES)
    return ingest.ingest_mailbox(
        data.read(MAILBOX), data.read(ALLOWLIST), store, load_time
    )
