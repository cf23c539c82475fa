"""Queries on run history and sender activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimdock.analytics import senders
from claimdock.feeds import CLAIM_FEEDS
from claimdock.operators.ledger import (
    get_pending_with_attempts,
    receipts,
    build_reply_messages,
)
from claimdock.queries.common import LOAD_TIME
from claimdock.sources.dataset import Dataset
from claimdock.tables import ALLOWLIST, LEDGER, MAILBOX, OUTBOX, REPORTS

_TODAY = LOAD_TIME.date()


def pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages pending for the next run, with their attempt counts."""
    data = Dataset(spark, data_dir)
    return get_pending_with_attempts(data.read(MAILBOX), data.read(LEDGER))


def build_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the outbox table from the ledger."""
    data = Dataset(spark, data_dir)
    return data.new_store().save(OUTBOX, receipts(data.read(LEDGER).distinct()))


def compose_reply_messages(
    spark: SparkSession, data_dir: str, from_address: str = "intake@claims.example"
) -> DataFrame:
    """Build ready-to-send MIME replies from the ledger."""
    return build_reply_messages(
        receipts(Dataset(spark, data_dir).read(LEDGER).distinct()), from_address
    )


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many of each sender's messages and rows loaded without errors."""
    data = Dataset(spark, data_dir)
    return senders.build_scorecard(data.read(LEDGER), data.read(ALLOWLIST))


def unresolved_mail(
    spark: SparkSession, data_dir: str, today: date = _TODAY
) -> DataFrame:
    """Find messages that were attempted but never loaded, with their age and latest failure."""
    data = Dataset(spark, data_dir)
    return senders.unresolved_mail(data.read(LEDGER), data.read(MAILBOX), today)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of a week or more in which an allowlisted sender delivered no report."""
    data = Dataset(spark, data_dir)
    return senders.find_reporting_gaps(
        data.read(REPORTS), data.read(ALLOWLIST), CLAIM_FEEDS
    )
