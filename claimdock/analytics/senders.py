"""Sender and message load metrics, computed from the ledger and the report archive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimdock.feeds import Feed
from claimdock.functions.money import safe_divide
from claimdock.operators.ledger import ATTEMPT_KEYS, IS_LOADED
from claimdock.operators.validation import assign_feeds

_COUNT_COLUMNS = ["imported", "failed", "merged"]


def build_scorecard(ledger: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Count loaded and failed messages and rows for each lowercased sender address."""
    attempts = ledger.selectExpr(
        *ATTEMPT_KEYS,
        "lower(mail_sender) AS sender",
        f"{IS_LOADED} AS loaded",
        *_COUNT_COLUMNS,
    ).distinct()
    message_stats = attempts.groupBy("sender", "message_id").agg(
        F.expr("any(loaded) AS loaded"),
        F.expr("count_if(NOT loaded) AS failed_attempts"),
        *(
            F.expr(f"sum(IF(loaded, nvl({name}, 0), 0)) AS {name}")
            for name in _COUNT_COLUMNS
        ),
    )
    sender_stats = message_stats.groupBy("sender").agg(
        F.count("*").alias("messages"),
        F.count_if("loaded").alias("loaded_messages"),
        *(F.sum(name).alias(name) for name in ("failed_attempts", *_COUNT_COLUMNS)),
    )
    return sender_stats.join(allowlist, F.expr("sender = sender_key"), "left").select(
        "sender",
        F.col("sender_key").isNotNull().alias("listed"),
        *sender_stats.columns[1:],
        safe_divide("failed", "imported + failed").alias("reject_rate"),
    )


def unresolved_mail(ledger: DataFrame, mail: DataFrame, as_of_date: date) -> DataFrame:
    """Find messages that were attempted but never loaded, with their age and latest failure."""
    runs = ledger.groupBy("message_id", "run_at").agg(
        F.expr(f"any({IS_LOADED}) AS loaded"),
        F.expr("min(struct(feed, status, mail_sender)) entry"),
    )
    message_stats = runs.groupBy("message_id").agg(
        F.expr("any(loaded) AS loaded"),
        F.count("*").alias("attempts"),
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"),
        F.max_by("entry", "run_at").alias("entry"),
    )
    return (
        message_stats.filter("NOT loaded")
        .join(mail.selectExpr("message_id", "true AS present"), "message_id", "left")
        .selectExpr(
            "message_id",
            "attempts",
            "first_run_at",
            "last_run_at",
            "entry.status AS last_status",
            "entry.mail_sender",
            f"datediff(DATE '{as_of_date.isoformat()}', date(first_run_at)) AS days_waiting",
            "present IS TRUE AS in_mailbox",
        )
    )


def find_reporting_gaps(
    reports: DataFrame, allowlist: DataFrame, feeds: Sequence[Feed], min_days: int = 7
) -> DataFrame:
    """Find gaps in the archive's date range during which no report arrived from an allowlisted sender.

    Reports are first deduplicated by sender and day, so each window partition has at most one row per
    calendar day. Sentinel dates just outside both ends of the range capture leading and trailing gaps.
    """
    report_days = (
        assign_feeds(reports, feeds)
        .selectExpr("lower(mail_sender) AS sender_key", "date(arrived_at) AS day")
        .distinct()
    )
    bounds = report_days.select(
        F.array_compact(F.array(F.min("day") - 1, F.max("day") + 1))
    ).scalar()
    sentinel_days = allowlist.withColumn("ends", bounds).select(
        "sender_key", F.explode("ends").alias("day")
    )
    next_day = F.lead("day").over(Window.partitionBy("sender_key").orderBy("day"))
    return (
        report_days.join(allowlist, "sender_key", "left_semi")
        .unionByName(sentinel_days)
        .select(
            "sender_key",
            (F.col("day") + 1).alias("gap_start"),
            (next_day - 1).alias("gap_end"),
        )
        .withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("gap_days") >= min_days)
    )
