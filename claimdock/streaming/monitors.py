"""Streaming jobs that monitor the loader through its ledger rows, which may arrive out of order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimdock.functions.times import truncate_to_day, timestamp_ntz_literal
from claimdock.operators.accounting import sum_by_key
from claimdock.operators.ledger import ATTEMPT_KEYS, IS_LOADED
from claimdock.operators.skew import join_group_aggregates
from claimdock.runtime import BYTES_PER_ID, broadcast_if_small
from claimdock.sources.store import Draft, Store, Version
from claimdock.streaming.runner import process_available_batches
from claimdock.tables import TIME, Table

DAILY_OUTCOMES = Table.of(
    "daily_outcomes",
    run_date="date",
    feed="string",
    status="string",
    attempts="bigint",
    imported="bigint",
    failed="bigint",
    merged="bigint",
)

FAILURE_EPISODES = Table.of(
    "failure_episodes",
    sender="string",
    started_at=TIME,
    ended_at=TIME,
    failures="bigint",
)
#: Failures per sender and tumbling window (slot), from which the episodes are built.
FAILURE_SLOTS = Table("failure_slots", (*FAILURE_EPISODES.columns, ("slot", "bigint")))


def watch_daily_outcomes(ledger: DataFrame, store: Store) -> Version:
    """Maintain `DAILY_OUTCOMES`. It has only a few rows per day, so each batch overwrites it in full."""
    count_cols = ("imported", "failed", "merged")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        attempts_df = _deduplicate_attempts(
            draft,
            "counted_attempts",
            batch_df.select(*ATTEMPT_KEYS, "status", *count_cols),
        )
        deltas_df = attempts_df.select(
            truncate_to_day("run_at").alias("run_date"), "feed", "status", *count_cols
        )
        outcome_dfs = [
            draft.base.read(DAILY_OUTCOMES),
            deltas_df.withColumn("attempts", F.lit(1)),
        ]
        draft.replace(
            DAILY_OUTCOMES, sum_by_key(["run_date", "feed", "status"], *outcome_dfs)
        )

    return process_available_batches(ledger, store, "daily-outcomes", process_batch)


def watch_failure_episodes(
    ledger: DataFrame,
    store: Store,
    gap: timedelta = timedelta(hours=6),
    min_failures: int = 3,
) -> Version:
    """Maintain `FAILURE_EPISODES` by sessionizing each sender's failures with a maximum gap of `gap`.

    A session window would shuffle all rows of a high-volume sender into one task. Instead, failures are
    pre-aggregated into slots of length `gap`, whose rows always share an episode, and the slots are
    merged into episodes. A late row updates only its own slot, which may merge two episodes.
    """
    gap_seconds = int(gap.total_seconds())
    slot_expr = f"bigint(run_at - TIMESTAMP_NTZ '0001-01-01') DIV {gap_seconds} AS slot"
    time_range_aggs = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    sender_window = Window.partitionBy("sender").orderBy("slot")
    exceeds_gap = F.col("started_at") - F.lag("ended_at").over(sender_window) > F.expr(
        f"INTERVAL {gap_seconds} SECONDS"
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        failed_df = batch_df.filter(
            f"mail_sender IS NOT NULL AND NOT {IS_LOADED}"
        ).select(*ATTEMPT_KEYS, "mail_sender")
        new_failures_df = _deduplicate_attempts(
            draft, "counted_failures", failed_df
        ).selectExpr(
            "lower(mail_sender) sender",
            "run_at started_at",
            "run_at ended_at",
            "1 AS failures",
            slot_expr,
        )
        by_slot = new_failures_df.unionByName(draft.base.read(FAILURE_SLOTS)).groupBy(
            "sender", "slot"
        )
        slots_df = draft.replace(
            FAILURE_SLOTS,
            by_slot.agg(*time_range_aggs, F.sum("failures").alias("failures")),
        )
        episodes_df = (
            slots_df.withColumn("episode", F.count_if(exceeds_gap).over(sender_window))
            .groupBy("sender", "episode")
            .agg(*time_range_aggs, F.sum("failures").alias("failures"))
        )
        draft.replace(
            FAILURE_EPISODES, episodes_df.filter(F.col("failures") >= min_failures)
        )

    return process_available_batches(ledger, store, "failure-episodes", process_batch)


def _deduplicate_attempts(
    draft: Draft, state_table_name: str, attempts_df: DataFrame
) -> DataFrame:
    """Deduplicate attempts across batches, recording the new ones in a state table.

    Only state files in the batch's time range are read. If the batch is small, its keys are broadcast
    to avoid shuffling the state table.
    """
    state_table = Table(state_table_name, tuple(attempts_df.dtypes))
    new_df = attempts_df.distinct()
    if draft.base.has(state_table):
        row_count, min_run_at, max_run_at = attempts_df.agg(
            F.count("*"), F.min("run_at"), F.max("run_at")
        ).first()
        in_time_range = (
            F.col("run_at").between(
                timestamp_ntz_literal(min_run_at), timestamp_ntz_literal(max_run_at)
            )
            if row_count
            else F.lit(False)
        )
        keys_df = broadcast_if_small(
            attempts_df.select(*ATTEMPT_KEYS), row_count * 4 * BYTES_PER_ID
        )
        duplicates_df = join_group_aggregates(
            draft.base.read(state_table).filter(in_time_range),
            keys_df,
            ATTEMPT_KEYS,
            "left_semi",
        )
        new_df = join_group_aggregates(new_df, duplicates_df, ATTEMPT_KEYS, "left_anti")
    return draft.append(state_table, new_df)
