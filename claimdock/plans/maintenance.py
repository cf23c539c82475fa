"""Maintenance jobs for the claim tables: single-report loads, rollback and deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.feeds import Feed
from claimdock.functions.sql import case_on_column
from claimdock.operators.claims import ARRIVAL_ORDER, CLAIM_KEYS, HAS_COMPLETE_KEY
from claimdock.operators.mail import with_reply_address
from claimdock.operators.upsert import Upsert
from claimdock.operators.validation import (
    filter_accepted,
    validate_pending_reports,
    validate_reports,
)
from claimdock.plans.load import Loader
from claimdock.runtime import run_concurrently, materialize
from claimdock.sources.store import Store


def load_next_reports(
    store: Store, loader: Loader, reports: DataFrame, sheet_rows: DataFrame
) -> Upsert:
    """For each feed, load only the earliest pending report that has an accepted row."""
    draft = store.draft()
    pending_df = _find_first_loadable_reports(
        loader.unloaded(draft.base, reports), sheet_rows, loader.feeds
    )
    upsert = loader.apply(
        draft,
        pending_df,
        validate_pending_reports(pending_df, sheet_rows, loader.feeds),
    )
    draft.commit()
    return upsert


def roll_back_unlisted_senders(
    store: Store,
    loader: Loader,
    reports: DataFrame,
    sheet_rows: DataFrame,
    allowlist: DataFrame,
) -> DataFrame:
    """Rebuild the tables using only reports from allowlisted senders, and return the changed keys.

    Excluding a report also changes which later reports may overwrite a row, so checking only the rows
    written by unlisted senders is not enough. The archive is replayed with and without their reports.
    """
    staged_df = materialize(
        filter_accepted(validate_reports(reports, sheet_rows, loader.feeds))
    )
    allowlisted_df = with_reply_address(staged_df, allowlist).filter(
        "reply_to IS NOT NULL"
    )
    empty_tables = {feed: feed.table.empty(store.spark) for feed in loader.feeds}
    old_upsert, new_upsert = run_concurrently(
        store.spark,
        [
            partial(Upsert, df, empty_tables, loader.rule)
            for df in (staged_df, allowlisted_df)
        ],
    )
    draft = store.draft()
    run_concurrently(
        store.spark,
        [
            partial(loader.replace_table, draft, feed, new_upsert)
            for feed in loader.feeds
        ],
    )
    draft.commit()

    def select_keyed_rows(upsert: Upsert, prefix: str) -> DataFrame:
        columns = (f"report_id AS {prefix}_report_id", f"amount AS {prefix}_amount")
        return (
            upsert.new_rows().filter(HAS_COMPLETE_KEY).selectExpr(*CLAIM_KEYS, *columns)
        )

    return (
        select_keyed_rows(old_upsert, "old")
        .join(select_keyed_rows(new_upsert, "new"), CLAIM_KEYS, "left")
        .filter("old_report_id IS DISTINCT FROM new_report_id")
        .selectExpr(
            *CLAIM_KEYS,
            "IF(new_report_id IS NULL, 'removed', 'replaced') AS change",
            "* EXCEPT (feed, key)",
        )
    )


def deduplicate_unkeyed_rows(
    store: Store, feeds: Sequence[Feed], ignored_columns: Sequence[str] = ("serial_no",)
) -> dict[Feed, DataFrame]:
    """Deduplicate rows that have a null key column and commit the resulting tables.

    Null keys never match, so every report inserts these rows again. Rows with a complete key are
    unchanged. Returns each feed's deduplicated unkeyed rows, with their original count in `copies`.
    """
    draft = store.draft()

    def deduplicate_feed(feed: Feed) -> DataFrame:
        df = draft.base.read(feed.traced_table)
        has_null_key = " OR ".join(f"`{key}` IS NULL" for key in feed.keys)
        dedup_columns = [name for name in feed.types if name not in ignored_columns]
        deduplicated_df = materialize(
            _keep_latest_rows(df.filter(has_null_key), dedup_columns)
        )
        result_df = df.filter(f"NOT ({has_null_key})").unionByName(
            deduplicated_df.drop("copies")
        )
        draft.replace(feed.traced_table, result_df)
        return deduplicated_df

    deduplicated_dfs = run_concurrently(
        store.spark, [partial(deduplicate_feed, feed) for feed in feeds]
    )
    draft.commit()
    return dict(zip(feeds, deduplicated_dfs))


def _find_first_loadable_reports(
    pending_df: DataFrame, sheet_rows: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Find each feed's earliest report with an accepted row, widening the arrival time range exponentially."""
    bounds = F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last")
    arrival_ranges = pending_df.groupBy("feed").agg(*bounds).take(len(feeds))
    report_ids, span = dict.fromkeys((feed.name for feed in feeds), "NULL"), timedelta(
        days=1
    )
    while arrival_ranges:
        cutoffs = {
            feed: f"TIMESTAMP_NTZ '{first + min(span, last - first)}'"
            for feed, first, last in arrival_ranges
        }
        candidates_df = pending_df.filter(
            f"arrived_at <= {case_on_column('feed', dict.fromkeys(report_ids, 'NULL') | cutoffs)}"
        )
        accepted_df = filter_accepted(
            validate_pending_reports(
                candidates_df, sheet_rows, [feed.brief() for feed in feeds]
            )
        )
        first_ids = dict(
            accepted_df.groupBy("feed")
            .agg(F.min(F.struct(*ARRIVAL_ORDER))["report_id"])
            .take(len(feeds))
        )
        report_ids |= {feed: str(report_id) for feed, report_id in first_ids.items()}
        arrival_ranges = [
            row
            for row in arrival_ranges
            if row.feed not in first_ids and row.last - row.first > span
        ]
        span *= 8
    return pending_df.filter(f"report_id = {case_on_column('feed', report_ids)}")


def _keep_latest_rows(df: DataFrame, dedup_columns: Sequence[str]) -> DataFrame:
    """Keep the most recently loaded row per `dedup_columns`, breaking ties deterministically with nulls last."""
    sort_key = """struct(
        TIMESTAMP_NTZ '1970-01-01' - update_time,
        mail_time IS NULL, TIMESTAMP_NTZ '1970-01-01' - mail_time,
        create_time,
        mail_sender IS NULL, mail_sender,
        {})"""
    other_columns = [f"`{name}`" for name in df.columns if name not in dedup_columns]
    sort_key = sort_key.format(
        ", ".join(f"{name} IS NULL, {name}" for name in other_columns)
    )
    latest_row = F.expr(
        f"min_by(struct({', '.join(other_columns)}), {sort_key}) AS survivor"
    )
    return (
        df.groupBy(*dedup_columns)
        .agg(latest_row, F.count("*").alias("copies"))
        .select(*dedup_columns, "survivor.*", "copies")
    )
