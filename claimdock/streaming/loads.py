"""Streaming jobs that incrementally update the claim tables and their derived tables.

Upserts are order-dependent, so mail and reports must enter their stream in arrival order.
Order within a micro-batch does not matter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.analytics.goodwill import build_office_entries, aggregate_office_totals
from claimdock.codes import RowErrorCode
from claimdock.feeds import BRIEF_FEEDS, EX_GRATIA
from claimdock.functions.replies import CHINESE, Wording
from claimdock.operators.accounting import REPORT_KEYS, sum_by_key, get_report_feeds
from claimdock.operators.claims import build_view_from_rows
from claimdock.operators.ledger import IS_LOADED
from claimdock.operators.upsert import Upsert
from claimdock.operators.validation import (
    filter_accepted,
    assign_feeds,
    validate_pending_reports,
    validate_reports,
)
from claimdock.plans.ingest import apply_mail, read_inbox
from claimdock.plans.load import Loader
from claimdock.runtime import BYTES_PER_ID, broadcast_if_small, materialize, union_all
from claimdock.sources.store import Draft, Store, Version
from claimdock.streaming.runner import process_available_batches
from claimdock.tables import LEDGER, MONEY_TOTAL, TIME, Table

#: Ledger rows appended by the mail stream.
STREAMED_MAIL = Table("streamed_mail", LEDGER.columns)

OFFICE_TOTALS = Table.of(
    "office_totals",
    report_month="date",
    bmmc="string",
    payments="bigint",
    paid=MONEY_TOTAL,
)

_COUNTED_FAULTS = (
    RowErrorCode.SHORT_ROW,
    RowErrorCode.BAD_DATE,
    RowErrorCode.BAD_NUMBER,
)

#: Row count deltas per report, appended by each batch of sheet rows.
REPORT_ROW_COUNTS = Table.of(
    "row_tallies",
    report_id="bigint",
    feed="string",
    **dict.fromkeys(("filtered", "failed", "imported", *_COUNTED_FAULTS), "bigint"),
)

#: First arrival time and report count in each feed, per batch and claim number.
CLAIM_OCCURRENCES = Table.of(
    "claim_sightings",
    notificationno="string",
    **{f"first_{feed.name}_at": TIME for feed in BRIEF_FEEDS},
    **{f"{feed.name}_reports": "bigint" for feed in BRIEF_FEEDS},
)
CROSS_FEED_CLAIMS = Table("cross_feed_claims", CLAIM_OCCURRENCES.columns)


def ingest_mail_stream(
    inbox: DataFrame | str,
    allowlist: DataFrame,
    store: Store,
    loader: Loader,
    wording: Wording = CHINESE,
) -> Version:
    """Ingest new messages from `inbox`, a stream of raw messages or a directory, like `ingest_mailbox`.

    Each message is processed once, regardless of redelivery or age. New files in a directory form a
    single batch. Run the batch job to retry failures.
    """

    def ingest_batch(draft: Draft, batch: DataFrame | str) -> None:
        processed_df = (
            draft.base.read(LEDGER)
            .filter(IS_LOADED)
            .unionByName(draft.base.read(STREAMED_MAIL))
        )
        new_messages = read_inbox(draft, batch, settled=processed_df)
        draft.append(
            STREAMED_MAIL, apply_mail(draft, new_messages, allowlist, loader, wording)
        )

    if not isinstance(inbox, str):
        return process_available_batches(inbox, store, "mail", ingest_batch)
    draft = store.draft()
    ingest_batch(draft, inbox)
    return draft.commit()


def load_report_stream(
    reports: DataFrame,
    sheet_rows: DataFrame,
    store: Store,
    loader: Loader,
    update_derived: Callable[[Draft, Upsert], None] | None = None,
) -> Version:
    """Upsert each batch of reports into the claim tables, skipping reports that are already loaded.

    `update_derived` may add tables to the draft; they are committed together with the claim tables.
    """

    def load_batch(draft: Draft, batch_df: DataFrame) -> None:
        pending_df = materialize(loader.unloaded(draft.base, batch_df.distinct()))
        upsert = loader.apply(
            draft,
            pending_df,
            validate_pending_reports(pending_df, sheet_rows, loader.feeds),
        )
        if update_derived:
            update_derived(draft, upsert)

    return process_available_batches(
        reports,
        store,
        "-".join(["reports", *(f.name for f in loader.feeds)]),
        load_batch,
    )


def update_office_totals(draft: Draft, upsert: Upsert) -> None:
    """Incrementally update `OFFICE_TOTALS` from a batch's upsert, as an `update_derived` callback.

    If the totals are missing, or another job has since rewritten the source table, they are fully
    recomputed first.
    """
    base = draft.base
    table = EX_GRATIA.table
    note_key = "office totals of"
    is_current = base.has(OFFICE_TOTALS) and base.notes.get(
        note_key
    ) == base.folders.get(table.name)
    entries = [
        (
            base.read(OFFICE_TOTALS)
            if is_current
            else build_office_entries(base.read(table))
        ),
        build_office_entries(upsert.overwritten(EX_GRATIA), sign=-1),
        build_office_entries(upsert.written(EX_GRATIA)),
    ]
    draft.replace(OFFICE_TOTALS, aggregate_office_totals(union_all(entries)))
    draft.notes[note_key] = draft.folders[table.name]


def validate_row_stream(
    sheet_rows: DataFrame, reports: DataFrame, store: Store, loader: Loader
) -> Version:
    """Validate sheet rows and append them to staging or quarantine. A report's rows may span batches."""

    def validate_batch(draft: Draft, batch_df: DataFrame) -> None:
        validated_df = loader.stage(
            draft, validate_reports(reports, batch_df, loader.feeds), append=True
        )
        input_counts_df = batch_df.groupBy("report_id").agg(
            F.count("*").alias("filtered")
        )
        deltas_df = validated_df.selectExpr(
            *REPORT_KEYS,
            "-1 AS filtered",
            "int(error_code IS NOT NULL) AS failed",
            "int(error_code IS NULL) AS imported",
            *(f"int(error_code = '{code}') AS {code}" for code in _COUNTED_FAULTS),
        )
        report_feeds_df = get_report_feeds(reports, loader.feeds)
        draft.append(
            REPORT_ROW_COUNTS,
            sum_by_key(
                REPORT_KEYS,
                input_counts_df.join(report_feeds_df, "report_id"),
                deltas_df,
            ),
        )

    return process_available_batches(sheet_rows, store, "sheet-rows", validate_batch)


def read_row_counts(version: Version) -> DataFrame:
    """Return the cumulative row counts per report recorded by `validate_row_stream`."""
    return sum_by_key(REPORT_KEYS, version.read(REPORT_ROW_COUNTS))


def watch_cross_feed_claims(
    reports: DataFrame, sheet_rows: DataFrame, store: Store
) -> Version:
    """Maintain `CROSS_FEED_CLAIMS`: the claim numbers that appear in both feeds, in either order.

    Each batch appends its occurrences and upserts cross-feed claims only for its own claim numbers.
    """
    first_seen_cols = [f"first_{feed.name}_at" for feed in BRIEF_FEEDS]
    count_cols = [f"{feed.name}_reports" for feed in BRIEF_FEEDS]

    def aggregate_by_claim(df: DataFrame) -> DataFrame:
        agg_exprs = [
            *(F.min(c).alias(c) for c in first_seen_cols),
            *(F.sum(c).alias(c) for c in count_cols),
        ]
        return df.groupBy("notificationno").agg(*agg_exprs)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        staged_df = filter_accepted(
            validate_pending_reports(
                assign_feeds(batch_df, BRIEF_FEEDS), sheet_rows, BRIEF_FEEDS
            )
        )
        occurrences_df = (
            build_view_from_rows(staged_df, BRIEF_FEEDS)
            .selectExpr("key[0] AS notificationno", *REPORT_KEYS, "arrived_at")
            .filter("notificationno IS NOT NULL")
            .distinct()
            .selectExpr(
                "notificationno",
                *(
                    f"IF(feed = '{f.name}', arrived_at, NULL) {c}"
                    for f, c in zip(BRIEF_FEEDS, first_seen_cols)
                ),
                *(
                    f"int(feed = '{f.name}') AS {c}"
                    for f, c in zip(BRIEF_FEEDS, count_cols)
                ),
            )
        )
        existing_df = draft.base.read(CLAIM_OCCURRENCES)
        new_df = draft.append(CLAIM_OCCURRENCES, aggregate_by_claim(occurrences_df))
        size_bytes = new_df.agg(
            F.sum(F.octet_length("notificationno") + BYTES_PER_ID)
        ).first()[0]
        keys_df = broadcast_if_small(new_df.select("notificationno"), size_bytes or 0)
        totals_df = aggregate_by_claim(
            existing_df.join(keys_df, "notificationno", "left_semi").unionByName(new_df)
        )
        stale_df = draft.base.read_to_amend(CROSS_FEED_CLAIMS).join(
            keys_df, "notificationno", "left_semi"
        )
        draft.amend(
            CROSS_FEED_CLAIMS, stale_df, totals_df.filter(F.least(*count_cols) > 0)
        )

    return process_available_batches(reports, store, "cross-feed-claims", process_batch)
