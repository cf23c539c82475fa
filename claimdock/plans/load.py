"""Load reports: validate, stage, quarantine, upsert and record row counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.feeds import CLAIM_FEEDS, SENDER_AND_TIME_DIFFER, Feed, UpdateRule
from claimdock.operators.accounting import REPORT_KEYS, compute_load_counts
from claimdock.operators.upsert import Upsert
from claimdock.operators.validation import (
    filter_accepted,
    assign_feeds,
    validate_pending_reports,
    with_load_time,
)
from claimdock.runtime import run_concurrently
from claimdock.sources.files import Folder
from claimdock.sources.store import (
    Draft,
    Store,
    Version,
    get_partition_folders,
    read_folders,
)
from claimdock.tables import QUARANTINE, REPORT_LOADS, Table

_REJECTED_PARTITION = "rejected-rows"


@dataclass(frozen=True)
class Loader:
    """Loads reports into the given feeds using one update rule and load timestamp."""

    load_time: datetime
    feeds: Sequence[Feed] = CLAIM_FEEDS
    rule: UpdateRule = SENDER_AND_TIME_DIFFER

    def load(self, store: Store, reports: DataFrame, sheet_rows: DataFrame) -> Version:
        """Apply pending reports in arrival order and commit the result as one version."""
        draft = store.draft()
        pending_df = self.unloaded(draft.base, reports)
        self.apply(
            draft,
            pending_df,
            validate_pending_reports(pending_df, sheet_rows, self.feeds),
        )
        return draft.commit()

    def unloaded(self, version: Version, reports: DataFrame) -> DataFrame:
        """Return each report once for every `feed` that reads it and has not loaded it as of `version`.

        This backfills feeds that are added later, and prevents a feed from inserting a report's
        null-key rows twice.
        """
        return assign_feeds(reports, self.feeds).join(
            version.read(REPORT_LOADS), REPORT_KEYS, "left_anti"
        )

    def apply(
        self, draft: Draft, pending_df: DataFrame, validated_df: DataFrame
    ) -> Upsert:
        """Write the staging, quarantine, feed and load count tables for pending reports to `draft`."""
        validated_df = self.stage(draft, validated_df)
        upsert = self.decide(draft.base, filter_accepted(validated_df))
        counts_df = compute_load_counts(pending_df, validated_df, upsert)
        write_tasks = [
            partial(self.write_tables, draft, upsert),
            partial(draft.append, REPORT_LOADS, counts_df),
        ]
        run_concurrently(draft.spark, write_tasks)
        return upsert

    def stage(
        self, draft: Draft, validated_df: DataFrame, append: bool = False
    ) -> DataFrame:
        """Write accepted rows to their feed's staging table and append rejected rows to quarantine.

        Staging tables are overwritten unless `append` is set. A single partitioned write populates all
        these tables, so the sheets are read and converted once. Returns the rows as written.
        """
        timestamped_df = with_load_time(validated_df, self.load_time)
        table = Table("checked_rows", tuple(timestamped_df.dtypes))
        output = draft.write(
            table,
            timestamped_df,
            F.expr(f"IF(error_code IS NULL, feed, '{_REJECTED_PARTITION}')"),
        )
        for feed in self.feeds:
            draft.link(
                feed.staging_table, get_partition_folders(output, feed.name), append
            )
        draft.link(
            QUARANTINE, get_partition_folders(output, _REJECTED_PARTITION), append=True
        )
        return read_folders(draft.spark, table, [output.path])

    def decide(self, version: Version, staged_df: DataFrame) -> Upsert:
        """Compute the upsert of accepted rows into the tables of `version`, without writing the tables."""
        target_tables = {
            feed: version.read_to_amend(feed.traced_table) for feed in self.feeds
        }
        return Upsert(staged_df, target_tables, self.rule)

    def write_tables(self, draft: Draft, upsert: Upsert) -> None:
        """Write the inserts and updates of an upsert from `decide`, leaving all other rows unchanged."""

        def write_feed(feed: Feed) -> None:
            if draft.base.has(feed.table) and not feed.folder_by:
                draft.amend(
                    feed.traced_table,
                    upsert.overwritten(feed),
                    upsert.changes(feed, self.load_time),
                )
            else:
                self.replace_table(draft, feed, upsert)

        changed_feeds = upsert.writes.agg(F.collect_set("feed")).first()[0]
        feeds_to_write = (
            feed
            for feed in self.feeds
            if feed.name in changed_feeds or not draft.base.has(feed.table)
        )
        run_concurrently(
            draft.spark, [partial(write_feed, feed) for feed in feeds_to_write]
        )

    def replace_table(self, draft: Draft, feed: Feed, upsert: Upsert) -> None:
        """Overwrite the feed's table with the result of `upsert`, partitioned by `folder_by` if set."""
        df = upsert.table(feed, self.load_time)
        partition_expr = None
        if feed.folder_by:
            # Hash the partition value, since cell text may be too long or invalid as a folder name.
            partition_expr = F.concat(
                F.lit(f"{feed.folder_by}-"), F.sha2(feed.folder_by, 256)
            )
            df = df.hint("rebalance", feed.folder_by)
        draft.link(
            feed.table, [draft.write(feed.traced_table, df, partition_expr).path]
        )


def read_feed_partition(version: Version, feed: Feed, value: str) -> DataFrame:
    """Read only the partition where the feed's `folder_by` column equals `value`, such as one branch."""
    (root,) = version.folders[feed.table.name]
    partition = f"{feed.folder_by}-{sha256(value.encode()).hexdigest()}"
    return read_folders(
        version.spark,
        feed.table,
        get_partition_folders(Folder(version.spark, root), partition),
    )
