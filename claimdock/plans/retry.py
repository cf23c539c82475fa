"""Reprocess quarantined rows after their feed definition has been relaxed.

A recovered row is applied at its report's position in arrival order, so it can change how later reports
affect its key. Keys are independent, so only the quarantined rows are converted again, and only the
keys of recovered rows are replayed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.feeds import Feed
from claimdock.operators.claims import (
    ARRIVAL_ORDER,
    CLAIM_KEYS,
    SHEET_ROW_KEYS,
    filter_by_feed,
    build_view_exprs,
    build_view_from_rows,
)
from claimdock.operators.upsert import Upsert
from claimdock.operators.validation import filter_accepted, validate_reports
from claimdock.plans.load import Loader
from claimdock.runtime import (
    BYTES_PER_ID,
    broadcast_if_few_rows,
    broadcast_if_small,
    run_concurrently,
    materialize,
    union_all,
)
from claimdock.sources.store import Store, Version, read_folders
from claimdock.tables import LEDGER, QUARANTINE


def retry_quarantine(
    store: Store,
    loader: Loader,
    reports: DataFrame,
    sheet_rows: DataFrame,
    since: int = 0,
) -> Version:
    """Commit the tables as if the archive had been loaded with `loader.feeds` after version `since`.

    Recovered rows are appended to the staging tables. Rows that still fail stay in quarantine with their
    remaining error. `REPORT_LOADS` keeps the counts from the first attempt.
    """
    draft = store.draft()
    start_version, *later_versions = map(
        store.version, range(since, draft.base.number + 1)
    )
    if start_version.folders.get(LEDGER.name) != draft.folders.get(LEDGER.name):
        raise ValueError(
            f"mail was loaded after version {since}, and the archive cannot replay it"
        )

    quarantine_df = draft.base.read(QUARANTINE)
    row_ids_df = broadcast_if_few_rows(quarantine_df.select(*SHEET_ROW_KEYS))
    raw_df = sheet_rows.join(row_ids_df, ["report_id", "row_idx"], "left_semi")
    validated_df = validate_reports(reports, raw_df, loader.feeds)
    draft.link(QUARANTINE, [])
    retried_df = loader.stage(
        draft, validated_df.join(row_ids_df, SHEET_ROW_KEYS, "left_semi"), append=True
    )
    draft.append(
        QUARANTINE, quarantine_df.join(retried_df, SHEET_ROW_KEYS, "left_anti")
    )

    keys_df = materialize(
        build_view_from_rows(filter_accepted(retried_df), loader.feeds)
        .select(*CLAIM_KEYS)
        .distinct()
    )
    size_bytes = keys_df.selectExpr(
        f"sum(octet_length(array_join(key, '')) + {4 * BYTES_PER_ID})"
    ).first()[0]
    if size_bytes is None:
        return draft.commit()

    def filter_affected(df: DataFrame, feed: Feed) -> DataFrame:
        feed_keys_df = broadcast_if_small(
            filter_by_feed(keys_df, feed).selectExpr("key AS _key"), size_bytes
        )
        return df.join(
            feed_keys_df, F.expr(f"{build_view_exprs(feed)['key']} = _key"), "left_semi"
        )

    def read_staging_history(feed: Feed) -> DataFrame:
        table_name = feed.staging_table.name
        folders = {
            path
            for version in later_versions
            for path in version.folders.get(table_name, ())
        }
        folders -= set(start_version.folders.get(table_name, ()))
        df = filter_affected(
            read_folders(store.spark, feed.staging_table, sorted(folders)), feed
        )
        return df.join(reports.select(*ARRIVAL_ORDER), "report_id").withColumn(
            "feed", F.lit(feed.name)
        )

    def replace_affected_rows(feed: Feed) -> None:
        stale_df = filter_affected(draft.base.read_to_amend(feed.table), feed)
        draft.amend(feed.traced_table, stale_df, upsert.table(feed, loader.load_time))

    staged_df = materialize(
        union_all(
            [filter_accepted(retried_df), *map(read_staging_history, loader.feeds)]
        )
    )
    target_tables = {
        feed: filter_affected(start_version.read(feed.traced_table), feed)
        for feed in loader.feeds
    }
    upsert = Upsert(staged_df, target_tables, loader.rule)
    run_concurrently(
        store.spark, [partial(replace_affected_rows, feed) for feed in loader.feeds]
    )
    return draft.commit()
