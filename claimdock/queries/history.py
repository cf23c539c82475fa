"""Queries on the version history of claim rows, built by replaying the archive."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimdock.analytics import history
from claimdock.feeds import BRIEF_FEEDS, CLAIM_FEEDS, Feed
from claimdock.functions.times import timestamp_ntz_literal
from claimdock.operators.claims import build_view_from_tables
from claimdock.operators.upsert import Upsert
from claimdock.operators.validation import filter_accepted, validate_reports
from claimdock.plans.load import Loader
from claimdock.queries.common import (
    AUDIT_COLUMNS,
    CLAIM_COLUMNS,
    CLAIM_TABLES,
    LOAD_TIME,
    MAIL_METADATA_COLUMNS,
    read_accepted_rows,
    with_named_key,
)
from claimdock.runtime import run_concurrently, materialize
from claimdock.sources.dataset import Dataset

_SOURCE_COLUMNS = ["report_id", "row_idx"]


def claim_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a history table per feed and return every version with its validity interval."""
    staged_df = materialize(read_accepted_rows(spark, data_dir, CLAIM_FEEDS))
    versions_df = materialize(history.build_claim_versions(staged_df, CLAIM_FEEDS))
    draft = Dataset(spark, data_dir).new_store().draft()

    def write_history(feed: Feed) -> DataFrame:
        history_df = history.build_full_history(versions_df, staged_df, feed)
        return draft.replace(history.history_table(feed), history_df)

    tables = run_concurrently(
        spark, [partial(write_history, feed) for feed in CLAIM_FEEDS]
    )
    draft.commit()
    extra_columns = [
        *_SOURCE_COLUMNS,
        *MAIL_METADATA_COLUMNS,
        "version_no",
        "valid_from",
        "valid_to",
    ]
    return with_named_key(
        build_view_from_tables(dict(zip(CLAIM_FEEDS, tables)), *extra_columns),
        *_SOURCE_COLUMNS,
    )


def claims_as_of(
    spark: SparkSession, data_dir: str, time: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Write a snapshot of both claim tables as of `time` and flag the rows revised since.

    The snapshot is the stored tables plus the reports received by `time`, loaded with that timestamp.
    """
    data = Dataset(spark, data_dir)
    (reports_df, sheet_rows_df), has_arrived = data.archive(), F.col(
        "arrived_at"
    ) <= timestamp_ntz_literal(time)
    version = Loader(time).load(
        data.new_store(*CLAIM_TABLES), reports_df.filter(has_arrived), sheet_rows_df
    )
    tables = {feed: version.read(feed.traced_table) for feed in BRIEF_FEEDS}
    upsert = Upsert(
        filter_accepted(
            validate_reports(
                reports_df.filter(~has_arrived), sheet_rows_df, BRIEF_FEEDS
            )
        ),
        tables,
    )
    annotated_tables = {
        feed: upsert.with_last_writer(feed, df, "reviser")
        for feed, df in tables.items()
    }
    claims_df = build_view_from_tables(
        annotated_tables,
        *AUDIT_COLUMNS,
        *_SOURCE_COLUMNS,
        "reviser IS NOT NULL AS revised_since",
    )
    return claims_df.selectExpr(
        *CLAIM_COLUMNS, *AUDIT_COLUMNS, *_SOURCE_COLUMNS, "revised_since"
    )


def claim_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that each overwrite populated, changed or cleared, with old and new values."""
    staged_df = materialize(read_accepted_rows(spark, data_dir, CLAIM_FEEDS))
    changes_df = history.get_field_changes(
        history.build_claim_versions(staged_df, CLAIM_FEEDS), staged_df, CLAIM_FEEDS
    )
    return with_named_key(changes_df, *_SOURCE_COLUMNS, "column_name")


def amount_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a development triangle of booked amounts for monthly cohorts of new claims."""
    return history.build_development_triangle(_versions(spark, data_dir))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overwrites that replaced a claim row with an older message or older business data."""
    return with_named_key(
        history.find_stale_overwrites(_versions(spark, data_dir)), *_SOURCE_COLUMNS
    )


def lost_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded rows whose latest report was skipped even though it contained changes."""
    data = Dataset(spark, data_dir)
    staged_df = materialize(read_accepted_rows(spark, data_dir, CLAIM_FEEDS))
    upsert = Upsert(staged_df, {feed: data.read(feed.table) for feed in CLAIM_FEEDS})
    loaded_tables = {feed: upsert.table(feed, LOAD_TIME) for feed in CLAIM_FEEDS}
    return with_named_key(
        history.find_lost_corrections(loaded_tables, upsert.winners, staged_df)
    )


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.build_claim_versions(
        read_accepted_rows(spark, data_dir), BRIEF_FEEDS
    )
