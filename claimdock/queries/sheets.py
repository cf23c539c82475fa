"""Queries that validate, audit and profile the archived sheets without loading them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimdock.analytics import copies, layouts, profiles, sheets
from claimdock.feeds import BRIEF_FEEDS, CLAIM_FEEDS, EX_GRATIA, TOTAL_LOSS, Feed
from claimdock.operators import claims
from claimdock.operators.accounting import (
    REPORT_KEYS,
    build_error_parts,
    concat_error_parts,
)
from claimdock.operators.validation import validate_reports, filter_rejected
from claimdock.plans.load import Loader
from claimdock.queries.common import (
    CLAIM_COLUMNS,
    LOAD_TIME,
    read_accepted_rows,
    with_named_key,
)
from claimdock.sources.dataset import Dataset
from claimdock.sources.store import Version
from claimdock.tables import ERROR_PARTS, QUARANTINE, REPORTS


def convert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each layout cell of the data rows to text, amount or timestamp, or report its error."""
    return sheets.convert_cells(*Dataset(spark, data_dir).archive(), CLAIM_FEEDS)


def stage_total_loss(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build the total-loss staging table from all accepted rows, typed and timestamped."""
    return _stage_feeds(spark, data_dir, [TOTAL_LOSS], load_time).read(
        TOTAL_LOSS.staging_table
    )


def stage_ex_gratia(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build the ex-gratia staging table from all accepted rows, typed and timestamped."""
    return _stage_feeds(spark, data_dir, [EX_GRATIA], load_time).read(
        EX_GRATIA.staging_table
    )


def strict_validation(
    spark: SparkSession, data_dir: str, max_length: int = 200
) -> DataFrame:
    """Return the rows that would be rejected with required keys and a maximum text length."""
    version = _stage_feeds(
        spark, data_dir, [feed.strict(max_length) for feed in CLAIM_FEEDS], LOAD_TIME
    )
    return version.read(QUARANTINE).drop("label", "error_message")


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected row and its rejection reason to the quarantine table."""
    data = Dataset(spark, data_dir)
    return (
        data.new_store()
        .save(QUARANTINE, filter_rejected(_validate_archive(data)))
        .drop("failing_columns")
    )


def error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each report's row errors as numbered text parts and concatenate them for the reply to its sender."""
    data = Dataset(spark, data_dir)
    return concat_error_parts(
        data.new_store().save(
            ERROR_PARTS, build_error_parts(filter_rejected(_validate_archive(data)))
        )
    )


def reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each rejected row's claim was later resubmitted successfully."""
    recoveries_df = sheets.track_reject_recovery(
        _validate_archive(Dataset(spark, data_dir)), BRIEF_FEEDS
    )
    return with_named_key(recoveries_df, "report_id", "row_idx")


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each report, keeping the latest row per key."""
    latest_df = claims.latest_per_key(read_accepted_rows(spark, data_dir), BRIEF_FEEDS)
    return latest_df.selectExpr("report_id", "row_idx", *CLAIM_COLUMNS, "candidates")


def silently_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that look like claims but are filtered out without an error."""
    return sheets.find_silently_dropped_rows(
        *Dataset(spark, data_dir).archive(), CLAIM_FEEDS
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each report's columns for drift from its feed's usual layout."""
    return layouts.detect_header_drift(*Dataset(spark, data_dir).archive(), CLAIM_FEEDS)


def realign_drifted_reports(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Stage claims from sheets with reordered columns, matching columns by header instead of position.

    Returns each such report's verdict with one row per recovered sheet row, or one null-padded row if none.
    """
    data = Dataset(spark, data_dir)
    reports_df, sheet_rows_df = data.archive()
    verdicts_df, realigned_df = layouts.realign_columns(
        reports_df, sheet_rows_df, CLAIM_FEEDS
    )
    draft = data.new_store().draft()
    validated_df = Loader(load_time).stage(
        draft, validate_reports(reports_df, realigned_df, CLAIM_FEEDS)
    )
    draft.commit()
    joined_df = verdicts_df.join(
        claims.build_view_from_rows(validated_df, CLAIM_FEEDS, "error_code"),
        REPORT_KEYS,
        "left",
    )
    verdict_expr = "IF(verdict = 'realigned' AND row_idx IS NULL, 'no_data_rows', verdict) AS verdict"
    return joined_df.selectExpr(
        "report_id", verdict_expr, "row_idx", *CLAIM_COLUMNS, "error_code"
    )


def sheet_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values in each sheet column to help choose data types and lengths."""
    return sheets.profile_columns(*Dataset(spark, data_dir).archive(), CLAIM_FEEDS)


def footer_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ex-gratia sheet's footer total with the sum of its accepted rows."""
    return sheets.reconcile_footer_totals(
        *Dataset(spark, data_dir).archive(), EX_GRATIA
    )


def approx_distinct_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches of each sender's claim numbers and estimate distinct counts from them."""
    sketches_df = profiles.build_claim_sketches(_read_claim_view(spark, data_dir))
    stored_df = (
        Dataset(spark, data_dir).new_store().save(profiles.CLAIM_SKETCHES, sketches_df)
    )
    return profiles.estimate_distinct_claims(stored_df)


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the reported amounts by feed and arrival month."""
    return profiles.estimate_amount_percentiles(_read_claim_view(spark, data_dir))


def frequent_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent key values (placeholders and fleets) that may cause collisions between unrelated claims."""
    return profiles.find_frequent_key_values(
        _read_claim_view(spark, data_dir), BRIEF_FEEDS
    )


def near_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of reports that list nearly the same claims, such as resends and corrections."""
    return profiles.find_near_duplicate_reports(_read_claim_view(spark, data_dir))


def first_report_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each report to the earliest one with the same set of claims and count the corrected claims."""
    reports_df = Dataset(spark, data_dir).read(REPORTS)
    return copies.find_duplicate_reports(
        reports_df, read_accepted_rows(spark, data_dir, CLAIM_FEEDS), CLAIM_FEEDS
    )


def _stage_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed], load_time: datetime
) -> Version:
    data = Dataset(spark, data_dir)
    draft = data.new_store().draft()
    Loader(load_time, feeds).stage(draft, validate_reports(*data.archive(), feeds))
    return draft.commit()


def _validate_archive(data: Dataset) -> DataFrame:
    return validate_reports(*data.archive(), BRIEF_FEEDS)


def _read_claim_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims.build_view_from_rows(read_accepted_rows(spark, data_dir), BRIEF_FEEDS)
