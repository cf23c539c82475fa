"""Defaults, output columns and helpers shared by several queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimdock.feeds import BRIEF_FEEDS, CLAIM_FEEDS, Feed
from claimdock.operators.claims import NAMED_KEY_EXPRS, build_view_from_tables
from claimdock.operators.validation import filter_accepted, validate_reports
from claimdock.sources.dataset import Dataset
from claimdock.sources.store import Version

#: Default load timestamp, used unless the caller provides one.
LOAD_TIME = datetime(2025, 1, 1)

CLAIM_TABLES = tuple(feed.table for feed in CLAIM_FEEDS)

#: Columns common to both feeds, as selected from the claim view.
CLAIM_COLUMNS = ["feed", *NAMED_KEY_EXPRS, "business_date", "amount"]
MAIL_METADATA_COLUMNS = ["mail_sender", "mail_time"]
AUDIT_COLUMNS = [*MAIL_METADATA_COLUMNS, "create_time", "update_time"]


def read_accepted_rows(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = BRIEF_FEEDS
) -> DataFrame:
    """Read the archived report rows that pass validation for `feeds`."""
    return filter_accepted(validate_reports(*Dataset(spark, data_dir).archive(), feeds))


def read_claim_rows(version: Version, *extra_columns: str) -> DataFrame:
    """Read both claim tables at `version`, selecting `CLAIM_COLUMNS` followed by `extra_columns`."""
    tables = {feed: version.read(feed.traced_table) for feed in CLAIM_FEEDS}
    return build_view_from_tables(tables, *extra_columns).selectExpr(
        *CLAIM_COLUMNS, *extra_columns
    )


def with_named_key(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Select `leading_columns`, `feed` and the two fields of `key`, followed by the remaining columns."""
    remaining_columns = df.drop(*leading_columns, "feed", "key").columns
    return df.selectExpr(*leading_columns, "feed", *NAMED_KEY_EXPRS, *remaining_columns)
