"""A narrow claim view with a common schema for all feeds, and deduplication on that view.

The view has `feed`, `key` (the key values as an array), `business_date` and `amount`. Rows are
selected on it for all feeds at once; the remaining columns are fetched only for the selected rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.feeds import Feed
from claimdock.functions.sql import literal, case_on_column
from claimdock.runtime import materialize, union_all
from claimdock.session import MAX_BROADCAST_BYTES
from claimdock.tables import MONEY

#: Key columns for claims and sheet rows, and the columns that sort reports by arrival.
CLAIM_KEYS = ["feed", "key"]
SHEET_ROW_KEYS = ["feed", "report_id", "row_idx"]
ARRIVAL_ORDER = ["arrived_at", "report_id"]

#: A key containing a null equals no other key, so its row never matches a stored row.
HAS_COMPLETE_KEY = "sort_array(key)[0] IS NOT NULL"

#: The two parts of the composite key, aliased for outputs that span both claim feeds.
NAMED_KEY_EXPRS = ["key[0] AS notificationno", "key[1] AS plate_or_insured"]

#: Size of one hash table entry holding the bitmap for 64 sheet rows.
_BYTES_PER_BITMAP_ROW = 64


def filter_by_feed(df: DataFrame, feed: Feed) -> DataFrame:
    return df.filter(f"feed = {literal(feed.name)}")


def filter_by_position(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter one feed's rows to those whose `report_id` and `row_idx` appear in `positions`.

    Positions are packed into 64-bit bitmaps, so that many can be broadcast without shuffling `df`.
    If the bitmaps are too large to broadcast, a shuffle hash join is used: one shuffle and no sort.
    """
    bucket_sql = "shiftright(row_idx, 6)"
    mask_sql = "shiftleft(1L, int(row_idx & 63))"
    buckets = positions.groupBy(
        F.expr("report_id AS _report"), F.expr(f"{bucket_sql} AS _stretch")
    )
    bitmaps = materialize(buckets.agg(F.expr(f"bit_or({mask_sql}) AS _marks")))
    can_broadcast = bitmaps.count() * _BYTES_PER_BITMAP_ROW <= MAX_BROADCAST_BYTES.of(
        df.sparkSession
    )
    join_condition = F.expr(
        f"report_id = _report AND {bucket_sql} = _stretch AND ({mask_sql} & _marks) != 0"
    )
    return df.join(
        bitmaps.hint("broadcast" if can_broadcast else "shuffle_hash"),
        join_condition,
        "left_semi",
    )


def build_view_exprs(feed: Feed) -> dict[str, str]:
    """Return the SQL expressions that map a feed's columns to the claim view."""
    return {
        "feed": literal(feed.name),
        "key": f"array({', '.join(f'string(`{key}`)' for key in feed.keys)})",
        "business_date": f"`{feed.latest_by}`",
        "amount": f"`{feed.amount}`" if feed.amount else f"CAST(NULL AS {MONEY})",
    }


def build_view_from_rows(
    df: DataFrame, feeds: Sequence[Feed], *extra_cols: str
) -> DataFrame:
    """Project validated sheet rows to the claim view, with position, arrival time, sender and mail time."""
    view_exprs = [
        case_on_column(
            "feed", {feed.name: build_view_exprs(feed)[name] for feed in feeds}
        )
        + f" AS {name}"
        for name in ("key", "business_date", "amount")
    ]
    return df.selectExpr(
        *SHEET_ROW_KEYS,
        *view_exprs,
        "arrived_at",
        "mail_sender",
        "mail_time",
        *extra_cols,
    )


def build_view_from_tables(
    tables: Mapping[Feed, DataFrame], *extra_cols: str
) -> DataFrame:
    """Project each feed's table to the claim view and union the results."""
    return union_all(
        table.selectExpr(
            *(f"{sql} AS {name}" for name, sql in build_view_exprs(feed).items()),
            *extra_cols,
        )
        for feed, table in tables.items()
    )


def latest_per_key(
    staged: DataFrame, feeds: Sequence[Feed], *extra_cols: str
) -> DataFrame:
    """Deduplicate to one claim view row per report and key, with the group's row count as `candidates`.

    A null business date ranks highest, then the latest date, and ties go to the lowest `row_idx`.
    Null keys are grouped together. This uses an aggregation rather than a window, so a hot key in
    a huge report is reduced before the shuffle.
    """
    payload_cols = ", ".join(["business_date", "amount", *extra_cols])
    sort_key = f"struct(business_date IS NULL, business_date, ~row_idx AS height, struct({payload_cols}) AS row)"
    return (
        build_view_from_rows(staged, feeds, *extra_cols)
        .groupBy("report_id", *CLAIM_KEYS, "arrived_at", "mail_sender", "mail_time")
        .agg(F.expr(f"max({sort_key}) AS best"), F.expr("count(*) AS candidates"))
        .selectExpr("* EXCEPT (best)", "~best.height AS row_idx", "best.row.*")
    )
