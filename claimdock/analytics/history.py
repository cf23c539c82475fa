"""Claim version history (SCD Type 2), with audits of stale overwrites and lost corrections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimdock.feeds import Feed
from claimdock.functions.money import total
from claimdock.functions.sql import literal, literals
from claimdock.functions.times import truncate_to_month, calendar_months_between
from claimdock.operators.claims import (
    ARRIVAL_ORDER,
    CLAIM_KEYS,
    HAS_COMPLETE_KEY,
    SHEET_ROW_KEYS,
    filter_by_feed,
    build_view_exprs,
)
from claimdock.operators.skew import (
    count_before,
    first_before,
    next_row,
    previous_row,
    with_running_aggregates,
)
from claimdock.operators.upsert import Upsert
from claimdock.runtime import union_all
from claimdock.tables import MONEY_TOTAL, TIME, Table

_VALIDITY_COLUMNS = {"version_no": "bigint", "valid_from": TIME, "valid_to": TIME}


def build_claim_versions(staged: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Replay `staged` into empty tables and return every row version written with a complete key.

    Each version has the claim view columns, a `version_no`, its validity interval from `valid_from`
    up to `valid_to`, the `previous` version, and the `first_seen` timestamp of its key.
    """
    upsert = Upsert.into_empty_tables(staged, feeds)
    written = upsert.winners.filter(HAS_COMPLETE_KEY).join(
        upsert.writes, SHEET_ROW_KEYS, "left_semi"
    )
    return with_running_aggregates(
        written,
        CLAIM_KEYS,
        ARRIVAL_ORDER,
        earlier=count_before(),
        original=first_before(ARRIVAL_ORDER),
        previous=previous_row(
            ARRIVAL_ORDER, "row_idx", "mail_time", "business_date", "amount"
        ),
        successor=next_row(ARRIVAL_ORDER),
    ).selectExpr(
        *written.columns,
        "previous",
        "earlier + 1 AS version_no",
        "arrived_at AS valid_from",
        "successor.arrived_at AS valid_to",
        "nvl(original.arrived_at, arrived_at) AS first_seen",
    )


def history_table(feed: Feed) -> Table:
    lineage_columns = {
        "report_id": "bigint",
        "row_idx": "bigint",
        "mail_sender": "string",
        "mail_time": TIME,
    }
    return Table.of(
        f"{feed.name}_history", **feed.types, **lineage_columns, **_VALIDITY_COLUMNS
    )


def build_full_history(versions: DataFrame, staged: DataFrame, feed: Feed) -> DataFrame:
    """Build the feed's history rows, conformed to the schema from `history_table`."""
    validity = filter_by_feed(versions, feed).select(
        *SHEET_ROW_KEYS, *_VALIDITY_COLUMNS
    )
    return history_table(feed).conform(validity.join(staged, SHEET_ROW_KEYS))


def get_field_changes(
    versions: DataFrame, staged: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Return a row for each non-key field an update filled, erased or changed, with values as strings."""

    def select_values(feed: Feed) -> DataFrame:
        string_casts = ", ".join(f"string(`{name}`)" for name in _non_key_columns(feed))
        return filter_by_feed(staged, feed).selectExpr(
            *SHEET_ROW_KEYS, f"array({string_casts}) AS new_values"
        )

    values = union_all(map(select_values, feeds))
    column_map_args = ", ".join(
        f"{literal(feed.name)}, array({literals(_non_key_columns(feed))})"
        for feed in feeds
    )
    return (
        versions.filter("previous IS NOT NULL")
        .selectExpr(
            *SHEET_ROW_KEYS,
            "key",
            "previous.report_id old_report",
            "previous.row_idx old_row",
        )
        .join(values, SHEET_ROW_KEYS)
        .join(
            values.toDF("feed", "old_report", "old_row", "old_values"),
            ["feed", "old_report", "old_row"],
        )
        .selectExpr("*", "posexplode_outer(new_values) AS (position, new_value)")
        .withColumn("old_value", F.expr("old_values[position]"))
        .filter("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            *SHEET_ROW_KEYS,
            "key",
            f"map({column_map_args})[feed][position] AS column_name",
            "old_value",
            "new_value",
            """CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'erased'
                    ELSE 'changed' END AS change""",
        )
    )


def find_stale_overwrites(versions: DataFrame) -> DataFrame:
    """Find versions with an older mail time or business date than the version they replaced."""
    return versions.selectExpr(
        *SHEET_ROW_KEYS,
        "key",
        "previous.report_id AS previous_report_id",
        "(mail_time < previous.mail_time) IS TRUE AS older_mail",
        "(business_date < previous.business_date) IS TRUE AS older_business_date",
        f"CAST(amount - previous.amount AS {MONEY_TOTAL}) AS amount_change",
        "valid_to IS NULL AS still_current",
    ).filter("older_mail OR older_business_date")


def build_development_triangle(versions: DataFrame) -> DataFrame:
    """Build a development triangle of amount changes by cohort (month first seen) and lag in months."""
    cumulative_window = Window.partitionBy("feed", "cohort").orderBy("lag_months")
    return (
        versions.withColumn("cohort", truncate_to_month("first_seen"))
        .withColumn(
            "lag_months",
            calendar_months_between(F.col("cohort"), truncate_to_month("valid_from")),
        )
        .groupBy("feed", "cohort", "lag_months")
        .agg(
            F.count("*").alias("versions"),
            total("nvl(amount, 0) - nvl(previous.amount, 0)").alias("movement"),
        )
        .withColumn("booked", F.sum("movement").over(cumulative_window))
    )


def find_lost_corrections(
    tables: Mapping[Feed, DataFrame],
    deduplicated: DataFrame,
    staged: DataFrame,
    ignore_columns: Sequence[str] = ("serial_no",),
) -> DataFrame:
    """Find rows in the loaded `tables` that differ from the latest report for their key, with the reason."""
    latest_row_keys = (
        deduplicated.filter(HAS_COMPLETE_KEY)
        .groupBy(*CLAIM_KEYS)
        .agg(F.max(F.struct(*ARRIVAL_ORDER, "row_idx")).alias("winner"))
        .select("feed", "winner.report_id", "winner.row_idx")
    )
    latest_rows = staged.join(latest_row_keys, SHEET_ROW_KEYS, "left_semi")

    def compare_with_latest(feed: Feed, table: DataFrame) -> DataFrame:
        view_exprs = build_view_exprs(feed)
        compared_columns = (
            name for name in _non_key_columns(feed) if name not in ignore_columns
        )
        diff_count_expr = " + ".join(
            f"int(held.`{n}` IS DISTINCT FROM said.`{n}`)" for n in compared_columns
        )
        stored = table.selectExpr("*", f"{view_exprs['amount']} AS table_amount").alias(
            "held"
        )
        reported = filter_by_feed(latest_rows, feed).selectExpr(
            "*", f"{view_exprs['amount']} AS reported_amount"
        )
        return stored.join(reported.alias("said"), list(feed.keys)).selectExpr(
            "feed",
            f"{view_exprs['key']} AS key",
            "said.report_id",
            f"{diff_count_expr} AS differing_columns",
            "table_amount",
            "reported_amount",
            """CASE WHEN held.mail_sender IS NULL OR held.mail_time IS NULL THEN 'null_audit'
                    WHEN held.mail_sender = said.mail_sender THEN 'same_sender'
                    ELSE 'same_mail_time' END AS reason""",
        )

    return union_all(compare_with_latest(*entry) for entry in tables.items()).filter(
        "differing_columns > 0"
    )


def _non_key_columns(feed: Feed) -> list[str]:
    return [name for name in feed.types if name not in feed.keys]
