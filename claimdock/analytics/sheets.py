"""Data quality audits of sheets: cell contents, and data that a positional load would miss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.codes import RowErrorCode
from claimdock.feeds import AMOUNT, DATE, TEXT, Feed, HasNumber, RowFilter, TextEquals
from claimdock.feeds.motor import TOTAL_ROW_LABEL
from claimdock.functions import cells
from claimdock.functions.money import sum_or_zero
from claimdock.functions.sql import case_when, literal, case_on_column
from claimdock.functions.times import seconds_between
from claimdock.operators.accounting import REPORT_KEYS, get_report_feeds
from claimdock.operators.claims import (
    ARRIVAL_ORDER,
    CLAIM_KEYS,
    HAS_COMPLETE_KEY,
    SHEET_ROW_KEYS,
    build_view_from_rows,
)
from claimdock.operators.skew import next_row, with_running_aggregates
from claimdock.operators.validation import (
    validate_reports,
    explode_by_feed,
    apply_feed_filters,
)
from claimdock.runtime import broadcast_if_few_rows
from claimdock.tables import MONEY_TOTAL


def convert_cells(
    reports: DataFrame, sheet_rows: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Return the converted value or error code for each mapped cell in rows that pass their feed's filter."""

    def type_condition(field_type: str, strip: bool = False) -> str:
        def position_condition(feed: Feed) -> str:
            positions = [
                str(f.position)
                for f in feed.fields
                if (f.type, f.strip) == (field_type, strip)
            ]
            return f"position IN ({', '.join(positions)})" if positions else "false"

        return case_on_column(
            "feed", {feed.name: position_condition(feed) for feed in feeds}
        )

    is_text = type_condition(TEXT)
    is_key = type_condition(TEXT, strip=True)
    is_amount = type_condition(AMOUNT)
    is_date = type_condition(DATE)
    error_code_expr = case_when(
        [
            (f"{is_amount} AND as_amount IS NULL", literal(RowErrorCode.BAD_NUMBER)),
            (f"{is_date} AND as_date IS NULL", literal(RowErrorCode.BAD_DATE)),
        ]
    )
    return (
        apply_feed_filters(sheet_rows, feeds)
        .join(broadcast_if_few_rows(get_report_feeds(reports, feeds)), REPORT_KEYS)
        .withColumn("dates", F.expr(cells.date_system("datemode")))
        .selectExpr(*SHEET_ROW_KEYS, "dates", "posexplode(cells) AS (position, cell)")
        .filter(f"{is_text} OR {is_key} OR {is_amount} OR {is_date}")
        .selectExpr(
            "*",
            case_when(
                [(is_text, cells.as_text("cell")), (is_key, cells.as_key("cell"))]
            )
            + " as_text",
            f"IF({is_amount}, {cells.as_amount('cell')}, NULL) AS as_amount",
            f"IF({is_date}, {cells.as_date('cell', 'dates')}, NULL) AS as_date",
        )
        .withColumn(
            "error_code",
            F.expr(f"IF({cells.is_non_empty('cell')}, {error_code_expr}, NULL)"),
        )
        .drop("feed", "dates", "cell")
    )


def find_silently_dropped_rows(
    reports: DataFrame, sheet_rows: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Find rows that look like data but are dropped by their feed's filter without an error."""

    def build_reason_expr(row_filter: RowFilter) -> str:
        cell = cells.at(row_filter.position)
        has_value = f"exists(cells, cell -> {cells.get_kind('cell')} != 'empty')"
        branches = [
            (f"size(cells) <= {row_filter.position} AND {has_value}", "'too_narrow'")
        ]
        if isinstance(row_filter, HasNumber):
            is_numeric_text = (
                f"{cell}.kind = 'text' AND {cells.as_amount(cell)} IS NOT NULL"
            )
            branches.append((is_numeric_text, "'amount_as_text'"))
        if isinstance(row_filter, TextEquals):
            normalized_text = f"regexp_replace({cells.get_text(cell)}, {literal(cells.WHITESPACE_PATTERN)}, '')"
            branches.append(
                (f"{normalized_text} = {literal(row_filter.text)}", "'odd_space'")
            )
        return case_when(branches)

    drop_conditions = {
        feed: f"({feed.row_filter.condition()}) IS NOT TRUE" for feed in feeds
    }
    filter_cell_expr = case_on_column(
        "feed", {feed.name: cells.at(feed.row_filter.position) for feed in feeds}
    )
    reason_expr = case_on_column(
        "feed", {feed.name: build_reason_expr(feed.row_filter) for feed in feeds}
    )
    return (
        explode_by_feed(sheet_rows, drop_conditions)
        .selectExpr(
            *SHEET_ROW_KEYS, f"{filter_cell_expr} AS tested", f"{reason_expr} AS reason"
        )
        .filter("reason IS NOT NULL")
        .selectExpr(
            *SHEET_ROW_KEYS,
            "reason",
            f"{cells.get_text('tested')} AS cell_text",
            f"IF(reason = 'amount_as_text', {cells.as_amount('tested')}, NULL) AS amount",
        )
        .join(get_report_feeds(reports, feeds), REPORT_KEYS)
        .select("report_id", "row_idx", "feed", "reason", "cell_text", "amount")
    )


def profile_columns(
    reports: DataFrame, sheet_rows: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Profile raw cell types, lengths and numeric ranges for each column of each feed.

    Cells are pre-aggregated by distinct text, so string functions run once per value, not per cell.
    """
    value_counts = (
        sheet_rows.join(
            broadcast_if_few_rows(get_report_feeds(reports, feeds)), "report_id"
        )
        .selectExpr("feed", "posexplode(cells) AS (position, cell)")
        .selectExpr(
            "*",
            f"{cells.get_kind('cell')} AS kind",
            f"{cells.get_text('cell')} AS text",
        )
        .groupBy("feed", "position", "kind", "text")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(cell.num) AS low"),
            F.expr("max(cell.num) high"),
        )
    )
    aggregates = [
        "sum(n) AS cell_count",
        *(f"sum(IF(kind = '{kind}', n, 0)) AS {kind}_cells" for kind in cells.KINDS),
        f"sum(IF(text != {cells.strip_blanks('text')}, n, 0)) AS padded_cells",
        "count(text) AS distinct_texts",
        "max(length(text)) AS max_length",
        "min(IF(kind = 'number', low, NULL)) AS min_number",
        "max(IF(kind = 'number', high, NULL)) AS max_number",
    ]
    return value_counts.groupBy("feed", "position").agg(*map(F.expr, aggregates))


def reconcile_footer_totals(
    reports: DataFrame, sheet_rows: DataFrame, feed: Feed, label: str = TOTAL_ROW_LABEL
) -> DataFrame:
    """Reconcile the total in each sheet's last `label` row with the sum of its accepted rows.

    Intended for feeds that filter on the amount column, where total rows pass the filter like data rows.
    """
    is_labelled = f"({TextEquals(0, label).condition()}) IS TRUE AS is_labelled"
    validated = validate_reports(
        reports, sheet_rows.selectExpr("*", is_labelled), [feed.brief()]
    )
    return (
        validated.selectExpr(
            "report_id",
            f"`{feed.amount}` AS amount",
            f"IF(is_labelled AND `{feed.amount}` IS NOT NULL, row_idx, NULL) AS total_row",
            "error_code IS NULL AND total_row IS NULL AS counts",
        )
        .groupBy("report_id")
        .agg(
            F.expr("max_by(amount, total_row) AS stated_total"),
            F.expr("count_if(counts) AS accepted_rows"),
            sum_or_zero("IF(counts, amount, NULL)").alias("accepted_total"),
        )
        .filter("stated_total IS NOT NULL")
        .withColumn(
            "difference",
            F.expr(f"CAST(stated_total - accepted_total AS {MONEY_TOTAL})"),
        )
        .withColumn("balanced", F.col("difference") == 0)
    )


def track_reject_recovery(validated: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """For each rejected row, find the next report with a valid row for its key, and the time to recovery.

    A key's rejected and accepted rows are sorted into one sequence to avoid a pairwise join.
    Accepted rows sort first within a report, so they never count as a recovery for that same report.
    """
    rows = build_view_from_rows(validated, feeds, "error_code IS NOT NULL AS failed")
    rows = rows.filter(f"failed OR {HAS_COMPLETE_KEY}").select(
        *CLAIM_KEYS, *ARRIVAL_ORDER, "failed", "row_idx"
    )
    recovery = next_row(ARRIVAL_ORDER, where=~F.col("failed"))
    return (
        with_running_aggregates(
            rows, CLAIM_KEYS, [*ARRIVAL_ORDER, "failed", "row_idx"], recovery=recovery
        )
        .filter("failed")
        .select(
            *SHEET_ROW_KEYS,
            "key",
            F.col("recovery.report_id").alias("recovered_report_id"),
            seconds_between(F.col("arrived_at"), F.col("recovery.arrived_at")).alias(
                "wait_seconds"
            ),
        )
    )
