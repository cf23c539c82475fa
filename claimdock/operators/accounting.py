"""Per-report row counts, reconciliation and error lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimdock.feeds import Feed
from claimdock.functions.replies import LINE_BREAK, load_summary
from claimdock.functions.sql import literal
from claimdock.operators.upsert import Upsert
from claimdock.operators.validation import assign_feeds
from claimdock.runtime import union_all

REPORT_KEYS = ["report_id", "feed"]

_ROWS_PER_PART = 4096


def get_report_feeds(reports: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return each report ID paired with every feed that reads the report."""
    return assign_feeds(reports.select(*REPORT_KEYS), feeds)


def compute_load_counts(
    reports: DataFrame, validated_rows: DataFrame, upsert: Upsert
) -> DataFrame:
    """Count `imported`, `failed` and `merged` rows per report and feed, with zeros for empty reports.

    Rows are counted before deduplication. Filtered rows count as neither imported nor failed.
    """
    return sum_by_key(
        REPORT_KEYS,
        reports.select(*REPORT_KEYS),
        _validation_flags(validated_rows),
        upsert.writes.selectExpr(*REPORT_KEYS, "rows_written AS merged"),
    )


def reconcile_rows(
    reports: DataFrame,
    sheet_rows: DataFrame,
    feeds: Sequence[Feed],
    validated_rows: DataFrame,
    upsert: Upsert,
) -> DataFrame:
    """Reconcile each report's row counts by outcome, from the source sheet to the claim table."""
    row_counts = sheet_rows.groupBy("report_id").agg(F.count("*").alias("row_count"))
    write_counts = upsert.writes.selectExpr(
        *REPORT_KEYS,
        "int(inserted) AS inserted",
        "int(NOT inserted) AS updated",
        "rows_written merged",
    )
    totals = sum_by_key(
        REPORT_KEYS,
        get_report_feeds(reports, feeds).join(row_counts, "report_id", "left"),
        _validation_flags(validated_rows),
        upsert.winners.selectExpr(*REPORT_KEYS, "1 AS winners"),
        write_counts,
    )
    return totals.selectExpr(
        *REPORT_KEYS,
        "row_count",
        "row_count - failed - imported AS filtered",
        "failed",
        "imported",
        "imported - winners AS superseded",
        "inserted",
        "updated",
        "winners - inserted - updated AS skipped",
        "merged",
    ).withColumn("summary", load_summary())


def build_error_parts(rejects: DataFrame) -> DataFrame:
    """Build `ERROR_PARTS`: the label and error code of each rejected row, in bounded chunks of sheet rows."""
    error_line_sql = (
        f"concat(nvl(label, ''), {literal(LINE_BREAK)}, error_code) AS errors"
    )
    error_lines = rejects.selectExpr(
        *REPORT_KEYS, "row_idx", error_line_sql, f"row_idx DIV {_ROWS_PER_PART} AS part"
    )
    return error_lines.groupBy(*REPORT_KEYS, "part").agg(
        F.count("*").alias("failed"), _concat_error_lines("row_idx")
    )


def concat_error_parts(error_parts: DataFrame) -> DataFrame:
    """Concatenate each report's parts into one `errors` string, for outputs that need a single value."""
    return error_parts.groupBy(*REPORT_KEYS).agg(
        F.sum("failed").alias("failed"), _concat_error_lines("part")
    )


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every non-key column per key, in one pre-aggregated shuffle."""
    combined = union_all(dfs)
    sum_exprs = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in combined.columns
        if name not in keys
    )
    return combined.groupBy(*keys).agg(*map(F.expr, sum_exprs))


def _concat_error_lines(order_col: str) -> Column:
    sorted_errors = F.sort_array(F.collect_list(F.struct(order_col, "errors"))).errors
    return F.array_join(sorted_errors, LINE_BREAK).alias("errors")


def _validation_flags(validated_rows: DataFrame) -> DataFrame:
    return validated_rows.selectExpr(
        *REPORT_KEYS,
        "int(error_code IS NULL) AS imported",
        "int(error_code IS NOT NULL) AS failed",
    )
