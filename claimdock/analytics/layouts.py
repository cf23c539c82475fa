"""Detect and repair header drift that would break positional column mapping.

A report's header is its first row with a cell matching `marker_title`. A feed's expected header
(the `usual` column) is the most common header among its reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.feeds import Feed
from claimdock.feeds.motor import CLAIM_NUMBER_TITLE
from claimdock.functions import cells
from claimdock.operators.accounting import REPORT_KEYS, get_report_feeds
from claimdock.operators.validation import join_sheet_rows
from claimdock.runtime import materialize


def detect_header_drift(
    reports: DataFrame,
    sheet_rows: DataFrame,
    feeds: Sequence[Feed],
    marker_title: str = CLAIM_NUMBER_TITLE,
) -> DataFrame:
    """Compare each report's header with the expected header and locate the first mismatch."""
    non_empty_reports = sheet_rows.selectExpr(
        "report_id", "true AS has_rows"
    ).distinct()
    first_mismatch_expr = "array_position(zip_with(titles, usual, (own, common) -> own <=> common), false)"
    verdict_expr = """CASE WHEN has_rows IS NULL THEN 'no_rows'
                      WHEN titles IS NULL THEN 'no_header'
                      WHEN first_difference IS NULL THEN 'same'
                      WHEN first_difference = size(titles) THEN 'narrower'
                      WHEN first_difference = size(usual) THEN 'wider'
                      ELSE 'rearranged' END AS verdict"""
    return (
        _extract_headers(reports, sheet_rows, feeds, marker_title)
        .join(non_empty_reports, "report_id", "left")
        .withColumn(
            "first_difference", F.expr(f"int(nullif({first_mismatch_expr}, 0) - 1)")
        )
        .selectExpr(
            *REPORT_KEYS,
            verdict_expr,
            "header_row",
            "array_size(titles) AS width",
            "first_difference",
        )
    )


def realign_columns(
    reports: DataFrame,
    sheet_rows: DataFrame,
    feeds: Sequence[Feed],
    marker_title: str = CLAIM_NUMBER_TITLE,
) -> tuple[DataFrame, DataFrame]:
    """Restore the expected column order in reports that `detect_header_drift` flags as rearranged.

    Return a `verdict` for each such report, and the reordered sheet rows of those marked "realigned".
    Column mappings are never guessed, so a report is not repaired if an expected title is missing
    ("missing_title") or duplicated ("repeated_title").
    """
    verdict_expr = """CASE WHEN size(array_except(usual, titles)) > 0 THEN 'missing_title'
        WHEN size(filter(titles, title -> array_contains(usual, title))) > size(array_distinct(usual))
          OR size(array_distinct(usual)) < size(usual) THEN 'repeated_title'
        ELSE 'realigned' END AS verdict"""
    rearranged = materialize(
        _extract_headers(reports, sheet_rows, feeds, marker_title)
        .filter("slice(titles, 1, size(usual)) != slice(usual, 1, size(titles))")
        .selectExpr(
            *REPORT_KEYS,
            verdict_expr,
            "transform(usual, t -> int(array_position(titles, t))) AS places",
        )
    )
    column_mappings = rearranged.filter("verdict = 'realigned'").select(
        "report_id", "places"
    )
    rows = join_sheet_rows(
        column_mappings, sheet_rows, row_bytes="64 + 4 * size(places)"
    )
    reordered_cells = F.expr("transform(places, place -> try_element_at(cells, place))")
    return rearranged.drop("places"), rows.withColumn("cells", reordered_cells).drop(
        "places"
    )


def _extract_headers(
    reports: DataFrame, sheet_rows: DataFrame, feeds: Sequence[Feed], marker_title: str
) -> DataFrame:
    """Return each report's `header_row` and `titles`, if any, and its feed's expected titles (`usual`)."""
    titles_expr = f"transform(cells, cell -> nvl({cells.get_text('cell')}, ''))"
    # The explode keeps the expensive exact filter separate from the cheap prefilter that runs in the scan.
    headers = materialize(
        sheet_rows.filter(F.array_contains("cells.text", marker_title))
        .withColumn("titles", F.explode(F.array(F.expr(titles_expr))))
        .filter(F.array_contains("titles", marker_title))
        .groupBy("report_id")
        .agg(
            F.expr("min(row_idx) AS header_row"),
            F.expr("min_by(titles, row_idx) AS titles"),
        )
    )
    report_headers = get_report_feeds(reports, feeds).join(headers, "report_id", "left")
    expected_headers = (
        report_headers.filter("titles IS NOT NULL")
        .groupBy("feed", "titles")
        .agg(F.expr("struct(count(*), ~min(report_id)) AS support"))
        .groupBy("feed")
        .agg(F.expr("max_by(titles, support) AS usual"))
    )
    # `expected_headers` has one row per declared feed, so it is safe to broadcast.
    return report_headers.join(F.broadcast(expected_headers), "feed", "left")
