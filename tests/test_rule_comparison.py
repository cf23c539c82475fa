"""Tests for comparing update rules without materializing the values of rows on which they agree."""

from __future__ import annotations

import pytest

from claimdock.analytics.rules import compare_rules
from claimdock.feeds import EX_GRATIA, NEWEST_MAIL_WINS, SENDER_AND_TIME_DIFFER
from claimdock.operators import claims
from claimdock.operators.validation import filter_accepted, validate_reports
from claimdock.session import MAX_BROADCAST_BYTES
from claimdock.tables import SHEET_ROWS
from tests.support.builders import archive, create_df, payment, make_report
from tests.support.compare import assert_same_rows, create_isolated_session


def test_compare_rules_materializes_values_only_for_differing_rows(spark):
    original = make_report(1, [payment(f"C{n}") for n in range(200)])
    correction = make_report(2, [payment("C70", amount=130)])
    staged = filter_accepted(
        validate_reports(*archive(spark, original, correction), [EX_GRATIA])
    )
    stored = {EX_GRATIA: EX_GRATIA.table.empty(spark)}
    result = compare_rules(
        staged, stored, standard=SENDER_AND_TIME_DIFFER, newest=NEWEST_MAIL_WINS
    )
    actual = result.selectExpr(
        "key[0]", "standard_report_id", "newest_report_id", "amount_change"
    )
    assert_same_rows(actual, [("C70", 1, 2, 30)])
    # One row for the differing pair, plus one for each of its two states.
    assert spark.read.parquet(*result.inputFiles()).count() == 3


@pytest.mark.parametrize("limit", [1 << 20, 0], ids=["broadcast", "shuffled"])
def test_filter_by_position_returns_exactly_the_matching_rows(spark, limit):
    spark = create_isolated_session(spark, {MAX_BROADCAST_BYTES.key: limit})
    positions = [
        (n, idx)
        for n in (1, 2)
        for idx in (-65, -64, -1, 0, 1, 31, 32, 63, 64, 127, 2**40)
    ]

    def make_sheet_rows(row_positions):
        return create_df(
            spark,
            SHEET_ROWS,
            ({"report_id": n, "row_idx": idx} for n, idx in row_positions),
        )

    result = claims.filter_by_position(
        make_sheet_rows(positions * 2), make_sheet_rows(positions[::2] * 3)
    )
    assert_same_rows(result.select("report_id", "row_idx"), positions[::2] * 2)
