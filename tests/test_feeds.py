from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from claimdock.feeds import (
    AMOUNT,
    DATE,
    EX_GRATIA,
    SALVAGE_INQUIRY,
    TOTAL_LOSS,
    TOTAL_LOSS_BY_BRANCH,
    Feed,
    Field,
    TextEquals,
)
from claimdock.operators.validation import validate_reports
from claimdock.plans.load import Loader, read_feed_partition
from claimdock.tables import QUARANTINE, REPORT_LOADS
from tests.support.builders import archive, payment, make_report, vehicle
from tests.support.compare import assert_same_rows
from tests.support.plain_loader import LOAD_TIME

RESERVES = Feed(
    name="reserves",
    keyword="准备金",
    row_filter=TextEquals(0, "it's"),
    fields=(Field(1, "day", DATE), Field(2, "amount", AMOUNT, required=True)),
    keys=("day",),
    latest_by="day",
    label_position=3,
)


@pytest.mark.parametrize(
    "change",
    [
        {"name": "no spaces"},
        {"keyword": ""},
        {"keys": ()},
        {"keys": ("nope",)},
        {"latest_by": "amount"},
        {"amount": "day"},
        {"folder_by": "amount"},
        {"fields": RESERVES.fields * 2},
    ],
    ids=str,
)
def test_invalid_feed_is_rejected(change):
    with pytest.raises(ValueError):
        replace(RESERVES, **change)


@pytest.mark.parametrize(
    "arguments", [(0, "mail_time"), (-1, "a"), (0, "a", DATE, True), (0, "a`")]
)
def test_invalid_field_is_rejected(arguments):
    with pytest.raises(ValueError):
        Field(*arguments)


def test_feeds_with_conflicting_column_types_are_rejected(spark):
    conflicting_feed = replace(
        RESERVES, fields=(*RESERVES.fields, Field(3, "insured", AMOUNT))
    )
    with pytest.raises(ValueError, match="insured"):
        validate_reports(*archive(spark), [EX_GRATIA, conflicting_feed])


def test_new_feed_loads_from_its_definition_alone(spark, store):
    rows = [
        ["it's", 45292, 5],
        ["it's", 45293, None, " L 1"],
        ["it's", "soon", "x"],
        ["other", 1, 1],
    ]
    version = Loader(LOAD_TIME, [RESERVES]).load(
        store, *archive(spark, make_report(1, rows, feed="reserves"))
    )
    table = version.read(RESERVES.table).select("day", "amount")
    assert_same_rows(table, [(datetime(2024, 1, 1), Decimal(5))])
    assert sorted(row[3:] for row in version.read(QUARANTINE).fillna("").collect()) == [
        ("", "bad_date", "day", "day: not a date: soon", 2),
        ("L1", "missing_required", "amount", "amount: blank", 1),
    ]


def test_report_loads_into_multiple_feeds_and_branch_partitions(spark, store):
    unsafe_branch = "../远" * 200 + "分公司"
    rows = [
        vehicle(),
        vehicle(ck_branch=unsafe_branch, ask_price_no="other"),
        vehicle(ck_branch=unsafe_branch, claim_date="x"),
    ]
    loader = Loader(LOAD_TIME, [TOTAL_LOSS, TOTAL_LOSS_BY_BRANCH, SALVAGE_INQUIRY])
    version = loader.load(
        store, *archive(spark, make_report(1, rows, feed="total_loss"))
    )
    assert_same_rows(
        version.read(REPORT_LOADS).select("feed", "merged"),
        [("total_loss", 1), ("branch_total_loss", 2), ("salvage_inquiry", 2)],
    )
    for branch in ("深圳分公司", unsafe_branch):
        assert_same_rows(
            read_feed_partition(version, TOTAL_LOSS_BY_BRANCH, branch).select("branch"),
            [(branch,)],
        )
    quarantined = version.read(TOTAL_LOSS_BY_BRANCH.quarantine_table)
    assert_same_rows(
        quarantined.select("feed", "branch"), [("branch_total_loss", unsafe_branch)]
    )


def test_second_load_skips_loaded_reports_and_overwrites_only_staging(spark, store):
    loader = Loader(LOAD_TIME, [EX_GRATIA])
    first_report = make_report(1, [payment("C1"), payment("C1"), payment(amount=True)])
    loader.load(store, *archive(spark, first_report))
    version = loader.load(
        store,
        *archive(
            spark, first_report, make_report(2, [payment("C2")]), make_report(3, [])
        ),
    )
    assert_same_rows(
        version.read(EX_GRATIA.staging_table).select("notificationno"), [("C2",)]
    )
    assert_same_rows(version.read(QUARANTINE).select("report_id", "row_idx"), [(1, 2)])
    assert_same_rows(
        version.read(REPORT_LOADS).drop("feed"),
        [(1, 2, 1, 1), (2, 1, 0, 1), (3, 0, 0, 0)],
    )
