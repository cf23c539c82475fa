"""Tests that incremental archive loads miss no data and write only the rows that change."""

from __future__ import annotations

import pytest

from claimdock.feeds import EX_GRATIA, SALVAGE_INQUIRY, TOTAL_LOSS
from claimdock.plans.load import Loader
from claimdock.plans.maintenance import load_next_reports
from claimdock.plans.retry import retry_quarantine
from claimdock.plans.snapshots import publish_by_quarter
from claimdock.sources.dataset import Dataset
from claimdock.tables import LEDGER, QUARANTINE, REPORT_LOADS
from tests.support.builders import archive, payment, make_report, vehicle
from tests.support.compare import assert_same_rows, collect_normalized_rows
from tests.support.plain_loader import LOAD_TIME

LOADER = Loader(LOAD_TIME, [EX_GRATIA])


def read_amounts(version):
    return version.read(EX_GRATIA.table).select("notificationno", "tr_amount")


def test_load_writes_only_changed_rows(spark, sample_dir):
    store = Dataset(spark, sample_dir).new_store(EX_GRATIA.table)
    initial_rows = collect_normalized_rows(read_amounts(store.latest()))
    for number, sender in enumerate("ABB", 1):
        LOADER.load(
            store,
            *archive(spark, make_report(number, [payment(amount=number)], sender)),
        )
    initial, inserted, updated, skipped = (
        store.version(n).folders[EX_GRATIA.table.name] for n in range(4)
    )
    assert (initial, inserted, updated) == (skipped[:1], skipped[:2], skipped)
    assert [spark.read.parquet(folder).count() for folder in skipped[1:]] == [1, 1]
    for number, added in enumerate([[], [("C1", 1)], [("C1", 2)], [("C1", 2)]]):
        assert_same_rows(read_amounts(store.version(number)), initial_rows + added)


def test_new_feed_is_backfilled_from_earlier_reports(spark, store):
    reports = archive(spark, make_report(1, [vehicle(plate=None)], feed="total_loss"))
    Loader(LOAD_TIME, [TOTAL_LOSS]).load(store, *reports)
    version = Loader(LOAD_TIME, [TOTAL_LOSS, SALVAGE_INQUIRY]).load(store, *reports)
    assert [
        version.read(feed.table).count() for feed in (TOTAL_LOSS, SALVAGE_INQUIRY)
    ] == [1, 1]


def test_late_arriving_report_for_published_quarter_is_loaded(spark, store):
    january, late, april = (
        make_report(day, [payment(f"C{day}"), payment(None)]) for day in (1, 20, 100)
    )
    publish_by_quarter(store, LOADER, *archive(spark, january))
    for _ in range(2):
        publish_by_quarter(store, LOADER, *archive(spark, january, late, april))
    assert store.version_count() == 3
    assert_same_rows(
        read_amounts(store.latest()),
        ((claim, 100) for claim in ("C1", "C20", "C100", *[None] * 3)),
    )


def test_load_next_reports_finds_first_valid_report_after_long_gap(spark, store):
    invalid_reports = [make_report(day, [payment(amount=True)]) for day in (1, 2, 30)]
    reports = archive(
        spark,
        *invalid_reports,
        *(make_report(day, [payment(amount=day)]) for day in (300, 200)),
    )
    upsert = load_next_reports(store, LOADER, *reports)
    assert_same_rows(store.latest().read(REPORT_LOADS).select("report_id"), [(200,)])
    assert_same_rows(
        store.latest().read(EX_GRATIA.traced_table),
        collect_normalized_rows(upsert.table(EX_GRATIA, LOAD_TIME)),
    )


def test_retry_applies_recovered_rows_in_original_report_order(spark, store):
    coercible = [
        payment("typed", amount=1, before_discuss="1,234.50"),
        payment(None, report_date="2024-02-29"),
    ]
    unrecoverable = payment("hopeless", report_date="2023-02-28", after_discuss="1,,2")
    reports = [
        make_report(1, [*coercible, payment("short")[:9], unrecoverable]),
        make_report(
            2, [payment("typed", amount=2), payment(None, amount=2), payment("other")]
        ),
    ]
    store.adopt({})
    for count in (1, 2):
        LOADER.load(store, *archive(spark, *reports[:count]))
    relaxed_loader = Loader(LOAD_TIME, [EX_GRATIA.relaxed()])
    for _ in range(2):
        version = retry_quarantine(store, relaxed_loader, *archive(spark, *reports))
        recovered = [("typed", 1), (None, 100), ("short", 100)]
        assert_same_rows(read_amounts(version), [*recovered, (None, 2), ("other", 100)])
        remaining = version.read(QUARANTINE).select(
            "label", "error_code", "column_name"
        )
        assert_same_rows(remaining, [("hopeless", "bad_number", "after_discuss")])


def test_retry_rejects_load_history_missing_from_archive(spark, store):
    store.adopt({})
    store.save(LEDGER, LEDGER.empty(spark))
    with pytest.raises(ValueError, match="mail was loaded"):
        retry_quarantine(store, LOADER, *archive(spark))
