"""Streaming results must match the batch jobs, regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import os
from collections import Counter
from datetime import timedelta
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from claimdock.feeds import EX_GRATIA
from claimdock.plans.load import Loader
from claimdock.sources.dataset import Dataset
from claimdock.sources.store import Store
from claimdock.streaming import loads, monitors
from claimdock.streaming.runner import process_available_batches, stream_table
from claimdock.tables import (
    ALLOWLIST,
    LEDGER,
    MAILBOX,
    OUTBOX,
    QUARANTINE,
    REPORTS,
    SHEET_ROWS,
)
from tests.support import builders as build
from tests.support.builders import day, payment, make_report, vehicle
from tests.support.compare import assert_same_rows
from tests.support.expected import expected_for, group_by, month
from tests.support.plain_loader import LOAD_TIME

LOADER = Loader(LOAD_TIME, [EX_GRATIA])


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that writes each batch to the landing directory and then runs a job.

    The first run crashes right after publishing its version and is restarted.
    Each batch file's modification time is a year earlier than the previous one's.
    """
    publish = Store.publish

    def publish_and_crash(store, version):
        publish(store, version)
        raise OSError("the process is gone")

    def run_batches(table, batches, job):
        for batch_idx, rows in enumerate(batches):
            build.write_table(tmp_path / "landing", table, rows, str(batch_idx))
            os.utime(
                tmp_path / "landing" / f"{batch_idx}.parquet",
                (0, day(-365 * batch_idx).timestamp()),
            )
            stream_df = stream_table(spark, table, str(tmp_path / "landing"))
            if batch_idx == 0:
                with monkeypatch.context() as patch:
                    patch.setattr(Store, "publish", publish_and_crash)
                    with pytest.raises(
                        StreamingQueryException, match="the process is gone"
                    ):
                        job(stream_df)
            version = job(stream_df)
        return version

    return run_batches


def test_redelivered_mail_is_ingested_exactly_once(spark, store, deliver):
    first, corrupt, second = build.make_mailbox_rows(
        build.make_workbook_message(
            [payment(amount=1), payment(None), payment(amount=True)], sent=5
        ),
        build.make_message(build.make_mime_part(b"made-up bytes that are no workbook")),
        build.make_workbook_message([payment(amount=2)], sender="B", sent=1),
    )
    allowlist_df = build.create_df(
        spark, ALLOWLIST, ({"sender_key": s, "reply_to": "x@example.com"} for s in "ab")
    )
    version = deliver(
        MAILBOX,
        [[corrupt, first], [second, first, corrupt, second]],
        lambda mail_df: loads.ingest_mail_stream(mail_df, allowlist_df, store, LOADER),
    )
    expected_outcomes = [(1, "loaded", 2), (2, "open_failed", 0), (3, "loaded", 1)]
    for table in (LEDGER, loads.STREAMED_MAIL):
        assert_same_rows(
            version.read(table).select("message_id", "status", "merged"),
            expected_outcomes,
        )
    claims_df = version.read(EX_GRATIA.table).select("notificationno", "tr_amount")
    assert_same_rows(claims_df, [("C1", 2), (None, 100)])
    assert (version.read(OUTBOX).count(), version.read(QUARANTINE).count()) == (3, 1)


def test_backdated_and_empty_inbox_files_are_ingested_exactly_once(
    spark, store, tmp_path
):
    recent, old, empty = build.make_mailbox_rows(
        build.make_workbook_message([payment()]),
        build.make_workbook_message([payment("C2")]),
        b"",
    )
    allowlist_df = build.create_df(
        spark, ALLOWLIST, [{"sender_key": "a", "reply_to": "x@example.com"}]
    )
    for batch in ([recent], [{**old, "arrived_at": day(-365)}, empty], []):
        inbox = build.write_files(tmp_path / "inbox", batch)
        version = loads.ingest_mail_stream(inbox, allowlist_df, store, LOADER)
    outcomes_df = version.read(LEDGER).select("message_id", "status")
    assert_same_rows(outcomes_df, [(1, "loaded"), (2, "loaded"), (3, "bad_header")])


def test_report_stream_matches_batch_table_and_totals(spark, awkward_dir, deliver):
    dataset = Dataset(spark, awkward_dir)
    model = expected_for(awkward_dir)
    store = dataset.new_store(EX_GRATIA.table)
    reports = model.reports
    rows_df = dataset.read(SHEET_ROWS)
    version = deliver(
        REPORTS,
        [reports[:20][::-1], reports[20:55], reports[10:] + reports[60:]],
        lambda reports_df: loads.load_report_stream(
            reports_df, rows_df, store, LOADER, loads.update_office_totals
        ),
    )
    expected_table = model.final["ex_gratia"]
    assert_same_rows(version.read(EX_GRATIA.table), model.whole(expected_table))
    groups = group_by(
        expected_table.rows, lambda row: (month(row["report_date"]), row["bmmc"])
    )
    assert_same_rows(
        version.read(loads.OFFICE_TOTALS),
        (
            (*key, len(rows), sum(r["tr_amount"] or 0 for r in rows))
            for key, rows in groups.items()
        ),
    )
    expected_rejects = (
        row[:2] for row in model.quarantine_rejects() if row[2] == "ex_gratia"
    )
    assert_same_rows(
        version.read(QUARANTINE).select("report_id", "row_idx"), expected_rejects
    )


def test_report_rows_can_span_micro_batches(spark, awkward_dir, store, deliver):
    reports_df = Dataset(spark, awkward_dir).read(REPORTS)
    model = expected_for(awkward_dir)
    rows = model.table("sheet_rows")
    version = deliver(
        SHEET_ROWS,
        [rows[::2], rows[1::2]],
        lambda rows_df: loads.validate_row_stream(rows_df, reports_df, store, LOADER),
    )

    def get_expected_counts(report):
        validated_rows = model.checked[report["report_id"]]
        errors = Counter(row["faults"][0][0] for row in validated_rows if row["faults"])
        outcome_counts = (
            len(report["rows"]) - len(validated_rows),
            errors.total(),
            len(validated_rows) - errors.total(),
        )
        error_counts = itemgetter("short_row", "bad_date", "bad_number")(errors)
        return report["report_id"], report["feed"], *outcome_counts, *error_counts

    expected = (
        get_expected_counts(report)
        for report in model.reports_of("ex_gratia")
        if report["rows"]
    )
    assert_same_rows(loads.read_row_counts(version), expected)
    assert_same_rows(version.read(EX_GRATIA.staging_table), model.stage_ex_gratia())


def test_cross_feed_claim_is_flagged_regardless_of_arrival_order(spark, store, deliver):
    reports = [
        make_report(
            9, [payment("both"), payment("both"), payment("one"), payment(None)]
        ),
        make_report(
            5,
            [vehicle("both"), vehicle("one", repair_cost="x"), vehicle(None)],
            feed="total_loss",
        ),
        make_report(2, [payment("both")]),
    ]
    _, rows_df = build.archive(spark, *reports)
    version = deliver(
        REPORTS,
        [[report] for report in reports],
        lambda df: loads.watch_cross_feed_claims(df, rows_df, store),
    )
    assert_same_rows(
        version.read(loads.CROSS_FEED_CLAIMS), [("both", day(5), day(2), 1, 2)]
    )
    assert [
        spark.read.parquet(path).count() for path in version.folders["claim_sightings"]
    ] == [2, 1, 1]


def make_attempt(message_id, hour, sender="A", status="open_failed", **counts):
    run_at = day(0) + timedelta(hours=hour)
    return dict(
        message_id=message_id,
        run_at=run_at,
        mail_sender=sender,
        status=status,
        **counts,
    )


def test_daily_outcomes_count_duplicate_and_late_rows_once(store, deliver):
    loaded = make_attempt(1, 50, status="loaded", imported=4, merged=3)
    batches = [
        [loaded, loaded, make_attempt(2, 49)],
        [loaded, make_attempt(2, 1), make_attempt(3, 50)],
    ]
    version = deliver(
        LEDGER, batches, lambda df: monitors.watch_daily_outcomes(df, store)
    )
    assert_same_rows(
        version.read(monitors.DAILY_OUTCOMES),
        [
            (day(0).date(), None, "open_failed", 1, 0, 0, 0),
            (day(2).date(), None, "open_failed", 2, 0, 0, 0),
            (day(2).date(), None, "loaded", 1, 4, 0, 3),
        ],
    )


def test_late_arriving_failure_merges_two_episodes(store, deliver):
    early = [make_attempt(1, hour) for hour in (0, 1, 2, 14, 15, 16, 22.001, 23)]
    late = [
        make_attempt(2, 8, sender="a"),
        make_attempt(3, 19, status="loaded"),
        make_attempt(4, 19, None),
        early[0],
    ]
    version = deliver(
        LEDGER, [early, late], lambda df: monitors.watch_failure_episodes(df, store)
    )

    def make_episode(start_hour, end_hour, failures):
        return (
            "a",
            make_attempt(0, start_hour)["run_at"],
            make_attempt(0, end_hour)["run_at"],
            failures,
        )

    initial_df = store.version(0).read(monitors.FAILURE_EPISODES)
    assert_same_rows(initial_df, [make_episode(0, 2, 3), make_episode(14, 16, 3)])
    assert_same_rows(version.read(monitors.FAILURE_EPISODES), [make_episode(0, 16, 7)])


def test_micro_batches_enable_adaptive_execution_for_skew_handling(store, deliver):
    def record_aqe(draft, batch_df):
        draft.notes["adaptive"] = batch_df.sparkSession.conf.get(
            "spark.sql.adaptive.enabled"
        )

    version = deliver(
        LEDGER,
        [[make_attempt(1, 0)]],
        lambda df: process_available_batches(df, store, "test", record_aqe),
    )
    assert version.notes["adaptive"] == "true"
