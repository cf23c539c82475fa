"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from claimdock.feeds import EX_GRATIA
from claimdock.operators.ledger import get_pending_messages
from claimdock.operators.skew import with_group_size
from claimdock.operators.upsert import Upsert
from claimdock.operators.validation import (
    filter_accepted,
    assign_feeds,
    validate_pending_reports,
    validate_reports,
    join_sheet_rows,
)
from claimdock.queries.catalog import QUERIES
from claimdock.runtime import spill
from claimdock.session import MAX_BROADCAST_BYTES
from claimdock.sources.dataset import Dataset
from claimdock.sources.store import read_folders
from claimdock.tables import LEDGER, MAILBOX
from tests.support import compare
from tests.support.builders import (
    archive,
    day,
    create_df,
    make_mailbox_rows,
    payment,
    make_report,
    write_table,
)
from tests.support.compare import assert_same_rows, create_isolated_session

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
AGGRESSIVE_SKEW_SETTINGS = {
    **NO_AUTOMATIC_BROADCAST,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffled_columns(plan_text):
    return " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text))


def test_raw_cells_stay_in_jvm_and_are_not_shuffled(spark, sample_dir, plan):
    plan_text = plan(
        QUERIES["latest_per_key"](
            create_isolated_session(spark, NO_AUTOMATIC_BROADCAST), sample_dir
        )
    )
    assert "report_id" in shuffled_columns(
        plan_text
    ) and "cells" not in shuffled_columns(plan_text)
    assert plan_text.count("sheet_rows.parquet") == 1
    assert not re.search("Python|Arrow|Window|Cartesian|NestedLoop", plan_text)


def test_validate_reports_uses_skew_join_for_large_report(spark, plan):
    spark = create_isolated_session(spark, AGGRESSIVE_SKEW_SETTINGS)
    sizes = [4000] + [1] * 30
    reports = (
        make_report(n, [payment(f"C{i}") for i in range(size)])
        for n, size in enumerate(sizes)
    )
    report_headers, sheet_rows = archive(spark, *reports)
    grouped = validate_reports(
        report_headers, sheet_rows.repartition(8), [EX_GRATIA]
    ).groupBy("report_id", "feed")
    result = grouped.agg(F.count_distinct("notificationno"))
    assert sorted(row[2] for row in result.collect()) == sorted(sizes)
    assert "skew=true" in plan(result)


def test_with_group_size_uses_skew_join_for_hot_key(spark, plan):
    df = create_isolated_session(spark, AGGRESSIVE_SKEW_SETTINGS).range(0, 60_000, 1, 8)
    result = with_group_size(
        df.selectExpr("id", "IF(id % 2 = 0, 0, id % 99) key"), ["key"], "size"
    )
    assert max(row.size for row in result.collect()) > 30_000
    assert "skew=true" in plan(result)


@pytest.mark.parametrize(("limit", "table_is_shuffled"), [(1 << 20, False), (10, True)])
def test_batch_is_broadcast_only_if_measured_size_is_within_limit(
    spark, sample_dir, plan, limit, table_is_shuffled
):
    spark = create_isolated_session(
        spark, {**NO_AUTOMATIC_BROADCAST, MAX_BROADCAST_BYTES.key: limit}
    )
    staged = filter_accepted(
        validate_reports(*archive(spark, make_report(1, [payment()])), [EX_GRATIA])
    )
    upsert = Upsert(
        staged, {EX_GRATIA: Dataset(spark, sample_dir).read(EX_GRATIA.table)}
    )
    plan_text = plan(upsert.overwritten(EX_GRATIA))
    assert ("discuss_reson" in shuffled_columns(plan_text)) == table_is_shuffled


@pytest.mark.parametrize(
    ("limit", "broadcast", "candidates"), [(0, set(), 40), (1000, {"_hash"}, 10)]
)
def test_large_batch_is_not_broadcast_despite_low_size_estimate(
    spark, plan, limit, broadcast, candidates
):
    spark = create_isolated_session(spark, {MAX_BROADCAST_BYTES.key: limit})
    incoming = make_report(1, [payment(f"C{n}") for n in range(20)])
    staged = spill(
        filter_accepted(validate_reports(*archive(spark, incoming), [EX_GRATIA]))
    )
    stored_values = {"insured": "甲", "mail_sender": "B", "mail_time": day(0)}
    stored = create_df(
        spark,
        EX_GRATIA.table,
        ({"notificationno": f"C{n}", **stored_values} for n in range(10, 50)),
    )
    upsert = Upsert(staged, {EX_GRATIA: stored})
    written = upsert.written(EX_GRATIA)
    broadcast_inputs = " ".join(
        re.findall(r"\) BroadcastExchange\nInput \[\d+\]: (.*)", plan(written))
    )
    assert set(re.findall(r"(\w+)#", broadcast_inputs)) == broadcast
    assert upsert.candidates[EX_GRATIA].count() == candidates
    assert_same_rows(
        written.select("notificationno", "merge_action"),
        ((f"C{n}", "inserted" if n < 10 else "updated") for n in range(20)),
    )


def test_join_sheet_rows_pushes_down_report_id_filter(spark, sample_dir, plan):
    reports, sheet_rows = Dataset(spark, sample_dir).archive()
    plan_text = plan(
        join_sheet_rows(reports.filter("month(arrived_at) = 1"), sheet_rows)
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(report_id", plan_text)


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_archive_pruning_and_results_are_independent_of_join_strategy(
    spark, sample_dir, plan, limit
):
    spark = create_isolated_session(
        spark, {**NO_AUTOMATIC_BROADCAST, MAX_BROADCAST_BYTES.key: limit}
    )
    reports, sheet_rows = Dataset(spark, sample_dir).archive()
    reports = reports.filter("month(arrived_at) = 1")
    feeds = [EX_GRATIA]
    validated = validate_pending_reports(
        assign_feeds(reports, feeds), sheet_rows, feeds
    )
    plan_text = plan(validated)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(report_id", plan_text)
    assert "cells" not in shuffled_columns(plan_text)
    assert_same_rows(
        validated,
        compare.collect_normalized_rows(validate_reports(reports, sheet_rows, feeds)),
    )
    assert (
        join_sheet_rows(reports, sheet_rows).count()
        == sheet_rows.join(reports, "report_id").count()
    )


def test_files_with_only_processed_messages_are_not_scanned(spark, tmp_path):
    folder = tmp_path / "in box%"
    for row in make_mailbox_rows(b"one", b"two", b"three"):
        write_table(folder, MAILBOX, [row], str(row["message_id"]))
    ledger = create_df(
        spark, LEDGER, ({"message_id": n, "status": "loaded"} for n in (1, 2))
    )
    result = get_pending_messages(read_folders(spark, MAILBOX, [str(folder)]), ledger)
    (folder / "2.parquet").write_bytes(b"deliberately no longer a table")
    assert_same_rows(result.select("content"), [(b"three",)])


@pytest.mark.parametrize(
    ("share_loaded", "dealt_out"), [(0.1, False), (0.7, False), (0.99, True)]
)
def test_messages_are_shuffled_only_if_few_are_pending(
    spark, plan, share_loaded, dealt_out
):
    spark = create_isolated_session(spark, NO_AUTOMATIC_BROADCAST)
    total = 10_000 * spark.sparkContext.defaultParallelism
    loaded = int(total * share_loaded)
    ledger = spark.range(-5, loaded).selectExpr(
        "id AS message_id", "'loaded' AS status"
    )
    result = get_pending_messages(
        spark.range(total).selectExpr("id AS message_id", "string(id) AS content"),
        ledger,
    )
    assert result.selectExpr("min(message_id)", "count(*)").first() == (
        loaded,
        total - loaded,
    )
    plan_text = plan(result)
    assert (
        "SortMergeJoin" not in plan_text
        and ("content" in shuffled_columns(plan_text)) == dealt_out
    )


@pytest.mark.parametrize("name", ["pending_messages", "unresolved_mail"])
def test_ledger_queries_prune_content_column(spark, sample_dir, plan, name):
    assert "content" not in plan(QUERIES[name](spark, sample_dir))


def test_top_ten_limit_is_applied_before_shuffle(spark, sample_dir, plan):
    plan_text = plan(QUERIES["top_ex_gratia_recipients"](spark, sample_dir))
    assert re.search(r"row_number\(\), 10, Partial", plan_text)
