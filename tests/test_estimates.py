"""Tests for sketch accuracy, model performance on held-out rows, and theme classification."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from statistics import fmean, geometric_mean

import pytest
from pyspark.ml import PipelineModel

from claimdock.analytics import profiles, themes
from claimdock.feeds import EX_GRATIA, TOTAL_LOSS
from claimdock.models.claims import GOODWILL_AMOUNT_MODEL
from claimdock.queries import claims, sheets
from claimdock.queries.claims import SCORED_FROM
from claimdock.sources.dataset import Dataset
from tests.support.builders import create_df, write_table
from tests.support.compare import assert_same_rows
from tests.support.expected import expected_for, month


def assert_percentile_ranks(row, amounts):
    assert (row.row_count, row.max_amount) == (len(amounts), amounts[-1])
    for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        ranks = range(
            bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
        )
        assert (
            min(abs(rank - quantile * len(amounts)) for rank in ranks)
            <= 0.005 * len(amounts) + 1
        )


def test_approx_distinct_claims_within_tolerance_at_every_rollup_level(
    spark, sample_dir
):
    claims_by_group = defaultdict(list)
    for _, row in expected_for(sample_dir).judged(failed=False):
        sender = row["mail_sender"].lower()
        period = month(row["arrived_at"])
        for group in (
            ((sender, period), (sender, None), (None, None))
            if row["notificationno"]
            else ()
        ):
            claims_by_group[row["feed"], *group].append(row["notificationno"])
    estimates = sheets.approx_distinct_claims(spark, sample_dir).collect()
    assert {row[:3]: row.row_count for row in estimates} == {
        g: len(claims_by_group[g]) for g in claims_by_group
    }
    for row in estimates:
        assert row.claims == pytest.approx(
            len(set(claims_by_group[row[:3]])), rel=0.05, abs=2
        )


def test_approx_percentiles_within_tolerance_on_sample_data(spark, sample_dir):
    amounts = defaultdict(list)
    for layout, row in expected_for(sample_dir).judged(failed=False):
        if row[layout.amount] is not None:
            amounts[layout.feed, month(row["arrived_at"])].append(row[layout.amount])
    estimates = sheets.approx_amount_percentiles(spark, sample_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(amounts)
    for row in estimates:
        assert_percentile_ranks(row, sorted(amounts[row[:2]]))


def test_sketches_within_tolerance_at_high_cardinality(spark):
    min_amount = Decimal("9999999999000000.01")
    df = spark.range(0, 200_000, 1, 8).selectExpr(
        "'f' AS feed",
        "'s' AS mail_sender",
        "TIMESTAMP_NTZ '2024-01-01' AS arrived_at",
        "array(string(id DIV 2)) AS key",
        f"CAST({min_amount} + id * 0.03 AS decimal(18,2)) AS amount",
    )
    amounts = [min_amount + n * Decimal("0.03") for n in range(200_000)]
    assert_percentile_ranks(profiles.estimate_amount_percentiles(df).first(), amounts)
    for row in profiles.estimate_distinct_claims(
        profiles.build_claim_sketches(df)
    ).collect():
        assert row.claims == pytest.approx(100_000, rel=0.05)


def training_rows(data_dir, feed, date_col, base_col, target_col):
    rows = (
        r
        for r in expected_for(data_dir).stored(feed)
        if r[date_col] and r[date_col] < SCORED_FROM
    )
    pairs = (
        (r[base_col], r[target_col])
        for r in rows
        if None not in (r[base_col], r[target_col])
    )
    return [
        (float(base), float(target))
        for base, target in pairs
        if base > 0 and target > 0
    ]


def test_floor_model_beats_fixed_ratio_baseline_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    columns = ("notificationtime", "veh_acc_value", "top_auction_floor")
    values, floors = zip(*training_rows(sample_dir, "total_loss", *columns))
    scored = claims.salvage_floor_model(
        spark, sample_dir, model_dir=str(tmp_path / "model")
    )
    labeled = [
        tuple(map(float, row[2:]))
        for row in scored.dropna(subset="top_auction_floor").collect()
    ]
    mae = fmean(abs(predicted - floor) for _, floor, predicted in labeled)
    assert mae <= 0.75 * fmean(
        abs(v * sum(floors) / sum(values) - floor) for v, floor, _ in labeled
    )

    edge_cases = [
        {"veh_acc_value": 1},
        {"veh_acc_value": 1, "repair_cost": 10**15, "damage_type": "new"},
    ]
    scored = PipelineModel.load(str(tmp_path / "model")).transform(
        create_df(spark, TOTAL_LOSS.table, edge_cases)
    )
    assert all(0 < row.predicted_floor < 9 for row in scored.collect())


def test_goodwill_model_beats_fixed_ratio_baseline_without_target_leakage(
    spark, sample_dir, tmp_path
):
    pairs = training_rows(
        sample_dir, "ex_gratia", "report_date", "before_discuss", "tr_amount"
    )
    baseline_ratio = geometric_mean(paid / before for before, paid in pairs)
    scored = claims.unusual_ex_gratia_payments(spark, sample_dir).collect()
    labeled = [tuple(map(float, row[2:5])) for row in scored]
    log_mae = fmean(abs(math.log(expected / paid)) for _, paid, expected in labeled)
    assert log_mae <= 0.7 * fmean(
        abs(math.log(before * baseline_ratio / paid)) for before, paid, _ in labeled
    )
    assert [row.unusual for row in scored] == [
        paid > 3 * expected for _, paid, expected in labeled
    ]

    def inflate_holdout_label(row):
        is_holdout = (
            row["tr_amount"]
            and row["report_date"]
            and row["report_date"] >= SCORED_FROM
        )
        return {**row, "tr_amount": row["tr_amount"] * 50} if is_holdout else row

    write_table(
        tmp_path,
        EX_GRATIA.table,
        map(inflate_holdout_label, expected_for(sample_dir).stored("ex_gratia")),
    )
    rescored = claims.unusual_ex_gratia_payments(spark, str(tmp_path)).collect()
    assert sorted(row[4] for row in rescored) == pytest.approx(
        sorted(row[4] for row in scored)
    )


@pytest.mark.parametrize(("examples", "expected"), [(0, 10), (1, 25)])
def test_model_handles_empty_or_single_row_training_set(spark, examples, expected):
    row = {"before_discuss": 100, "tr_amount": 25}
    model = GOODWILL_AMOUNT_MODEL.fit(
        create_df(spark, EX_GRATIA.table, [row] * examples)
    )
    scored = model.transform(create_df(spark, EX_GRATIA.table, [row]))
    assert scored.first().expected_amount == pytest.approx(expected)


def test_model_learns_rare_office_among_many_more_frequent_terms(spark):
    def make_row(index, office, paid):
        reason = "".join(chr(0x4E00 + index % 100 * 60 + n) for n in range(60))
        return {
            "before_discuss": 1000,
            "tr_amount": paid,
            "bmmc": office,
            "discuss_reson": reason,
        }

    rows = [make_row(n, "usual", 100) for n in range(2000)] + [
        make_row(n, "rare", 500) for n in range(15)
    ]
    model = GOODWILL_AMOUNT_MODEL.fit(create_df(spark, EX_GRATIA.table, rows))
    scored = model.transform(
        create_df(
            spark, EX_GRATIA.table, [make_row(50, "usual", 1), make_row(50, "rare", 1)]
        )
    )
    predictions = dict(scored.select("bmmc", "expected_amount").collect())
    assert predictions == pytest.approx({"usual": 100, "rare": 500}, rel=0.1)


def test_reasons_are_grouped_into_predefined_and_discovered_themes(spark):
    reasons = [
        "客户投诉",
        "客户投诉",
        "投诉后调解",
        "调解后投诉",
        "投诉" + "。" * 9000 + "诉前调解",
    ]
    reasons += ["拖车费", "夜间拖车", "Towing fee", "late TOWING", "其它", " 　", None]
    payments = create_df(
        spark, EX_GRATIA.table, ({"discuss_reson": r, "tr_amount": 10} for r in reasons)
    )
    result = themes.summarize_reason_themes(payments, min_payments=2)
    expected_counts = {
        "complaint": 3,
        "litigation and mediation": 2,
        "no reason given": 2,
    }
    expected_counts |= {"other: 拖车": 2, "other: towing": 2, "other": 1}
    assert_same_rows(
        result.select("theme", "payments", "paid", "paid_share"),
        (
            (theme, count, count * 10, count / 12)
            for theme, count in expected_counts.items()
        ),
    )


def test_themes_are_discovered_in_sample_data_without_keywords(spark, sample_dir):
    summary = themes.summarize_reason_themes(
        Dataset(spark, sample_dir).read(EX_GRATIA.table), themes={}
    ).collect()
    discovered = [row for row in summary if row.theme.startswith("other: ")]
    assert all(
        row.theme.removeprefix("other: ") in row.typical_reason for row in discovered
    )
    counts = [row.payments for row in discovered]
    assert len(counts) > 3 and sum(counts) > 0.8 * sum(row.payments for row in summary)


def test_theme_totals_reconcile_with_payments(spark, sample_dir):
    payments = expected_for(sample_dir).stored("ex_gratia")
    summary = claims.ex_gratia_reason_themes(spark, sample_dir).collect()
    assert sum(row.payments for row in summary) == len(payments)
    assert sum(row.paid for row in summary) == sum(
        row["tr_amount"] or 0 for row in payments
    )
    assert len(summary) > 5 and max(row.payments for row in summary) < len(payments) / 2
