from __future__ import annotations

from dataclasses import replace
from decimal import Decimal
from operator import itemgetter
from random import Random

import pytest

from claimdock.feeds import (
    EX_GRATIA,
    NEWEST_MAIL_WINS,
    SENDER_AND_TIME_DIFFER,
    TOTAL_LOSS,
    GreatestWins,
    Guard,
    all_differ,
)
from claimdock.operators.claims import latest_per_key
from claimdock.operators.upsert import Upsert
from claimdock.operators.validation import filter_accepted, validate_reports
from claimdock.tables import TIME, Table
from tests.support import plain_loader as plain
from tests.support.builders import (
    archive,
    day,
    create_df,
    payment,
    make_report,
    vehicle,
)
from tests.support.compare import TINY_LIMITS, assert_same_rows, create_isolated_session
from tests.support.plain_loader import LOAD_TIME

STAGED = Table(
    "staged",
    (*EX_GRATIA.staging_table.columns, ("feed", "string"), ("arrived_at", TIME)),
)
LAYOUT = plain.Layout("ex_gratia", {}, bool, EX_GRATIA.keys, "report_date", "tr_amount")


def make_stored_row(claim, sender, sent, **overrides):
    row = {
        "notificationno": claim,
        "insured": "甲",
        "mail_sender": sender,
        "tr_amount": None,
    }
    timestamps = {
        "mail_time": sent and day(sent),
        "create_time": day(-9),
        "update_time": day(-9),
    }
    return {**row, **timestamps, **overrides}


def test_default_rule_sets_merge_actions_and_timestamps(spark):
    existing_rows = [
        make_stored_row("not reported", "A", 1),
        make_stored_row("both differ", "A", 1, reporter="is erased"),
        make_stored_row("same sender", "B", 1),
        make_stored_row("same time", "A", 2),
        make_stored_row("older mail", "A", 3),
        make_stored_row("other case", "b", 1),
        make_stored_row("no sender", None, 1),
        make_stored_row("twice", "A", 1),
        make_stored_row("twice", "B", 1),
        make_stored_row(None, "A", 1),
    ]
    feed = replace(
        EX_GRATIA, fields=tuple(replace(f, strip=False) for f in EX_GRATIA.fields)
    )
    claims = [*(row["notificationno"] for row in existing_rows[1:]), "new"]
    incoming = make_report(
        2, [payment(claim, reporter=None) for claim in claims], sender="B"
    )
    staged_df = filter_accepted(validate_reports(*archive(spark, incoming), [feed]))
    merged_df = Upsert(
        staged_df, {feed: create_df(spark, feed.table, existing_rows)}
    ).table(feed, LOAD_TIME)
    unchanged_ts = (day(-9), day(-9))
    updated_ts = (day(-9), LOAD_TIME)
    inserted_ts = (LOAD_TIME, LOAD_TIME)
    assert_same_rows(
        merged_df.select(
            "notificationno", "merge_action", "create_time", "update_time"
        ),
        [
            *((claim, "untouched", *unchanged_ts) for claim in ("not reported", None)),
            *(
                (c, "skipped", *unchanged_ts)
                for c in ("same sender", "same time", "no sender", "twice")
            ),
            *(
                (c, "updated", *updated_ts)
                for c in ("both differ", "older mail", "other case", "twice")
            ),
            *((claim, "inserted", *inserted_ts) for claim in ("new", None)),
        ],
    )
    assert merged_df.filter("reporter IS NOT NULL").isEmpty()


def test_deduplication_prefers_null_date_then_latest_date_then_first_row(spark):
    dates = {
        "blank": [45001, None, 45003, None],
        "tie": [45001, 45003, 45003],
        "bad": [45001, "x"],
    }
    rows = [
        vehicle(claim, ask_price_start=date) for claim in dates for date in dates[claim]
    ]
    validated_df = validate_reports(
        *archive(spark, make_report(1, rows, feed="total_loss")), [TOTAL_LOSS]
    )
    latest_df = latest_per_key(filter_accepted(validated_df), [TOTAL_LOSS])
    assert_same_rows(
        latest_df.selectExpr("key[0]", "row_idx", "candidates"),
        [("blank", 1, 4), ("tie", 5, 3), ("bad", 7, 1)],
    )


def make_all_differ_guard(*columns):
    return lambda old, new: all(
        None not in (old[c], new[c]) and old[c] != new[c] for c in columns
    )


def larger(old, new):
    return new["tr_amount"] is not None and (old["tr_amount"] or 0) < new["tr_amount"]


def far_apart(old, new):
    amounts = old["tr_amount"], new["tr_amount"]
    return None not in amounts and abs(amounts[0] - amounts[1]) > 1


RULES = {
    "standard": (SENDER_AND_TIME_DIFFER, plain.both_differ),
    "newest mail": (NEWEST_MAIL_WINS, plain.is_newer),
    "three columns": (
        all_differ("mail_sender", "mail_time", "amount"),
        make_all_differ_guard("mail_sender", "mail_time", "tr_amount"),
    ),
    "largest amount": (GreatestWins("amount"), larger),
    "any condition": (
        Guard(("amount",), lambda a, b: ~(a.amount - b.amount).between(-1, 1)),
        far_apart,
    ),
}


@pytest.mark.parametrize(("rule", "allows"), RULES.values(), ids=RULES)
def test_block_replay_matches_sequential_upserts(spark, rule, allows):
    spark = create_isolated_session(spark, TINY_LIMITS)
    rng = Random(3)
    claim_probs = {f"C{n}": rng.choice([0.02, 0.1, 0.3, 1]) for n in range(80)}

    def sample_amount():
        return rng.choice([None, *map(Decimal, range(1, 6))])

    existing_rows = [
        make_stored_row(
            claim,
            rng.choice(["A", "B", None]),
            rng.choice([1, 2, 5, None]),
            tr_amount=sample_amount(),
        )
        for claim in claim_probs
        for _ in range(rng.choice([0, 0, 1, 12]))
    ]
    model = plain.ReferenceTable(LAYOUT, existing_rows, allows)
    staged_rows = []
    for i in range(40):
        sender, sent = rng.choice("AABC"), rng.randint(1, 2) + i // 10
        metadata = {
            "feed": "ex_gratia",
            "report_id": i % 3 - i // 3 * 3,
            "arrived_at": day(i // 3),
        }
        claims = (claim for claim, prob in claim_probs.items() if rng.random() < prob)
        rows = [
            make_stored_row(
                c, sender, sent, row_idx=n, tr_amount=sample_amount(), **metadata
            )
            for n, c in enumerate(claims)
        ]
        model.apply(
            [{k: v for k, v in row.items() if k != "create_time"} for row in rows]
        )
        staged_rows += rows

    tables = {EX_GRATIA: create_df(spark, EX_GRATIA.table, existing_rows)}
    upsert = Upsert(
        create_df(spark, STAGED, rng.sample(staged_rows, len(staged_rows))),
        tables,
        rule,
    )
    assert_same_rows(
        upsert.actions().select("report_id", "row_idx", "merge_action", "rows_written"),
        map(itemgetter("report_id", "row_idx", "action", "written"), model.log),
    )
    columns = [
        "notificationno",
        "tr_amount",
        "mail_sender",
        "mail_time",
        "create_time",
        "update_time",
    ]
    assert_same_rows(
        upsert.table(EX_GRATIA, LOAD_TIME).select(columns),
        map(itemgetter(*columns), model.rows),
    )
