"""Generate small tables with frequent key collisions, timestamp ties and data quality issues.

All data is synthetic, including the intentionally malformed messages and cells.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from claimdock.feeds import AMOUNT, CLAIM_FEEDS, DATE, EX_GRATIA, TOTAL_LOSS, Feed
from claimdock.tables import ALLOWLIST, LEDGER, MAILBOX, REPORTS, SHEET_ROWS
from tests.support import builders as build
from tests.support.builders import day

SENDERS = ["A", "A", "a", "B", "张三", "ÉQUIPE Σ", "Gone"]
ALLOWLISTED_SENDERS = ["a", "b", "张三", "équipe σ", "silent"]
CLAIMS = ["HOT", "HOT", "C1", "C2", "C3", "c3", "Ｃ3", "7", "RC0000000000", None]
SECOND_KEYS = ["甲", "甲", "甲", "乙", "甲　", "暂未上牌", None]

MALFORMED_CELLS = [
    ...,
    {"kind": None},
    {"kind": "date", "num": 45000.0},
    {"kind": "text", "num": 3.0},
    {"kind": "number", "text": "12"},
    {"kind": "number", "num": float("nan")},
    {"kind": "bool", "num": float("inf")},
    {"kind": "empty", "num": 5.0, "text": "报案号"},
    {"kind": "number", "num": 45001.0, "text": "深圳分公司"},
    {"kind": "error", "num": 42.0},
]
EDGE_CASE_VALUES = [
    *(
        None,
        "",
        " ",
        "n/a",
        "1,234.50",
        " -12.345 ",
        "1e3",
        "１２",
        "12\n",
        "长" * 201,
        "😀" * 200,
    ),
    *(
        True,
        0,
        -5,
        0.125,
        2.675,
        60.9999999,
        2958465.9999999,
        1e16,
        2e23,
        2.0**-44,
        45361.1,
    ),
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    reports = _generate_reports(rng)
    orphan_report = build.make_report(9999, [build.payment(), build.vehicle()])
    sheet_rows = build.sheet_rows([*reports, orphan_report])
    allowlist = [
        {"sender_key": key, "reply_to": f"{n}@example.com"}
        for n, key in enumerate(ALLOWLISTED_SENDERS)
    ]
    tables = {
        REPORTS: reports,
        SHEET_ROWS: sheet_rows,
        MAILBOX: _generate_mailbox(rng),
        LEDGER: _generate_ledger(rng),
        ALLOWLIST: allowlist,
        **{feed.table: _stored(rng, feed) for feed in CLAIM_FEEDS},
    }
    for table, records in tables.items():
        build.write_table(output_dir, table, rng.sample(records, len(records)))
    return str(output_dir)


def _random_arrival_time(rng: Random) -> datetime:
    return day(rng.randrange(12) * 31) + timedelta(
        microseconds=rng.choice([0, 0, 1_600_000])
    )


def _generate_sheet_rows(rng: Random, feed: Feed, edge_case_values: list) -> list[list]:
    column_names = [
        "报案号" if field.name == "notificationno" else field.name
        for field in feed.fields
    ]
    header_variants = [
        [],
        [column_names],
        [column_names],
        [["标题"], column_names[:-2]],
        [[*column_names, 1]],
        [column_names[::-1]],
    ]
    rows = list(rng.choice(header_variants))
    for _ in range(rng.choice([1, 4, 10, 25])):
        key = rng.choice([*CLAIMS, " H\tOT\r\n", 7]), rng.choice(SECOND_KEYS)
        values = {
            feed.latest_by: rng.choice([45000, 45000, 45001.5, 45002, None]),
            feed.amount: rng.choice(
                [100, 250.5, -3, rng.randrange(10**6) / 100, "100", None]
            ),
            "ask_price_no": rng.choice(["X1", " X1", "X2", "X3", 4, None]),
            "ck_branch": rng.choice(
                ["深圳分公司"] * 5 + [" 深圳 分公司\n", "深圳\xa0分公司", "a/=分公司"]
            ),
        }
        row = (build.vehicle if feed is TOTAL_LOSS else build.payment)(*key, **values)
        for _ in range(rng.choice([0, 0, 1, 3])):
            row[rng.randrange(len(row))] = rng.choice(edge_case_values)
        rows.append(
            rng.choice([row] * 8 + [[*row, "n/a"], row[: rng.randrange(len(row))]])
        )
    summary_rows = [
        [" 合 计", *[None] * 7, 100],
        build.payment(sectionname="合计", amount=350.5),
    ]
    return rows + rng.sample(summary_rows, rng.randrange(3))


def _generate_reports(rng: Random) -> list[dict]:
    reports = []
    for report_id in range(-3, 87):
        feed = rng.choice(CLAIM_FEEDS)
        feed_name, rows = feed.name, _generate_sheet_rows(
            rng, feed, EDGE_CASE_VALUES + MALFORMED_CELLS
        )
        if reports and rng.random() < 0.3:
            original = rng.choice(reports)
            feed_name, rows = original["feed"], original["lines"][rng.randrange(3) :]
        if report_id % 11 == 0:
            rows = [[*row[1:], *row[:1]] for row in rows]
        reports.append(
            build.make_report(
                report_id,
                rows if report_id % 29 else [],
                sender=rng.choice(SENDERS),
                sent=rng.randrange(4),
                feed=(
                    feed_name
                    if report_id % 17
                    else rng.choice(["other", EX_GRATIA.name])
                ),
                arrived_at=_random_arrival_time(rng),
                datemode=rng.choice([0, 0, 1, 7]),
                spacing=rng.choice([1, 1500]),
            )
        )
    return reports


def _generate_mailbox(rng: Random) -> list[dict]:
    bodies = [
        "\r\nno attachment",
        build.make_mime_part(b""),
        build.make_mime_part(build.make_workbook([[None]])),
        build.make_mime_part(build.make_workbook([[1]])[:200]),
        build.make_multipart(
            build.make_mime_part(b"GIF89a", "; name=logo.gif"),
            build.make_mime_part(build.make_workbook([[1]])),
        ),
        build.make_mime_part(
            build.make_workbook([]),
            "",
            "Content-Disposition: attachment; filename=x.xlsx\r\n",
        ),
    ]
    raw_messages = [b"", b"\x00\xff no mail at all"]
    for n in range(60):
        feed = rng.choice(CLAIM_FEEDS)
        sender = rng.choice(SENDERS)
        bodies.append(
            build.make_mime_part(
                build.make_workbook(
                    _generate_sheet_rows(rng, feed, EDGE_CASE_VALUES), rng.randrange(2)
                )
            )
        )
        subjects = [
            f"Re: {build.make_encoded_word(feed.keyword)}",
            feed.keyword,
        ] * 5 + ["全损及通融", "", None]
        header_overrides = [{}] * 15 + [
            {"From": None},
            {"Date": "soon"},
            {"From": "=?nope?Q?A?="},
        ]
        raw_messages.append(
            build.make_message(
                rng.choice(bodies) if n % 3 == 0 else bodies[-1],
                sender=rng.choice(
                    [
                        sender,
                        f"{build.make_encoded_word(sender, 'utf-8')} <x@example.com>",
                    ]
                ),
                subject=rng.choice(subjects),
                sent=rng.randrange(4),
                Message_ID=rng.choice([f"<{n}@x>"] * 6 + ["<0@x>", None]),
                In_Reply_To=rng.choice(
                    [f"re <{n - 1}@x> <0@x>"] * 9 + [f"<{n + 1}@x>", None]
                ),
                **rng.choice(header_overrides),
            )
        )
    messages = build.make_mailbox_rows(*raw_messages, *raw_messages[5:9])
    return [{**row, "arrived_at": day(row["message_id"] // 3 * 17)} for row in messages]


def _generate_ledger(rng: Random) -> list[dict]:
    statuses = [
        "loaded",
        "Loaded",
        "open_failed",
        "open_failed",
        "empty_sheet",
        "unrouted",
    ]
    rows = {}
    for _ in range(160):
        attempt_key = {
            "message_id": rng.randrange(55, 110),
            "feed": rng.choice([None, "total_loss", "ex_gratia"]),
            "run_at": datetime(2024, 3, 8, 2, 30)
            + timedelta(hours=3 * rng.randrange(24)),
        }
        optional_fields = {
            "mail_sender": rng.choice(SENDERS),
            "mail_time": datetime(2024, 3, 10, 2, 30, 5, 700),
            "subject": "100%s 通融",
            "reply_to": "x@example.com",
            "file_name": "表.xlsx",
            "errors": rng.choice(["", "\r\nbad_date"]),
            **{name: rng.randrange(3) for name in ("imported", "failed", "merged")},
        }
        optional_fields = {
            name: value for name, value in optional_fields.items() if rng.random() < 0.8
        }
        rows[tuple(attempt_key.values())] = {
            **attempt_key,
            **optional_fields,
            "status": rng.choice(statuses),
        }
    return [*rows.values(), *rng.sample(list(rows.values()), 30)]


def _stored(rng: Random, feed: Feed) -> list[dict]:
    def generate_value(field):
        if field.type == DATE:
            return day(rng.randrange(-40, 0) * 7.3)
        if field.type == AMOUNT:
            return Decimal(rng.choice(["0", "100", "100", "-100", "12.34", "5000"]))
        return rng.choice(["x", "X", "客户投诉", "😀", "￮"])

    rows = []
    for n in range(120):
        row = {field.name: generate_value(field) for field in feed.fields}
        row.update(mail_sender=rng.choice(SENDERS), mail_time=day(rng.randrange(-1, 5)))
        row = {name: value for name, value in row.items() if rng.random() < 0.85}
        key = rng.choice([*CLAIMS[:3], *CLAIMS[5:]]), rng.choice(SECOND_KEYS)
        if n % 2:
            key, row["veh_frame_number"] = (
                f"K{n * 37 % 101}",
                f"P{n // 4}",
            ), f"F{(n + 2) // 4}"
        rows.append({**row, **dict(zip(feed.keys, key))})
    duplicates = [
        {
            **row,
            "serial_no": rng.choice([None, "1"]),
            "mail_sender": rng.choice([None, "A", "B"]),
        }
        for row in rng.choices(rows, k=80)
    ]
    return [
        {
            **row,
            "create_time": day(-rng.randrange(5, 7)),
            "update_time": day(-rng.randrange(2)),
        }
        for row in rows + duplicates
    ]
