"""Brute-force reference implementations that compute expected results for a directory of tables.

Each query method is named after its query and yields rows as tuples in the query's column order.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, datetime
from functools import cache, cached_property
from hashlib import sha256
from itertools import combinations, pairwise, zip_longest
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import plain_loader as plain
from tests.support import plain_mail
from tests.support.plain_loader import LOAD_TIME, Layout, ReferenceTable, cell_at, kind

HOME_BRANCH = "深圳分公司"
KEYWORDS = {"total_loss": "全损", "ex_gratia": "通融"}

get_source_key = itemgetter("report_id", "row_idx")
get_mail_metadata = itemgetter("mail_sender", "mail_time")
get_audit_fields = itemgetter("mail_sender", "mail_time", "create_time", "update_time")
get_outcome_fields = itemgetter(
    "message_id", "feed", "status", "imported", "failed", "merged"
)


def get_row_lineage(row):
    """Return the source (report_id, row_idx) of a table row, or nulls if it did not come from a sheet."""
    return row.get("report_id"), row.get("row_idx")


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def month(timestamp):
    return timestamp and date(timestamp.year, timestamp.month, 1)


@cache
def expected_for(data_dir: str) -> Expected:
    return Expected(data_dir)


class InputTables:
    """Reads the input tables as lists of dicts."""

    def __init__(self, folder: str):
        self.folder = folder

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def stored(self, feed):
        return self.table(f"{feed}_claims")

    @cached_property
    def allowlist(self):
        return {row["sender_key"]: row["reply_to"] for row in self.table("allowlist")}

    @cached_property
    def layouts(self):
        def infer_columns(feed, key_columns):
            def get_column_type(field):
                if pa.types.is_string(field.type):
                    return "key" if field.name in key_columns else "text"
                return "amount" if pa.types.is_decimal(field.type) else "date"

            schema = list(pq.read_schema(f"{self.folder}/{feed}_claims.parquet"))[:-4]
            return {
                field.name: (i, get_column_type(field))
                for i, field in enumerate(schema)
            }

        total_loss_keys = ("notificationno", "veh_plate_number")
        ex_gratia_keys = ("notificationno", "insured")
        return {
            "total_loss": Layout(
                "total_loss",
                infer_columns("total_loss", total_loss_keys),
                lambda row: plain.stripped_text(cell_at(row, 10)) == HOME_BRANCH,
                total_loss_keys,
                "ask_price_start",
                "all_damage_loss",
            ),
            "ex_gratia": Layout(
                "ex_gratia",
                infer_columns("ex_gratia", ex_gratia_keys),
                lambda row: kind(cell_at(row, 8)) in plain.NUMERIC_KINDS,
                ex_gratia_keys,
                "report_date",
                "tr_amount",
                required=("report_date",),
            ),
        }

    def stored_tables(self, update_rule=plain.both_differ):
        return {
            feed: ReferenceTable(layout, self.stored(feed), update_rule)
            for feed, layout in self.layouts.items()
        }

    @staticmethod
    def whole(table):
        columns = [
            *table.layout.columns,
            "create_time",
            "update_time",
            "mail_sender",
            "mail_time",
        ]
        return map(itemgetter(*columns), table.rows)

    @staticmethod
    def audited(tables):
        return [
            (*table.layout.brief(row), *get_audit_fields(row))
            for table in tables.values()
            for row in table.rows
        ]


class ExpectedMail(InputTables):
    @cached_property
    def messages(self):
        return sorted(self.table("mailbox"), key=itemgetter("arrived_at", "message_id"))

    def contents(self):
        return map(itemgetter("message_id", "content"), self.messages)

    def route(self, message_id, content, allowlist):
        sender, subject, mail_time = plain_mail.envelope(content)
        reply_to = None if sender is None else allowlist.get(sender.lower())
        feeds = [
            feed for feed, keyword in KEYWORDS.items() if keyword in (subject or "")
        ]
        if sender is not None and reply_to is None:
            status = "unknown_sender"
        elif None in (sender, subject, mail_time):
            status = "bad_header"
        else:
            status = "routed" if feeds else "unrouted"
        entry = dict(
            message_id=message_id, status=status, subject=subject, reply_to=reply_to
        )
        entry.update(
            mail_sender=sender, mail_time=mail_time, imported=0, failed=0, merged=0
        )
        return [
            {**entry, "feed": feed}
            for feed in (feeds if status == "routed" else [None])
        ]

    def load_message(self, entry, content, table, load_time):
        entry["file_name"], data = plain_mail.get_first_attachment(content)
        if data is None:
            return "no_attachment"
        if plain_mail.sheet(data) is None:
            return "open_failed"
        datemode, raw_rows = plain_mail.sheet(data)
        if not raw_rows:
            return "empty_sheet"
        cell_rows = (
            [dict(zip(("kind", "num", "text"), cell)) for cell in row]
            for row in raw_rows
        )
        rows = [
            dict(row_idx=i, datemode=datemode, cells=row)
            for i, row in enumerate(cell_rows)
        ]
        checked_rows = table.layout.check_all({**entry, "rows": rows})
        entry["failed"] = sum(bool(row["faults"]) for row in checked_rows)
        entry["imported"] = len(checked_rows) - entry["failed"]
        entry["merged"] = table.apply(table.layout.winners(checked_rows), load_time)
        entry["errors"] = "\r\n".join(plain.error_lines(checked_rows))
        return "loaded"

    def run(self, tables, ledger, allowlist, load_time=LOAD_TIME, until=datetime.max):
        """Process the mailbox once, updating `tables` in place, and return the new ledger rows."""
        loaded_ids = {row["message_id"] for row in ledger if row["status"] == "loaded"}
        entries = []
        for message in self.messages:
            if message["message_id"] in loaded_ids or message["arrived_at"] >= until:
                continue
            for entry in self.route(
                message["message_id"], message["content"], allowlist
            ):
                if entry["status"] == "routed":
                    table = tables[entry["feed"]]
                    entry["status"] = self.load_message(
                        entry, message["content"], table, load_time
                    )
                entries.append(entry)
        return entries

    @cached_property
    def drained(self):
        tables = self.stored_tables()
        return tables, self.run(tables, self.table("load_ledger"), self.allowlist)

    def ingest_mailbox(self):
        return map(get_outcome_fields, self.drained[1])

    def mailbox_to_total_loss(self):
        return self.whole(self.drained[0]["total_loss"])

    def mailbox_to_ex_gratia(self):
        return self.whole(self.drained[0]["ex_gratia"])

    def mailbox_to_receipts(self):
        for entry in self.drained[1]:
            if reply := plain.build_reply(entry):
                yield entry["message_id"], entry["feed"], *reply

    def build_receipts(self):
        get_attempt_key = itemgetter("message_id", "feed", "run_at")
        ledger = self.table("load_ledger")
        return {
            (*get_attempt_key(entry), *plain.build_reply(entry))
            for entry in ledger
            if plain.build_reply(entry)
        }

    def parse_envelopes(self):
        for message_id, content in self.contents():
            envelope = plain_mail.envelope(content)
            yield message_id, *envelope, None in envelope

    def admit_and_route(self):
        select_columns = itemgetter(
            "message_id", "feed", "status", "mail_sender", "mail_time", "reply_to"
        )
        for message in self.contents():
            yield from map(select_columns, self.route(*message, self.allowlist))

    def extract_attachments(self):
        for message_id, content in self.contents():
            file_name, data = plain_mail.get_first_attachment(content)
            yield message_id, file_name, file_name and len(data), file_name and sha256(
                data
            ).hexdigest()

    def read_workbooks(self):
        for message_id, content in self.contents():
            file_name, data = plain_mail.get_first_attachment(content)
            if file_name:
                datemode, rows = plain_mail.sheet(data) or (None, None)
                if not rows:
                    yield message_id, (
                        "empty_sheet" if rows == [] else "open_failed"
                    ), None, None, None
                yield from (
                    (message_id, "ok", i, datemode, row)
                    for i, row in enumerate(rows or ())
                )

    def resent_attachments(self):
        messages_by_attachment = defaultdict(list)
        for message_id, content in self.contents():
            if data := plain_mail.get_first_attachment(content)[1]:
                sender, _, mail_time = plain_mail.envelope(content)
                if prior_messages := messages_by_attachment[data]:
                    first_id, first_sender, first_time = prior_messages[0]
                    same_sender = sender is not None and sender == first_sender
                    same_time = mail_time is not None and mail_time == first_time
                    yield message_id, first_id, len(
                        prior_messages
                    ), same_sender, same_time
                prior_messages.append((message_id, sender, mail_time))

    def missed_workbooks(self):
        for message_id, content in self.contents():
            parts = plain_mail.leaves(content)
            selected_idx = next((i for i, part in enumerate(parts) if part[0]), None)
            for i, (file_name, fallback_name, data) in enumerate(parts):
                if i != selected_idx and (sheet := plain_mail.sheet(data)):
                    reason = "not_first" if file_name else "unnamed"
                    yield message_id, i, reason, file_name or fallback_name, len(
                        sheet[1]
                    )

    def correction_threads(self):
        id_by_header, nodes = {}, {}
        for message_id, content in self.contents():
            parent = id_by_header.get(
                plain_mail.get_header_token(content, "in-reply-to") or ""
            )
            _, root, depth = nodes.get(parent, (None, message_id, -1))
            nodes[message_id] = (parent, root, depth + 1)
            id_by_header.setdefault(
                plain_mail.get_header_token(content, "message-id"), message_id
            )
        thread_sizes = Counter(root for _, root, _ in nodes.values())
        return [
            (message_id, *node, thread_sizes[node[1]])
            for message_id, node in nodes.items()
        ]


class ExpectedSheets(InputTables):
    @cached_property
    def reports(self):
        """Reports for both feeds in arrival order, each with its `rows` in sheet order."""
        rows = sorted(self.table("sheet_rows"), key=itemgetter("row_idx"))
        rows = group_by(rows, itemgetter("report_id"))
        reports = sorted(
            self.table("reports"), key=itemgetter("arrived_at", "report_id")
        )
        return [
            {**report, "rows": rows[report["report_id"]]}
            for report in reports
            if report["feed"] in KEYWORDS
        ]

    def reports_of(self, feed):
        return [report for report in self.reports if report["feed"] == feed]

    def sheet_rows(self):
        return (
            (self.layouts[report["feed"]], row)
            for report in self.reports
            for row in report["rows"]
        )

    @cached_property
    def checked(self):
        return {
            report["report_id"]: self.layouts[report["feed"]].check_all(report)
            for report in self.reports
        }

    def judged(self, failed):
        rows = (row for rows in self.checked.values() for row in rows)
        return [
            (self.layouts[row["feed"]], row)
            for row in rows
            if bool(row["faults"]) == failed
        ]

    def convert_cells(self):
        for layout, row in self.sheet_rows():
            if layout.passes(row):
                for cell, (position, column_type) in zip(
                    row["cells"], layout.columns.values()
                ):
                    value, error = plain.convert_cell(
                        cell, column_type, row["datemode"]
                    )
                    value_idx = {"amount": 1, "date": 2}.get(column_type, 0)
                    values = (value if i == value_idx else None for i in range(3))
                    yield *get_source_key(row), position, *values, error

    def staged(self, feed):
        for layout, row in self.judged(failed=False):
            if layout.feed == feed:
                yield *get_source_key(row), *map(
                    row.get, layout.columns
                ), LOAD_TIME, LOAD_TIME, *get_mail_metadata(row)

    def stage_total_loss(self):
        return self.staged("total_loss")

    def stage_ex_gratia(self):
        return self.staged("ex_gratia")

    def quarantine_rejects(self):
        for layout, row in self.judged(failed=True):
            yield *get_source_key(row), layout.feed, row["label"], *row["faults"][
                0
            ], True

    def strict_validation(self):
        for report in self.reports:
            layout = self.layouts[report["feed"]]
            strict_layout = replace(
                layout, required=(*layout.required, *layout.keys), max_length=200
            )
            for row in strict_layout.check_all(report):
                if errors := row["faults"]:
                    yield *get_source_key(row), layout.feed, *errors[0], errors[0][
                        1
                    ] and len(errors)

    def error_digest(self):
        for report in self.reports:
            if lines := plain.error_lines(self.checked[report["report_id"]]):
                yield report["report_id"], report["feed"], len(lines) // 2, "\r\n".join(
                    lines
                )

    def latest_per_key(self):
        for report in self.reports:
            layout = self.layouts[report["feed"]]
            for row in layout.winners(self.checked[report["report_id"]]):
                yield *get_source_key(row), *layout.brief(row), row["candidates"]

    def reject_recovery(self):
        arrival_key = itemgetter("arrived_at", "report_id")
        valid_by_key = group_by(
            self.judged(failed=False), lambda pair: pair[0].brief(pair[1])[:3]
        )
        for layout, row in self.judged(failed=True):
            claim_key = layout.brief(row)[:3]
            later_arrivals = [
                arrival_key(r)
                for _, r in valid_by_key[claim_key]
                if arrival_key(r) > arrival_key(row)
            ]
            if None in claim_key or not later_arrivals:
                yield *get_source_key(row), *claim_key, None, None
            else:
                recovered_at, report_id = min(later_arrivals)
                yield *get_source_key(row), *claim_key, report_id, int(
                    (recovered_at - row["arrived_at"]).total_seconds()
                )

    def silently_dropped_rows(self):
        for layout, row in self.sheet_rows():
            position = 10 if layout.feed == "total_loss" else 8
            cell, drop_details = cell_at(row, position), None
            if len(row["cells"]) <= position:
                drop_details = set(map(kind, row["cells"])) - {"empty"} and (
                    "too_narrow",
                    None,
                    None,
                )
            elif kind(cell) != "text" or layout.passes(row):
                continue
            elif position == 8 and plain.to_amount(cell) is not None:
                drop_details = ("amount_as_text", cell["text"], plain.to_amount(cell))
            elif position == 10 and "".join(cell["text"].split()) == HOME_BRANCH:
                drop_details = ("odd_space", cell["text"], None)
            if drop_details:
                yield *get_source_key(row), layout.feed, *drop_details

    def headers(self):
        """Yield each report, its header row index and titles (if any), and the feed's most common titles."""

        def find_header(report):
            for row in report["rows"]:
                titles = tuple(
                    cell["text"] if kind(cell) == "text" else ""
                    for cell in row["cells"]
                )
                if "报案号" in titles:
                    return row["row_idx"], titles
            return None, None

        for feed in KEYWORDS:
            reports = sorted(self.reports_of(feed), key=itemgetter("report_id"))
            header_counts = Counter(
                titles for _, titles in map(find_header, reports) if titles
            )
            yield from (
                (
                    r,
                    *find_header(r),
                    max(header_counts, key=header_counts.get, default=None),
                )
                for r in reports
            )

    def layout_drift(self):
        for report, row_idx, titles, baseline_titles in self.headers():
            first_mismatch = None
            status = "no_header" if report["rows"] else "no_rows"
            if titles:
                pairs = enumerate(zip_longest(titles, baseline_titles))
                first_mismatch = next(
                    (i for i, (actual, expected) in pairs if actual != expected), None
                )
                status_by_mismatch = {
                    None: "same",
                    len(titles): "narrower",
                    len(baseline_titles): "wider",
                }
                status = status_by_mismatch.get(first_mismatch, "rearranged")
            yield report["report_id"], report["feed"], status, row_idx, titles and len(
                titles
            ), first_mismatch

    def realign_drifted_reports(self):
        rearranged_ids = {
            row[0] for row in self.layout_drift() if row[2] == "rearranged"
        }
        for report, _, titles, baseline_titles in self.headers():
            if report["report_id"] not in rearranged_ids:
                continue
            layout = self.layouts[report["feed"]]
            status = "no_data_rows"
            recovered_rows = []
            if set(baseline_titles) - set(titles):
                status = "missing_title"
            elif any(
                titles.count(title) + baseline_titles.count(title) > 2
                for title in baseline_titles
            ):
                status = "repeated_title"
            else:
                rows = [
                    {
                        **r,
                        "cells": [cell_at(r, titles.index(t)) for t in baseline_titles],
                    }
                    for r in report["rows"]
                ]
                recovered_rows = layout.check_all({**report, "rows": rows})
            for row in recovered_rows:
                error = row["faults"][0][0] if row["faults"] else None
                yield row["report_id"], "realigned", row["row_idx"], *layout.brief(
                    row
                ), error
            if not recovered_rows:
                yield report["report_id"], status, None, layout.feed, *[None] * 5

    def sheet_column_profile(self):
        cells_by_column = defaultdict(list)
        for layout, row in self.sheet_rows():
            for position, cell in enumerate(row["cells"]):
                cells_by_column[layout.feed, position].append(cell)
        for column_key, cells in cells_by_column.items():
            kind_counts = Counter(map(kind, cells))
            texts = [cell["text"] for cell in cells if kind(cell) == "text"]
            numbers = [cell["num"] for cell in cells if kind(cell) == "number"]
            yield (
                *column_key,
                len(cells),
                *(
                    kind_counts[name]
                    for name in ("text", *plain.NUMERIC_KINDS, "empty")
                ),
                sum(bool(set(text) & set(" \t\r\n")) for text in texts),
                len(set(texts)),
                max(map(len, texts), default=None),
                min(numbers, default=None),
                max(numbers, default=None),
            )

    def footer_total_check(self):
        for report in self.reports_of("ex_gratia"):
            footer_totals = {
                row["row_idx"]: plain.to_amount(cell_at(row, 8))
                for row in report["rows"]
                if plain.stripped_text(cell_at(row, 0)) == "合计"
                and kind(cell_at(row, 8)) == "number"
                and plain.to_amount(cell_at(row, 8)) is not None
            }
            if footer_totals:
                detail_rows = (
                    r
                    for r in self.checked[report["report_id"]]
                    if r["row_idx"] not in footer_totals
                )
                amounts = [row["tr_amount"] for row in detail_rows if not row["faults"]]
                reported = footer_totals[max(footer_totals)]
                computed = sum(amounts)
                yield report["report_id"], reported, len(
                    amounts
                ), computed, reported - computed, reported == computed

    def near_duplicate_reports(self):
        keys_by_report = defaultdict(set)
        for layout, row in self.judged(failed=False):
            if None not in layout.key(row):
                keys_by_report[row["report_id"], layout.feed].add(layout.key(row))
        for a, b in combinations(
            sorted(
                report for report in keys_by_report if len(keys_by_report[report]) >= 5
            ),
            2,
        ):
            intersection_size = len(keys_by_report[a] & keys_by_report[b])
            union_size = (
                len(keys_by_report[a]) + len(keys_by_report[b]) - intersection_size
            )
            if a[1] == b[1] and 5 * intersection_size >= 4 * union_size:
                yield a[0], b[0], a[
                    1
                ], intersection_size, intersection_size / union_size

    def first_report_copies(self):
        groups = defaultdict(list)
        for report in self.reports:
            report_id, layout = report["report_id"], self.layouts[report["feed"]]
            values_by_key = {
                layout.key(row): [
                    row[name] for name in layout.columns if name != "serial_no"
                ]
                for row in layout.winners(self.checked[report_id])
                if None not in layout.key(row)
            }
            group = groups[layout.feed, frozenset(values_by_key) or report_id]
            group.append((report_id, values_by_key))
            changed_count = sum(
                values_by_key[key] != group[0][1][key] for key in values_by_key
            )
            yield report_id, layout.feed, len(values_by_key), group[0][0], len(
                group
            ) - 1, changed_count

    def frequent_key_values(self):
        valid_rows = self.judged(failed=False)
        feed_counts = Counter(layout.feed for layout, _ in valid_rows)
        value_counts = Counter(
            (layout.feed, name, row[name])
            for layout, row in valid_rows
            for name in layout.keys
        )
        for (feed, name, value), count in value_counts.items():
            if value is not None and count * 500 >= feed_counts[feed]:
                yield feed, name, value, count, feed_counts[feed]


class ExpectedLoads(ExpectedSheets):
    def loaded(self, tables):
        return {
            feed: table.load(self.reports_of(feed)) for feed, table in tables.items()
        }

    @cached_property
    def final(self):
        return self.loaded(self.stored_tables())

    @cached_property
    def rebuilt(self):
        return self.loaded(
            {feed: ReferenceTable(layout) for feed, layout in self.layouts.items()}
        )

    def load_total_loss(self):
        return self.whole(self.final["total_loss"])

    def load_ex_gratia(self):
        return self.whole(self.final["ex_gratia"])

    def load_newest_mail_wins(self):
        return self.audited(self.loaded(self.stored_tables(plain.is_newer)))

    def rebuild_claims(self):
        for table in self.rebuilt.values():
            yield from (
                (
                    *get_source_key(row),
                    *table.layout.brief(row),
                    *get_mail_metadata(row),
                )
                for row in table.rows
            )

    def load_all_branches(self):
        def get_branch(row):
            return plain.stripped_text(cell_at(row, 10)) or ""

        reports = self.reports_of("total_loss")
        for branch in {get_branch(row) for report in reports for row in report["rows"]}:
            if branch.endswith("分公司"):
                layout = self.layouts["total_loss"]
                layout = replace(
                    layout,
                    passes=lambda row, target_branch=branch: get_branch(row)
                    == target_branch,
                )
                for row in ReferenceTable(layout).load(reports).rows:
                    yield *get_source_key(row), branch, *layout.brief(row)[
                        1:
                    ], *get_mail_metadata(row)

    def load_declared_feed(self):
        columns = {
            "ask_price_no": (4, "key"),
            "notificationno": (3, "key"),
            "ask_price_end": (6, "date"),
            "top_auction_floor": (28, "amount"),
            "auction_comp": (29, "text"),
        }
        layout = Layout(
            "inquiries",
            columns,
            lambda row: kind(cell_at(row, 28)) == "number",
            ("ask_price_no",),
            "ask_price_end",
            "top_auction_floor",
            required=("ask_price_no",),
        )
        for row in ReferenceTable(layout).load(self.reports_of("total_loss")).rows:
            yield *map(row.get, columns), *get_mail_metadata(row)

    def deliver_changes_to_database(self):
        layout = self.layouts["ex_gratia"]
        cutoff = datetime(2024, 7, 1)
        table = ReferenceTable(
            replace(layout, required=(*layout.required, *layout.keys))
        )
        for report in self.reports_of("ex_gratia"):
            table.load([report], cutoff if report["arrived_at"] < cutoff else LOAD_TIME)
        return self.whole(table)

    def retry_quarantine(self):
        quarantined = {get_source_key(row) for _, row in self.judged(failed=True)}
        for feed, layout in self.layouts.items():
            table = ReferenceTable(
                replace(layout, relaxed=True), self.stored(feed)
            ).load(self.reports_of(feed))
            for row in table.rows:
                timestamps = row["create_time"], row["update_time"]
                yield *layout.brief(row), *timestamps, *get_mail_metadata(
                    row
                ), *get_row_lineage(row), get_row_lineage(row) in quarantined

    def compare_update_rules(self):
        for feed, table in self.loaded(self.stored_tables(plain.is_newer)).items():
            layout, baseline_by_key = table.layout, self.final[feed].by_key
            for key, rows in table.by_key.items():
                for pair in zip(baseline_by_key[key], rows, strict=True):
                    diff_count = sum(
                        pair[0][name] != pair[1][name] for name in layout.columns
                    )
                    old, new = (
                        (
                            row.get("report_id"),
                            *get_mail_metadata(row),
                            row[layout.amount],
                        )
                        for row in pair
                    )
                    if diff_count or old[1:] != new[1:]:
                        yield feed, *key, *old, *new, diff_count, (new[-1] or 0) - (
                            old[-1] or 0
                        )

    def publish_claim_snapshots(self):
        def get_quarter_start(report):
            return date(
                report["arrived_at"].year,
                (report["arrived_at"].month - 1) // 3 * 3 + 1,
                1,
            )

        tables = self.stored_tables()
        reports_by_quarter = {None: [], **group_by(self.reports, get_quarter_start)}
        for version, (quarter_start, reports) in enumerate(reports_by_quarter.items()):
            for feed, table in tables.items():
                rows = table.load(
                    report for report in reports if report["feed"] == feed
                ).rows
                yield version, feed, quarter_start, len(rows), sum(
                    row[table.layout.amount] or 0 for row in rows
                )

    def upsert_next_report(self):
        loadable_ids = {row["report_id"] for _, row in self.judged(failed=False)}
        for feed, table in self.stored_tables().items():
            table.load(
                [
                    report
                    for report in self.reports_of(feed)
                    if report["report_id"] in loadable_ids
                ][:1]
            )
            yield from (
                (*table.layout.brief(row), *get_mail_metadata(row), row["action"])
                for row in table.rows
            )

    def merge_actions(self):
        for feed, table in self.final.items():
            yield from (
                (*get_source_key(row), feed, row["action"], row["written"])
                for row in table.log
            )

    def report_load_counts(self):
        actions_by_report = group_by(self.merge_actions(), itemgetter(0))
        for report in self.reports:
            checked_rows, actions = (
                self.checked[report["report_id"]],
                actions_by_report[report["report_id"]],
            )
            failed = sum(bool(row["faults"]) for row in checked_rows)
            imported = len(checked_rows) - failed
            merged = sum(action[4] for action in actions)
            action_counts = Counter(action[3] for action in actions)
            yield (
                *(report["report_id"], report["feed"]),
                *(
                    len(report["rows"]),
                    len(report["rows"]) - len(checked_rows),
                    failed,
                    imported,
                ),
                *(
                    imported - len(actions),
                    *itemgetter("inserted", "updated", "skipped")(action_counts),
                ),
                *(merged, plain.summary(imported, failed, merged)),
            )

    def back_out_delisted_senders(self):
        for feed, old_table in self.rebuilt.items():
            allowed_reports = (
                r
                for r in self.reports_of(feed)
                if r["mail_sender"].lower() in self.allowlist
            )
            new_table = ReferenceTable(old_table.layout).load(allowed_reports)
            select_columns = itemgetter("report_id", old_table.layout.amount)
            for key, (before, *_) in old_table.by_key.items():
                after = (
                    select_columns(new_table.by_key[key][0])
                    if new_table.by_key[key]
                    else (None, None)
                )
                if None not in key and after[0] != before["report_id"]:
                    change_type = "removed" if after[0] is None else "replaced"
                    yield feed, *key, change_type, *select_columns(before), *after

    def lost_corrections(self):
        for feed, table in self.final.items():
            layout = table.layout
            for key, source in {layout.key(row): row for row in table.log}.items():
                for target in table.by_key[key] if None not in key else ():
                    diff_count = sum(
                        target[name] != source[name]
                        for name in layout.columns
                        if name != "serial_no"
                    )
                    match_type = (
                        "same_sender"
                        if get_mail_metadata(target)[0] == get_mail_metadata(source)[0]
                        else "same_mail_time"
                    )
                    reason = (
                        "null_audit"
                        if None in get_mail_metadata(target)
                        else match_type
                    )
                    amounts = target[layout.amount], source[layout.amount]
                    if diff_count:
                        yield feed, *key, source[
                            "report_id"
                        ], diff_count, *amounts, reason

    def histories(self):
        for table in self.rebuilt.values():
            written_rows = (row for row in table.log if row["written"])
            for key, versions in group_by(written_rows, table.layout.key).items():
                if None not in key:
                    yield table.layout, versions

    def claim_version_history(self):
        for layout, versions in self.histories():
            boundaries = [row["arrived_at"] for row in versions] + [None]
            for i, row in enumerate(versions):
                yield *get_source_key(row), *layout.brief(row), *get_mail_metadata(
                    row
                ), i + 1, boundaries[i], boundaries[i + 1]

    def claims_as_of(self):
        as_of = datetime(2024, 7, 1)
        for feed, table in self.stored_tables().items():
            periods = group_by(
                self.reports_of(feed), lambda report: report["arrived_at"] <= as_of
            )
            row_pairs = [
                (dict(row), row) for row in table.load(periods[True], as_of).rows
            ]
            table.load(periods[False])
            for snapshot, current in row_pairs:
                yield *table.layout.brief(snapshot), *get_audit_fields(
                    snapshot
                ), *get_row_lineage(snapshot), get_row_lineage(
                    snapshot
                ) != get_row_lineage(
                    current
                )

    def claim_field_changes(self):
        for layout, versions in self.histories():
            for old, new in pairwise(versions):
                for name in layout.columns:
                    if old[name] != new[name]:
                        old_value, new_value = (
                            None if row[name] is None else str(row[name])
                            for row in (old, new)
                        )
                        old_value, new_value = (
                            "0.00" if text == "-0.00" else text
                            for text in (old_value, new_value)
                        )
                        change_type = (
                            "filled"
                            if old_value is None
                            else "erased" if new_value is None else "changed"
                        )
                        yield *get_source_key(new), name, *layout.brief(new)[
                            :3
                        ], old_value, new_value, change_type

    def stale_overwrites(self):
        for layout, versions in self.histories():
            for old, new in pairwise(versions):
                (*claim_key, new_date, new_amount), (*_, old_date, old_amount) = map(
                    layout.brief, (new, old)
                )
                stale_flags = new["mail_time"] < old["mail_time"], bool(
                    new_date and old_date and new_date < old_date
                )
                delta = (
                    None
                    if None in (new_amount, old_amount)
                    else new_amount - old_amount
                )
                if any(stale_flags):
                    yield *get_source_key(new), *claim_key, old[
                        "report_id"
                    ], *stale_flags, delta, new is versions[-1]

    def amount_development(self):
        deltas_by_key = defaultdict(list)
        running_totals = Counter()
        for layout, versions in self.histories():
            cohort = month(versions[0]["arrived_at"])
            previous_amount = 0
            for row in versions:
                arrived_at = row["arrived_at"]
                amount = row[layout.amount] or 0
                lag_months = (
                    (arrived_at.year - cohort.year) * 12
                    + arrived_at.month
                    - cohort.month
                )
                deltas_by_key[layout.feed, cohort, lag_months].append(
                    amount - previous_amount
                )
                previous_amount = amount
        for key, deltas in sorted(deltas_by_key.items()):
            running_totals[key[:2]] += sum(deltas)
            yield *key, len(deltas), sum(deltas), running_totals[key[:2]]


class ExpectedStoredClaims(InputTables):
    def compact_unkeyed_rows(self):
        def sort_key(row):
            return (
                datetime.max - row["update_time"],
                datetime.max - (row["mail_time"] or datetime.min),
                row["create_time"],
                *(
                    (row[name] is None, row[name])
                    for name in ("mail_sender", "serial_no")
                ),
            )

        for feed, layout in self.layouts.items():
            dedup_key = itemgetter(
                *(name for name in layout.columns if name != "serial_no")
            )
            null_key_rows = (
                row for row in self.stored(feed) if None in layout.key(row)
            )
            for duplicates in group_by(null_key_rows, dedup_key).values():
                latest_row = min(duplicates, key=sort_key)
                yield *layout.brief(latest_row), *get_audit_fields(latest_row), len(
                    duplicates
                )

    def split_claim_keys(self):
        def normalize(text):
            return "".join(unicodedata.normalize("NFKC", text).split()).upper()

        for feed, layout in self.layouts.items():
            keyed_amounts = [
                (layout.key(row), row[layout.amount]) for row in self.stored(feed)
            ]
            keyed_amounts = [
                (key, amount) for key, amount in keyed_amounts if None not in key
            ]
            for normalized_key, rows in group_by(
                keyed_amounts, lambda row: tuple(map(normalize, row[0]))
            ).items():
                amounts = [amount for _, amount in rows if amount is not None]
                if (variant_count := len(dict(rows))) > 1:
                    yield feed, *normalized_key, variant_count, len(rows), (
                        sum(amounts) if amounts else None
                    )

    def linked_claim_groups(self):
        components, first_claim_by_vehicle = {}, {}
        for row in self.stored("total_loss"):
            if (claim := row["notificationno"]) in (None, "RC0000000000"):
                continue
            components.setdefault(claim, {claim})
            for vehicle_id in (
                ("frame", row["veh_frame_number"]),
                ("plate", row["veh_plate_number"]),
            ):
                if vehicle_id[1] is not None and vehicle_id != ("plate", "暂未上牌"):
                    merged = (
                        components[claim]
                        | components[
                            first_claim_by_vehicle.setdefault(vehicle_id, claim)
                        ]
                    )
                    components.update(dict.fromkeys(merged, merged))
        return [
            (claim, min(component), len(component))
            for claim, component in components.items()
        ]


class Expected(ExpectedMail, ExpectedLoads, ExpectedStoredClaims):
    pass
