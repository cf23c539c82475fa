"""Pure-Python reference implementation of the loader, processing cells, rows and reports sequentially."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

LOAD_TIME = datetime(2025, 1, 1)
NUMERIC_KINDS = ("number", "bool", "error")


def kind(cell) -> str:
    if cell and cell["kind"] == "text" and cell["text"] is not None:
        return "text"
    if (
        cell
        and cell["kind"] in NUMERIC_KINDS
        and cell["num"] is not None
        and math.isfinite(cell["num"])
    ):
        return cell["kind"]
    return "empty"


def cell_at(row, position):
    return row["cells"][position] if position < len(row["cells"]) else None


def strip(text):
    return re.sub("[ \t\r\n]", "", text or "") or None


def stripped_text(cell):
    return strip(cell["text"]) if kind(cell) == "text" else None


def to_text(cell):
    if kind(cell) in NUMERIC_KINDS:
        return format(Decimal(repr(cell["num"] + 0.0)).normalize(), "f")
    return cell["text"] or None if kind(cell) == "text" else None


def to_amount(cell):
    if kind(cell) == "number":
        amount_text = repr(cell["num"])
    elif kind(cell) == "text" and re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell["text"]
    ):
        amount_text = cell["text"]
    else:
        return None
    if Decimal(amount_text).copy_abs() >= Decimal("9999999999999999.995"):
        return None
    return Decimal(amount_text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def to_date(cell, datemode):
    if kind(cell) != "number":
        return None
    days = math.floor(cell["num"])
    epoch = datetime(1899, 12, 30)
    min_date = datetime(1900, 3, 1)
    if datemode == 1:
        epoch = datetime(1904, 1, 1)
        min_date = datetime(1904, 1, 2)
    try:
        timestamp = epoch + timedelta(
            days=days, seconds=round((cell["num"] - days) * 86400)
        )
    except OverflowError:
        return None
    return timestamp if timestamp >= min_date else None


def convert_cell(cell, column_type, datemode):
    """Convert a cell to a text, key, amount or date value and return (value, error code)."""
    if column_type in ("text", "key"):
        return (strip(to_text(cell)) if column_type == "key" else to_text(cell)), None
    value = to_amount(cell) if column_type == "amount" else to_date(cell, datemode)
    if value is None and to_text(cell) is not None:
        return None, "bad_number" if column_type == "amount" else "bad_date"
    return value, None


def coerce_cell(cell, column_type, datemode):
    """Normalize the extra formats a relaxed feed accepts: amounts with commas and ISO date strings."""
    if kind(cell) == "text" and column_type == "amount":
        return {**cell, "text": re.sub("(?<=[0-9]),(?=[0-9])", "", cell["text"])}
    if (
        kind(cell) == "text"
        and column_type == "date"
        and re.fullmatch(r"(?a)\d{4}-\d\d-\d\d", cell["text"])
    ):
        epoch = datetime(1904, 1, 1) if datemode == 1 else datetime(1899, 12, 30)
        with suppress(ValueError):
            return {
                "kind": "number",
                "num": (datetime.fromisoformat(cell["text"]) - epoch).days,
            }
    return cell


@dataclass
class Layout:
    feed: str
    #: Maps each column name to (position, type), ordered from left to right.
    columns: dict[str, tuple[int, str]]
    passes: Callable[[dict], bool]
    keys: tuple[str, ...]
    date: str
    amount: str
    required: tuple[str, ...] = ()
    max_length: float = math.inf
    relaxed: bool = False

    def key(self, row):
        return tuple(row[name] for name in self.keys)

    def brief(self, row):
        return (self.feed, *self.key(row), row[self.date], row[self.amount])

    def check(self, report, sheet_row):
        """Return the typed row with its validation errors in `faults`, or None if it is filtered out."""
        if not self.passes(sheet_row):
            return None
        row = {**report, "row_idx": sheet_row["row_idx"], "faults": []}
        for name, (position, column_type) in self.columns.items():
            cell = cell_at(sheet_row, position)
            parse_args = (column_type, sheet_row["datemode"])
            value, error_code = convert_cell(
                coerce_cell(cell, *parse_args) if self.relaxed else cell, *parse_args
            )
            if value is None and not error_code and name in self.required:
                error_code = "bad_date" if column_type == "date" else "missing_required"
            if isinstance(value, str) and len(value) > self.max_length:
                error_code = "too_long"
            row[name] = value
            if error_code:
                row["faults"].append((error_code, name))
        if not self.relaxed and len(sheet_row["cells"]) <= max(
            pos for pos, _ in self.columns.values()
        ):
            row["faults"] = [("short_row", None)]
        row["label"] = strip(to_text(cell_at(sheet_row, 4)))
        return row

    def check_all(self, report):
        return list(filter(None, (self.check(report, row) for row in report["rows"])))

    def winners(self, validated_rows):
        rows_by_key = defaultdict(list)
        for row in validated_rows:
            if not row["faults"]:
                rows_by_key[self.key(row)].append(row)
        return [
            {
                **max(rows, key=lambda row: row[self.date] or datetime.max),
                "candidates": len(rows),
            }
            for rows in rows_by_key.values()
        ]


def both_differ(held, new):
    return all(
        held[name] not in (None, new[name]) for name in ("mail_sender", "mail_time")
    )


def is_newer(held, new):
    return held["mail_time"] is None or new["mail_time"] > held["mail_time"]


@dataclass
class ReferenceTable:
    layout: Layout
    stored: list[dict] = field(default_factory=list)
    allows: Callable[[dict, dict], bool] = both_differ

    def __post_init__(self):
        self.by_key = defaultdict(list)
        #: Every row passed to `apply`, with its `action` and the number of rows `written`.
        self.log = []
        for row in self.stored:
            self.by_key[self.layout.key(row)].append({**row, "action": "untouched"})

    @property
    def rows(self):
        return [row for rows in self.by_key.values() for row in rows]

    def apply(self, source_rows, load_time=LOAD_TIME) -> int:
        """Upsert one report's deduplicated rows and return the number of rows written."""
        merged = 0
        for source_row in source_rows:
            key, written = self.layout.key(source_row), 0
            new = {**source_row, "update_time": load_time}
            if None in key or not self.by_key[key]:
                self.by_key[key].append(
                    {**new, "create_time": load_time, "action": "inserted"}
                )
                action, written = "inserted", 1
            else:
                for target_row in self.by_key[key]:
                    if self.allows(target_row, source_row):
                        target_row.update(new, action="updated")
                        written += 1
                    else:
                        target_row["action"] = "skipped"
                action = "updated" if written else "skipped"
            self.log.append({**source_row, "action": action, "written": written})
            merged += written
        return merged

    def load(self, reports, load_time=LOAD_TIME) -> ReferenceTable:
        for report in reports:
            self.apply(self.layout.winners(self.layout.check_all(report)), load_time)
        return self


def error_lines(validated_rows):
    failed = (row for row in validated_rows if row["faults"])
    return [
        line for row in failed for line in (row["label"] or "", row["faults"][0][0])
    ]


def summary(imported, failed, merged):
    return f"导入数据{imported or 0}条,失败{failed or 0}条，更新到最终表{merged or 0}条"


def build_reply(entry):
    """Return (to_name, to_address, subject, body) for a ledger row, or None if it gets no reply."""
    if entry["status"] == "loaded":
        counts = summary(entry["imported"], entry["failed"], entry["merged"])
        lines = ["邮件数据处理成功", "", *filter(None, [entry["errors"]]), counts]
    elif entry["status"] == "open_failed":
        mail_time = entry["mail_time"] and entry["mail_time"].strftime(
            "%a, %d %b %Y %H:%M:%S +0800"
        )
        details = (entry["mail_sender"], mail_time, entry["file_name"], "打开附件失败")
        lines = ["邮件数据处理失败", "---".join(detail or "" for detail in details)]
    elif entry["status"] == "empty_sheet":
        lines = ["邮件数据处理失败"]
    else:
        return None
    if entry["reply_to"] is None:
        return None
    subject = "Re:" + (entry["subject"] or "")
    return entry["mail_sender"], entry["reply_to"], subject, "\r\n".join(lines)
