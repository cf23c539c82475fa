"""Declarative feed specification. A single loader handles every feed defined this way."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from claimdock.feeds.filters import RowFilter
from claimdock.tables import MONEY, QUARANTINE, REPORTS, SHEET_ROWS, TIME, Table

TEXT, AMOUNT, DATE = "string", MONEY, TIME

#: A row's first and latest load times, and the sender and date of the message that last wrote it.
AUDIT_COLUMNS = {
    "create_time": TIME,
    "update_time": TIME,
    "mail_sender": "string",
    "mail_time": TIME,
}

#: Lineage columns: the source sheet row and the merge action of the load that wrote the row.
TRACE_COLUMNS = {"report_id": "bigint", "row_idx": "bigint", "merge_action": "string"}

_RESERVED_COLUMNS = {
    *AUDIT_COLUMNS,
    *TRACE_COLUMNS,
    *QUARANTINE.names,
    *REPORTS.names,
    *SHEET_ROWS.names,
}
_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


@dataclass(frozen=True)
class Field:
    """Mapping from a sheet cell position to a table column."""

    position: int
    name: str
    type: str = TEXT
    #: Remove spaces, tabs and line breaks from the text.
    strip: bool = False
    #: Reject rows where the cell is blank.
    required: bool = False
    #: Reject rows whose text exceeds this many code points. Text is never truncated.
    max_length: int | None = None
    #: Also parse amounts with comma digit separators and dates entered as yyyy-MM-dd text.
    lenient: bool = False

    def __post_init__(self) -> None:
        if not _NAME_PATTERN.fullmatch(self.name) or self.name in _RESERVED_COLUMNS:
            raise ValueError(f"{self.name!r} cannot be the name of a field")
        if self.position < 0 or self.type not in (TEXT, AMOUNT, DATE):
            raise ValueError(f"{self.name}: needs a position from 0 and a known type")
        if self.type != TEXT and (self.strip or self.max_length is not None):
            raise ValueError(
                f"{self.name}: only text can be stripped or limited in length"
            )

    @property
    def can_fail(self) -> bool:
        return self.type != TEXT or self.required or self.max_length is not None


@dataclass(frozen=True)
class Feed:
    """Specification of a report type and its target table."""

    name: str
    #: Messages whose subject contains this text are routed to the feed.
    keyword: str
    row_filter: RowFilter
    fields: tuple[Field, ...]
    #: The fields that form the table's business key.
    keys: tuple[str, ...]
    #: The date field used to deduplicate rows with the same key within a report.
    latest_by: str
    #: Position of the cell that identifies a rejected row in the reply to the sender.
    label_position: int
    #: The field used as the row's amount in cross-feed results.
    amount: str | None = None
    #: The source feed name its reports are archived under, if different from `name`.
    reads: str | None = None
    #: A key field to partition the output by, with one directory per value.
    folder_by: str | None = None
    #: Minimum number of cells per row, even if the fields use fewer.
    min_width: int = 0
    #: Pad short rows with empty cells instead of rejecting them.
    pads_short_rows: bool = False

    def __post_init__(self) -> None:
        types = self.types
        checks = {
            "its name must be a lower-case identifier": not _NAME_PATTERN.fullmatch(
                self.name
            ),
            "its keyword is empty": not self.keyword,
            "two fields have the same name": len(types) < len(self.fields),
            "its keys must be some of its fields": not self.keys
            or set(self.keys) - set(types),
            "latest_by must be a date field": types.get(self.latest_by) != DATE,
            "amount must be an amount field": self.amount
            and types.get(self.amount) != AMOUNT,
            "folder_by must be a key": self.folder_by
            and self.folder_by not in self.keys,
            "folder_by must be text": self.folder_by
            and types.get(self.folder_by) != TEXT,
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise ValueError(f"feed {self.name!r}: {'; '.join(errors)}")

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def width(self) -> int:
        """The number of cells required per row. Extra cells are ignored."""
        return max(self.min_width, *(field.position + 1 for field in self.fields))

    @property
    def reach(self) -> int:
        """The number of leading cells needed to cover the fields, row filter and label."""
        return max(self.width, self.row_filter.position + 1, self.label_position + 1)

    @property
    def deciding_columns(self) -> list[str]:
        """The keys and all columns an update rule may read. Existing rows equal on these get the same merge outcome."""
        names = (*self.keys, self.latest_by, self.amount, "mail_sender", "mail_time")
        return list(dict.fromkeys(filter(None, names)))

    @property
    def table(self) -> Table:
        return Table.of(f"{self.name}_claims", **self.types, **AUDIT_COLUMNS)

    @property
    def traced_table(self) -> Table:
        """The target table plus `TRACE_COLUMNS`, which are null for externally loaded rows."""
        return Table.of(self.table.name, **self.types, **AUDIT_COLUMNS, **TRACE_COLUMNS)

    @property
    def staging_table(self) -> Table:
        lineage_columns = {"report_id": "bigint", "row_idx": "bigint"}
        return Table.of(
            f"{self.name}_staging", **lineage_columns, **self.types, **AUDIT_COLUMNS
        )

    @property
    def quarantine_table(self) -> Table:
        """The quarantine table plus this feed's key columns, populated where they could be parsed."""
        return Table(
            QUARANTINE.name,
            (*QUARANTINE.columns, *((k, self.types[k]) for k in self.keys)),
        )

    def strict(self, max_length: int) -> Feed:
        """Return a copy with required keys and all text fields limited to `max_length`."""
        fields = (
            replace(field, max_length=max_length) if field.type == TEXT else field
            for field in self.with_required_keys().fields
        )
        return replace(self, fields=tuple(fields))

    def relaxed(self) -> Feed:
        """Return a copy that parses amounts and dates leniently and pads short rows."""
        fields = tuple(
            replace(field, lenient=field.type != TEXT) for field in self.fields
        )
        return replace(self, fields=fields, pads_short_rows=True)

    def with_required_keys(self) -> Feed:
        """Return a copy that rejects rows with a blank key instead of inserting them."""
        fields = (
            replace(f, required=True) if f.name in self.keys else f for f in self.fields
        )
        return replace(self, fields=tuple(fields))

    def brief(self) -> Feed:
        """Return a copy without the unvalidated, non-key text fields. It accepts and rejects the same rows."""
        fields = (
            field for field in self.fields if field.can_fail or field.name in self.keys
        )
        return replace(self, fields=tuple(fields), min_width=self.width)
