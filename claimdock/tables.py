"""Explicit schemas for the tables shared by all feeds. Schemas are never inferred from files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TIME = "timestamp_ntz"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"
CELLS = "array<struct<kind:string,num:double,text:string>>"


@dataclass(frozen=True)
class Table:
    """A table's name and its columns as (name, SQL type) pairs."""

    name: str
    columns: tuple[tuple[str, str], ...]

    @classmethod
    def of(cls, name: str, /, **columns: str) -> Table:
        return cls(name, tuple(columns.items()))

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {sql_type}" for name, sql_type in self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` in schema order, cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {sql_type}) AS `{name}`"
                for name, sql_type in self.columns
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins and unions."""
        null_exprs = (
            f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in self.columns
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


MAILBOX = Table.of("mailbox", message_id="bigint", arrived_at=TIME, content="binary")

#: The `.eml` files that the latest directory ingestion could not accept as messages.
REFUSED_FILES = Table.of(
    "refused_files",
    path="string",
    message_id="bigint",
    arrived_at=TIME,
    reason="string",
)

ALLOWLIST = Table.of("allowlist", sender_key="string", reply_to="string")

REPORTS = Table.of(
    "reports",
    report_id="bigint",
    arrived_at=TIME,
    feed="string",
    mail_sender="string",
    mail_time=TIME,
    file_name="string",
)

SHEET_ROWS = Table.of(
    "sheet_rows", report_id="bigint", row_idx="bigint", datemode="int", cells=CELLS
)

LEDGER = Table.of(
    "load_ledger",
    message_id="bigint",
    feed="string",
    run_at=TIME,
    status="string",
    mail_sender="string",
    mail_time=TIME,
    subject="string",
    reply_to="string",
    file_name="string",
    imported="bigint",
    failed="bigint",
    merged="bigint",
    errors="string",
)

OUTBOX = Table.of(
    "outbox",
    message_id="bigint",
    feed="string",
    run_at=TIME,
    to_name="string",
    to_address="string",
    subject="string",
    body="string",
)

QUARANTINE = Table.of(
    "quarantine",
    report_id="bigint",
    row_idx="bigint",
    feed="string",
    label="string",
    error_code="string",
    column_name="string",
    error_message="string",
    failing_columns="int",
)

#: Labels and errors of the latest run's rejected rows, with each report's text split into numbered parts.
ERROR_PARTS = Table.of(
    "error_parts",
    report_id="bigint",
    feed="string",
    part="bigint",
    failed="bigint",
    errors="string",
)

REPORT_LOADS = Table.of(
    "report_loads",
    report_id="bigint",
    feed="string",
    imported="bigint",
    failed="bigint",
    merged="bigint",
)

ATTACHMENTS = Table.of(
    "attachments", message_id="bigint", file_name="string", payload="binary"
)
