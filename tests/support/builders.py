"""Builders for test cells, workbooks, messages and tables. All names and addresses are synthetic."""

from __future__ import annotations

import base64
import io
import os
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimdock.feeds import AMOUNT, DATE, EX_GRATIA, TOTAL_LOSS, Feed
from claimdock.tables import REPORTS, SHEET_ROWS, Table

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def day(offset: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=offset)


def cell(value):
    """Convert a Python value to a cell. A dict sets the cell's fields directly; `...` gives a null cell."""
    if value is ... or isinstance(value, dict):
        return None if value is ... else {"num": None, "text": None, **value}
    if value is None or isinstance(value, str):
        return {
            "kind": "empty" if value is None else "text",
            "num": None,
            "text": value,
        }
    return {
        "kind": "bool" if isinstance(value, bool) else "number",
        "num": float(value),
        "text": None,
    }


def line(feed: Feed, **overrides) -> list:
    """Build a valid sheet row with a distinct value in each column, unless overridden."""

    def default_value(field):
        numeric_defaults = {
            DATE: 45_000 + field.position,
            AMOUNT: 100.5 + field.position,
        }
        return numeric_defaults.get(field.type, f"text{field.position}")

    return [overrides.get(field.name, default_value(field)) for field in feed.fields]


def payment(claim="C1", insured="甲", amount=100, **overrides) -> list:
    return line(
        EX_GRATIA,
        **{
            "notificationno": claim,
            "insured": insured,
            "tr_amount": amount,
            **overrides,
        },
    )


def vehicle(claim="C1", plate="粤B1", **overrides) -> list:
    defaults = {
        "notificationno": claim,
        "veh_plate_number": plate,
        "ck_branch": "深圳分公司",
    }
    return line(TOTAL_LOSS, **{**defaults, **overrides})


def make_report(
    report_id, lines, sender="A", sent=None, feed="ex_gratia", **overrides
) -> dict:
    """Build a report from sheet `lines`. Its arrival time and default send time are `day(report_id)`."""
    timestamps = {
        "arrived_at": day(report_id),
        "mail_time": day(report_id if sent is None else sent),
    }
    metadata = {
        "report_id": report_id,
        "feed": feed,
        "mail_sender": sender,
        "file_name": "r.xlsx",
    }
    return {**metadata, **timestamps, "lines": lines, "datemode": 0, **overrides}


def sheet_rows(reports) -> list[dict]:
    return [
        {
            **report,
            "row_idx": i * report.get("spacing", 1),
            "cells": list(map(cell, values)),
        }
        for report in reports
        for i, values in enumerate(report["lines"])
    ]


def archive(spark: SparkSession, *reports) -> tuple[DataFrame, DataFrame]:
    return create_df(spark, REPORTS, reports), create_df(
        spark, SHEET_ROWS, sheet_rows(reports)
    )


def arrow_table(table: Table, rows) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.schema))
    )


def create_df(spark: SparkSession, table: Table, rows) -> DataFrame:
    """Create a DataFrame from dicts using the schema of `table`. Missing columns are null."""
    return spark.createDataFrame(
        arrow_table(table, rows), StructType.fromDDL(table.schema)
    )


def write_table(directory: Path, table: Table, rows, name: str = "") -> None:
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table, rows), directory / f"{name or table.name}.parquet"
    )


def make_xlsx_package(
    sheet_data: str, shared_strings: str = "", book_settings: str = ""
) -> bytes:
    """Build an XLSX file with the given XML in its first sheet, which is stored second in the archive."""
    workbook_rels = [
        ("rId1", "worksheet", "worksheets/sheet1.xml"),
        ("rId2", "worksheet", "/xl/first.xml"),
    ]
    workbook_rels.append(("rId3", "sharedStrings", "sharedStrings.xml"))
    other_sheet = '<row r="1"><c r="A1"><v>999</v></c></row>'

    def render_relationships(rels):
        elements = (
            f'<Relationship Id="{rid}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{path}"/>'
            for rid, kind, path in rels
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    def render_worksheet(rows_xml):
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": render_relationships(
            [("rId1", "officeDocument", "xl/workbook.xml")]
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(workbook_rels),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{book_settings}<sheets>'
        '<sheet name="b" r:id="rId2"/><sheet name="a" r:id="rId1"/></sheets></workbook>',
        "xl/worksheets/sheet1.xml": render_worksheet(other_sheet),
        "xl/first.xml": render_worksheet(sheet_data),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, xml in parts.items():
            zip_file.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_workbook(rows, datemode: int = 0) -> bytes:
    """Build a workbook with `rows` on its first sheet. Values can be strings, numbers, booleans or None."""

    def render_cell(row_number, col_idx, value):
        col_letters = (chr(64 + col_idx // 26) if col_idx >= 26 else "") + chr(
            65 + col_idx % 26
        )
        ref_attr = f'r="{col_letters}{row_number}"'
        if isinstance(value, str):
            text = escape(value, {"\r": "_x000D_", "\f": "_x000C_"})
            return f'<c {ref_attr} t="inlineStr"><is><t>{text}</t></is></c>'
        if isinstance(value, bool):
            return f'<c {ref_attr} t="b"><v>{int(value)}</v></c>'
        return (
            f'<c {ref_attr} s="1"/>'
            if value is None
            else f"<c {ref_attr}><v>{value!r}</v></c>"
        )

    row_elements = (
        f'<row r="{i}">{"".join(render_cell(i, *entry) for entry in enumerate(values))}</row>'
        for i, values in enumerate(rows, 1)
    )
    return make_xlsx_package(
        "".join(row_elements), book_settings=f'<workbookPr date1904="{datemode}"/>'
    )


def make_encoded_word(text: str | bytes, charset: str = "gb2312") -> str:
    data = text if isinstance(text, bytes) else text.encode(charset)
    return f"=?{charset}?B?{base64.b64encode(data).decode()}?="


def make_mime_part(
    data: bytes,
    content_type_params: str = '; name="report.xlsx"',
    extra_headers: str = "",
) -> str:
    headers = f"Content-Type: application/octet-stream{content_type_params}\r\n{extra_headers}"
    return f"{headers}Content-Transfer-Encoding: base64\r\n\r\n{base64.b64encode(data).decode()}"


def make_multipart(*parts: str, boundary: str = "outer") -> str:
    body = "".join(f"--{boundary}\r\n{part}\r\n" for part in parts)
    return f'Content-Type: multipart/mixed; boundary="{boundary}"\r\n\r\n{body}--{boundary}--\r\n'


def make_message(
    body: str = "\r\nhello", sender="A", subject="通融", sent: float = 1, **headers
) -> bytes:
    """Build a raw email whose `body` starts with its own content headers. Headers set to None are omitted."""
    date = day(sent).strftime("%a, %d %b %Y %H:%M:%S +0800")
    all_headers = {"From": sender, "Subject": subject, "Date": date, **headers}
    lines = (
        f"{name.replace('_', '-')}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    return ("".join(lines) + body).encode(errors="surrogateescape")


def make_workbook_message(rows, **envelope) -> bytes:
    return make_message(
        make_multipart("\r\nsee attachment", make_mime_part(make_workbook(rows))),
        **envelope,
    )


def make_mailbox_rows(*contents: bytes, first_id: int = 1) -> list[dict]:
    indexed_contents = enumerate(contents, first_id)
    return [
        {"message_id": i, "arrived_at": day(i), "content": content}
        for i, content in indexed_contents
    ]


def write_files(directory: Path, messages) -> str:
    for message in messages:
        path = (
            directory
            / f"part={message['message_id'] % 2} %"
            / f"{message['message_id']}.eml"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(message["content"])
        os.utime(path, (0, message["arrived_at"].replace(tzinfo=UTC).timestamp() + 0.7))
    return str(directory)
