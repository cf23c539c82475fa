"""Minimal reference parser for email messages and XLSX attachments, using only the standard library."""

from __future__ import annotations

import email
import io
import re
import zipfile
from datetime import datetime
from email.header import decode_header
from email.utils import collapse_rfc2231_value
from functools import cache
from xml.dom import minidom

EXCEL_ERROR_CODES = {
    "#NULL!": 0,
    "#DIV/0!": 7,
    "#VALUE!": 15,
    "#REF!": 23,
    "#NAME?": 29,
    "#NUM!": 36,
    "#N/A": 42,
}
EMPTY_CELL = ("empty", None, None)


def get_header(content: bytes, name: str):
    headers = re.split(rb"\r?\n\r?\n", content)[0]
    match = re.search(rb"(?im)^" + name.encode() + rb":(.*(?:\n[ \t].*)*)", headers)
    try:
        return match and re.sub(r"\r?\n", "", match[1].decode()).strip()
    except UnicodeDecodeError:
        return None


def decode_header_parts(value):
    try:
        return [
            (
                part
                if isinstance(part, str)
                else part.decode(charset or "raw-unicode-escape")
            )
            for part, charset in decode_header(value)
        ]
    except (LookupError, UnicodeDecodeError, TypeError):
        return None


@cache
def envelope(content: bytes):
    """Return (sender, subject, mail time) from the message headers."""
    sender = decode_header_parts(get_header(content, "from"))
    subject = decode_header_parts(get_header(content, "subject"))
    try:
        mail_time = datetime.strptime(
            get_header(content, "date") or "", "%a, %d %b %Y %H:%M:%S +0800"
        )
    except ValueError:
        mail_time = None
    return sender and sender[0], subject and "".join(subject), mail_time


def get_header_token(content: bytes, name: str):
    match = re.search("<.*?>", get_header(content, name) or "")
    return match and match[0]


@cache
def leaves(content: bytes):
    """Return (Content-Type name, Content-Disposition filename, payload bytes) for each leaf MIME part."""

    def decode_param(value):
        value = value and collapse_rfc2231_value(value)
        return "".join(decode_header_parts(value) or value) if value else None

    return [
        (
            decode_param(part.get_param("name")),
            decode_param(part.get_param("filename", header="content-disposition")),
            part.get_payload(decode=True),
        )
        for part in email.message_from_bytes(content).walk()
        if not part.is_multipart()
    ]


def get_first_attachment(content: bytes):
    return next(
        ((name, data) for name, _, data in leaves(content) if name), (None, None)
    )


@cache
def sheet(data: bytes):
    """Parse the first sheet into (datemode, padded rows of (kind, num, text)), or None if not a workbook."""
    try:
        package = zipfile.ZipFile(io.BytesIO(data))
        package.getinfo("xl/workbook.xml")
    except (zipfile.BadZipFile, KeyError):
        return None

    def find_elements(path, tag):
        if path not in package.namelist():
            return []
        return minidom.parseString(package.read(path)).getElementsByTagName(tag)

    def extract_text(element, tag="t"):
        runs = (
            "".join(n.data for n in t.childNodes)
            for t in element.getElementsByTagName(tag)
        )
        return "".join(
            re.sub("_x([0-9A-F]{4})_", lambda m: chr(int(m[1], 16)), r) for r in runs
        )

    first_sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute(
        "r:id"
    )
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = next(
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == first_sheet_rel_id
    )
    shared_strings = [
        extract_text(item) for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cell_parsers = {
        "s": lambda value: ("text", None, shared_strings[int(value)]),
        "str": lambda value: ("text", None, value),
        "b": lambda value: ("bool", float(value), None),
        "e": lambda value: ("error", float(EXCEL_ERROR_CODES[value]), None),
        "": lambda value: ("number", float(value), None),
    }
    grid = {}
    for cell in find_elements(target[1:] if target[0] == "/" else f"xl/{target}", "c"):
        letters, digits = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        column = 0
        for letter in letters:
            column = column * 26 + ord(letter) - 64
        if cell.getAttribute("t") == "inlineStr":
            grid[int(digits), column] = ("text", None, extract_text(cell))
        elif cell.getElementsByTagName("v"):
            grid[int(digits), column] = cell_parsers[cell.getAttribute("t")](
                extract_text(cell, "v")
            )
    height, width = (max((position[n] for position in grid), default=0) for n in (0, 1))
    date1904_flags = [
        p.getAttribute("date1904")
        for p in find_elements("xl/workbook.xml", "workbookPr")
    ]
    rows = [
        [grid.get((r + 1, c + 1), EMPTY_CELL) for c in range(width)]
        for r in range(height)
    ]
    return int(bool({"1", "true"} & set(date1904_flags))), rows
