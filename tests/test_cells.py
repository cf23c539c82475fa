from __future__ import annotations

import math
import struct
from datetime import datetime
from decimal import Decimal
from random import Random

from claimdock.functions import cells
from claimdock.functions.sql import literal
from claimdock.tables import SHEET_ROWS
from tests.support import plain_loader as plain
from tests.support.awkward import MALFORMED_CELLS
from tests.support.builders import cell, create_df

CELL = cells.at(0)
AS_DATE = cells.as_date(CELL, cells.date_system("datemode"))


def evaluate_cell_sql(spark, sql, values, datemode=0):
    rows = (
        {"row_idx": n, "datemode": datemode, "cells": [cell(v)]}
        for n, v in enumerate(values)
    )
    result = create_df(spark, SHEET_ROWS, rows).selectExpr("row_idx", sql)
    return [value for _, value in sorted(result.collect())]


def check(spark, sql, cases, datemode=0):
    assert evaluate_cell_sql(spark, sql, [value for value, _ in cases], datemode) == [
        expected for _, expected in cases
    ]


def test_as_text_formats_numbers_as_shortest_plain_decimal(spark):
    cases = [
        (7.0, "7"),
        (-0.0, "0"),
        (12345678901.0, "12345678901"),
        (0.1 + 0.2, "0.30000000000000004"),
        (-1.5e-7, "-0.00000015"),
        (2e23, "2" + "0" * 23),
        (2.82879384806159e17, "282879384806159000"),
        (True, "1"),
        (" a ", " a "),
        ("", None),
        (None, None),
    ]
    check(spark, cells.as_text(CELL), cases)


def test_as_key_removes_only_space_tab_cr_and_lf(spark):
    cases = [
        (" A 1\t2\r\n", "A12"),
        ("a　\xa0\fb", "a　\xa0\fb"),
        (" \n", None),
        (7, "7"),
    ]
    check(spark, cells.as_key(CELL), cases)


def test_as_amount_rounds_half_away_from_zero(spark):
    cases = [
        (2.675, "2.68"),
        (-0.125, "-0.13"),
        (" +12.5 ", "12.50"),
        (".5", "0.50"),
        ("5.", "5.00"),
        ("1E3", "1000.00"),
        ("0e999", "0.00"),
        ("1e-99999999", "0.00"),
        ("0" * 60 + "1." + "9" * 60, "2.00"),
        ("9999999999999999.994", "9999999999999999.99"),
    ]
    check(
        spark,
        cells.as_amount(CELL),
        [(value, Decimal(amount)) for value, amount in cases],
    )


def test_as_amount_returns_null_for_invalid_input(spark):
    texts = [
        "n/a",
        "1,234.50",
        "１２",
        "12\n",
        "\t12",
        "1d",
        "NaN",
        "-",
        ".",
        "1e",
        " ",
        "1e99999999999",
    ]
    values = [
        *texts,
        "9999999999999999.995",
        "1e2147483647",
        1e16,
        True,
        *MALFORMED_CELLS[:8],
    ]
    check(spark, cells.as_amount(CELL), [(value, None) for value in values])


def test_as_date_uses_date_system_epoch(spark):
    valid_cases = [
        (43101.5, datetime(2018, 1, 1, 12)),
        (43101.999999, datetime(2018, 1, 2)),
        (60.9999999, datetime(1900, 3, 1)),
        (2958465, datetime(9999, 12, 31)),
    ]
    invalid_values = [
        -1,
        0.5,
        60,
        2958465.9999999,
        1e300,
        "43101",
        True,
        *MALFORMED_CELLS[:8],
    ]
    check(spark, AS_DATE, valid_cases + [(value, None) for value in invalid_values])
    cases = [
        (41639, datetime(2018, 1, 1)),
        (1, datetime(1904, 1, 2)),
        (0.9, None),
        (2957004, None),
    ]
    check(spark, AS_DATE, cases, datemode=1)


def test_random_number_conversions_match_reference_implementation(spark):
    rng = Random(5)
    numbers = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randrange(-6, 26) for _ in range(20000)]
    numbers += [rng.randrange(10**9) / 1000 for _ in range(3000)]
    numbers += [45000 + (rng.randrange(86400) + 0.5) / 86400 for _ in range(3000)]
    numbers += [2.0**power for power in range(-70, 90)]
    for boundary in (61 - 0.5 / 86400, 2958466 - 0.5 / 86400):
        numbers += [boundary + step * math.ulp(boundary) for step in range(-3, 4)]
    array_text_sql = f"{cells.format_plain_numbers('cells.num')}[0]"
    sql = f"struct({cells.as_text(CELL)}, {array_text_sql}, {cells.as_amount(CELL)}, {AS_DATE})"
    for number, actual in zip(numbers, evaluate_cell_sql(spark, sql, numbers)):
        text = plain.to_text(cell(number))
        amount = plain.to_amount(cell(number))
        assert tuple(actual) == (
            text,
            text,
            amount,
            plain.to_date(cell(number), 0),
        ), number


def test_literal_preserves_special_characters(spark):
    texts = ["it's", "a\\n", "${spark.master}", "100%_", "行\r\n"]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
