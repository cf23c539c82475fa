"""Sums and ratios of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimdock.tables import MONEY_TOTAL


def total(amount: str) -> Column:
    """Sum a SQL expression, returning null if it has no non-null values."""
    return F.expr(f"CAST(sum({amount}) AS {MONEY_TOTAL})")


def sum_or_zero(amount: str) -> Column:
    """Sum a SQL expression, returning 0 if it has no non-null values."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TOTAL})")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles, returning null if the denominator is 0."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")
