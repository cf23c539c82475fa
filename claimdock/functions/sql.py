"""Building blocks for generated SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def literal(text: str) -> str:
    """Quote `text` as a SQL string literal, also escaping Spark's `${variable}` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def literals(values: Iterable[str]) -> str:
    return ", ".join(map(literal, values))


def case_when(branches: Iterable[tuple[str, str]]) -> str:
    """Build a CASE expression from ordered (condition, value) pairs, defaulting to null."""
    return (
        "CASE "
        + " ".join(f"WHEN {condition} THEN {value}" for condition, value in branches)
        + " END"
    )


def case_on_column(column: str, expr_by_value: Mapping[str, str]) -> str:
    """Build a CASE expression that looks up the value of `column` in `expr_by_value`, defaulting to null."""
    return case_when(
        (f"{column} = {literal(value)}", expr) for value, expr in expr_by_value.items()
    )
