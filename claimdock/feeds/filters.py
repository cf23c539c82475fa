"""Filters that select a feed's data rows and drop titles, headers, blanks and out-of-scope rows."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from claimdock.functions import cells
from claimdock.functions.sql import literal


class RowFilter(Protocol):
    """A predicate on one cell. Rows that do not match, or lack the cell, are silently dropped."""

    position: int

    def condition(self) -> str:
        """Return the predicate as a SQL expression over the `cells` column."""


@dataclass(frozen=True)
class TextEquals:
    """Matches a text cell that equals `text` after whitespace is removed."""

    position: int
    text: str

    def condition(self) -> str:
        return f"{_stripped_text(self.position)} = {literal(self.text)}"


@dataclass(frozen=True)
class TextEndsWith:
    """Matches a text cell that ends with `suffix` after whitespace is removed."""

    position: int
    suffix: str

    def condition(self) -> str:
        return f"endswith({_stripped_text(self.position)}, {literal(self.suffix)})"


@dataclass(frozen=True)
class HasNumber:
    """Matches a cell whose type is one of the numeric `kinds`. Numbers stored as text do not match."""

    position: int
    kinds: tuple[str, ...] = cells.NUMERIC_KINDS

    def condition(self) -> str:
        return cells.has_number(cells.at(self.position), self.kinds)


def _stripped_text(position: int) -> str:
    return cells.strip_blanks(cells.get_text(cells.at(position)))
