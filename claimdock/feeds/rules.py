"""Update rules that decide when an incoming row overwrites the existing row with the same key."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Guard:
    """Overwrite if a predicate on the existing and incoming rows is true.

    `reads` lists the columns the predicate uses: `mail_sender`, `mail_time`, `business_date` or
    `amount`. `allows(existing, incoming)` takes two structs of them; a null result counts as false.

    `first_writers` takes an array of one key's versions in arrival order and must keep every version
    that could be the first to overwrite some row. If that set is always small, even a hot key's
    history is replayed in parallel. Without it, the history is replayed sequentially, block by block.
    """

    reads: tuple[str, ...]
    allows: Callable[[Column, Column], Column]
    first_writers: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class GreatestWins:
    """Overwrite if the incoming `column` is strictly greater, or if only the incoming value is non-null."""

    column: str

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.column,)

    def allows(self, existing: Column, incoming: Column) -> Column:
        value = incoming[self.column]
        return F.coalesce(value > existing[self.column], value.isNotNull())


UpdateRule = Guard | GreatestWins


def all_differ(*columns: str) -> Guard:
    """Build a rule that overwrites only if all `columns` differ. A null on either side prevents the update."""

    def should_update(existing: Column, incoming: Column) -> Column:
        return _all_of(existing[column] != incoming[column] for column in columns)

    def find_first_writers(versions: Column) -> Column:
        non_null_versions = F.filter(
            versions, lambda v: _all_of(v[column].isNotNull() for column in columns)
        )
        return _first_writer_candidates(non_null_versions, columns)

    return Guard(columns, should_update, find_first_writers)


def _first_writer_candidates(versions: Column, columns: Sequence[str]) -> Column:
    """Return the versions that could be the first to differ from some row in all `columns`.

    If the first version cannot overwrite a row, they share a column value, which also rules out every
    other version with that value. The search recurses on the remaining versions without that column,
    so two columns yield at most five candidates regardless of the number of versions.
    """
    if not columns:
        return F.slice(versions, 1, 1)

    def search_remaining(candidates: Column, column: str) -> Column:
        remaining = F.filter(
            candidates, lambda version: version[column] != candidates[0][column]
        )
        return _first_writer_candidates(
            remaining, [other for other in columns if other != column]
        )

    def search(candidates: Column) -> Column:
        return F.concat(
            F.slice(candidates, 1, 1),
            *(search_remaining(candidates, column) for column in columns),
        )

    # Bind the array to a lambda variable so it is evaluated once rather than at every reference.
    return F.transform(F.array(versions), search)[0]


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


#: The default rule. It ignores corrections from the same sender and lets older mail overwrite newer data.
SENDER_AND_TIME_DIFFER = all_differ("mail_sender", "mail_time")

#: Applies corrections from any sender. Late-arriving mail cannot overwrite newer data.
NEWEST_MAIL_WINS = GreatestWins("mail_time")
