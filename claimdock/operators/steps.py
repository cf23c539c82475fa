"""Array expressions that replay a key's versions against its stored row, `held`.

A *step* describes how consecutive versions change a stored row. It is a short list of *transitions*,
each a version with a `result`. The first transition whose version may overwrite the row is applied,
replacing the row with its result. A single version is a step with one transition, and a *run* is an
array of steps.

Under the default rule, versions A@1, A@2, B@3, B@4 (written as sender@time) condense to the step
[A@1 -> B@3, A@2 -> B@3, B@3 -> B@3, B@4 -> B@4], and a condensed run has at most five transitions.

Expressions that depend only on the rule are cached, since building each takes many JVM calls.
"""

from __future__ import annotations

from functools import lru_cache, partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimdock.feeds import Guard, UpdateRule

#: A single-transition step for the version in the `stamp` struct.
SINGLE_TRANSITION_SQL = "array(struct(stamp.*, stamp AS result))"


def apply_run(rule: UpdateRule, held: Column, run: Column) -> Column:
    """Return the state of the stored row after applying every step in `run`."""
    return F.aggregate(run, held, partial(_apply_step, rule))


@lru_cache
def condensed_run(rule: Guard) -> Column:
    """Condense the `run` column into a single equivalent step."""
    run = F.col("run")

    def apply_later_steps(transition: Column) -> Column:
        later_steps = F.filter(run, lambda step: step[0] > transition)
        return transition.withField(
            "result", apply_run(rule, transition["result"], later_steps)
        )

    transitions = F.array_union(
        F.slice(run[0], 1, 1), rule.first_writers(F.flatten(run))
    )
    return F.transform(F.sort_array(transitions), apply_later_steps)


@lru_cache
def entry(rule: UpdateRule) -> Column:
    """Return the ID of the first report in the `history` run that overwrites `held`, or null if none does."""
    return _find_transition(rule, F.col("held"), F.flatten("history"))["report_id"]


@lru_cache
def trail(rule: UpdateRule) -> Column:
    """Return an array of `held` followed by its state after each step in the `run` column."""

    def append_next_state(states: Column, step: Column) -> Column:
        return F.concat(
            states, F.array(_apply_step(rule, F.element_at(states, -1), step))
        )

    return F.aggregate("run", F.array("held"), append_next_state)


def _apply_step(rule: UpdateRule, held: Column, step: Column) -> Column:
    return F.coalesce(_find_transition(rule, held, step)["result"], held)


def _find_transition(rule: UpdateRule, held: Column, transitions: Column) -> Column:
    """Return the first transition allowed to overwrite `held`. All are allowed if `held` is null."""
    return F.get(
        F.filter(
            transitions,
            lambda transition: held.isNull() | rule.allows(held, transition),
        ),
        0,
    )
