"""Conditional upsert: insert new keys, update rows where the update rule allows, and never delete."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.codes import MergeAction
from claimdock.feeds import SENDER_AND_TIME_DIFFER, Feed, UpdateRule
from claimdock.functions.times import timestamp_ntz_literal
from claimdock.operators.claims import (
    HAS_COMPLETE_KEY,
    SHEET_ROW_KEYS,
    latest_per_key,
    filter_by_feed,
    filter_by_position,
    build_view_from_tables,
)
from claimdock.operators.replay import create_replay
from claimdock.runtime import materialize, force_shuffle_join, union_all

_IS_OVERWRITTEN_SQL = "(_outcome.report_id IS NOT NULL)"


class Upsert:
    """An upsert of the accepted rows in `staged_df` into the feeds' `target_tables`.

    The result is equivalent to loading the reports one at a time in arrival order. Each report's latest
    row per key is inserted if the key is new or contains a null. Otherwise it overwrites the matching rows
    that `rule` allows it to. Existing duplicates in the target are kept and evaluated separately.

    The constructor computes the merge decisions on a narrow projection and materializes them in the
    shared folder. `winners` does not depend on the rule, so upserts of the same rows can share it.
    """

    def __init__(
        self,
        staged_df: DataFrame,
        target_tables: Mapping[Feed, DataFrame],
        rule: UpdateRule = SENDER_AND_TIME_DIFFER,
        winners: DataFrame | None = None,
    ):
        self._staged = staged_df
        self._stored = target_tables
        self._rule = rule
        self._overwrites: dict[Feed, DataFrame] = {}
        #: The deduplicated source rows: each report's latest row per key, from `latest_per_key`.
        self.winners = (
            materialize(latest_per_key(staged_df, list(target_tables)))
            if winners is None
            else winners
        )
        self._replay = create_replay(self.winners.filter(HAS_COMPLETE_KEY), rule)
        #: Per target table, a superset of the rows that match a source key. No other row can change.
        self.candidates = {
            feed: self._replay.candidates(df, feed)
            for feed, df in target_tables.items()
        }
        keyed_df = self._replay.writes(
            build_view_from_tables(self.candidates, "mail_sender", "mail_time")
        )
        unkeyed_df = self.winners.filter(f"NOT ({HAS_COMPLETE_KEY})").selectExpr(
            *SHEET_ROW_KEYS, "1L AS rows_written", "true AS inserted", "true AS new_row"
        )
        #: The source rows that were written, in the format returned by `Replay.writes`.
        self.writes = materialize(keyed_df).unionByName(unkeyed_df)

    @classmethod
    def into_empty_tables(cls, staged_df: DataFrame, feeds: Sequence[Feed]) -> Upsert:
        return cls(
            staged_df,
            {feed: feed.table.empty(staged_df.sparkSession) for feed in feeds},
        )

    def actions(self) -> DataFrame:
        """Return `winners` with each row's `merge_action` and `rows_written` at the time it was applied."""
        action_sql = f"""CASE WHEN inserted THEN '{MergeAction.INSERTED}'
                          WHEN rows_written > 0 THEN '{MergeAction.UPDATED}'
                          ELSE '{MergeAction.SKIPPED}' END"""
        return self.winners.join(self.writes, SHEET_ROW_KEYS, "left").selectExpr(
            *self.winners.columns,
            f"{action_sql} AS merge_action",
            "coalesce(rows_written, 0) AS rows_written",
        )

    def new_rows(self) -> DataFrame:
        """Return the rows of `winners` that provide the final values of newly inserted rows."""
        inserts_df = self.writes.filter("new_row")
        return union_all(
            filter_by_position(
                filter_by_feed(self.winners, f), filter_by_feed(inserts_df, f)
            )
            for f in self._stored
        )

    def overwritten(self, feed: Feed) -> DataFrame:
        """Return the overwritten target rows with their pre-update values."""
        return self._with_outcome(feed).drop("_reported", "_outcome")

    def with_last_writer(
        self, feed: Feed, target_df: DataFrame, output_col: str
    ) -> DataFrame:
        """Add the (report_id, row_idx) that last overwrites each target row, or null if none does."""
        last_writer = F.expr(
            f"IF({_IS_OVERWRITTEN_SQL}, struct(_outcome.report_id, _outcome.row_idx), NULL)"
        )
        return (
            self._replay.judge(target_df, feed)
            .withColumn(output_col, last_writer)
            .drop("_reported", "_outcome")
        )

    def written(self, feed: Feed) -> DataFrame:
        """Return the inserted and updated rows in their final state, without the load time.

        An update replaces every value except `create_time`, even with null. `was` contains the
        pre-update values of the feed's `deciding_columns`, and is null for inserted rows.
        """
        join_keys = ["report_id", "row_idx"]
        previous_values = F.struct(*feed.deciding_columns).alias("was")
        updates_df = self._with_outcome(feed).select(
            "_outcome.*", "create_time", previous_values
        )
        inserts_df = filter_by_feed(self.writes, feed).filter("new_row")
        source_refs = [
            updates_df.selectExpr(
                *join_keys,
                "create_time",
                "was",
                f"'{MergeAction.UPDATED}' AS merge_action",
            ),
            inserts_df.selectExpr(
                *join_keys, f"'{MergeAction.INSERTED}' AS merge_action"
            ),
        ]
        values_df = filter_by_feed(self._staged, feed).select(
            *join_keys, *feed.types, "mail_sender", "mail_time"
        )
        return union_all(source_refs).join(force_shuffle_join(values_df), join_keys)

    def changes(self, feed: Feed, load_time: datetime) -> DataFrame:
        """Return the `written` rows with their audit timestamps set for a load at `load_time`."""
        load_ts = timestamp_ntz_literal(load_time)
        audit_columns = {
            "create_time": F.coalesce("create_time", load_ts),
            "update_time": load_ts,
        }
        return self.written(feed).withColumns(audit_columns)

    def table(self, feed: Feed, load_time: datetime) -> DataFrame:
        """Return the feed's full table after a load at `load_time`, including the trace columns."""
        action_sql = (
            f"IF(_reported, '{MergeAction.SKIPPED}', '{MergeAction.UNTOUCHED}')"
        )
        evaluated_df = self._replay.judge(self._stored[feed], feed)
        unchanged_df = evaluated_df.filter(f"NOT {_IS_OVERWRITTEN_SQL}").withColumn(
            "merge_action", F.expr(action_sql)
        )
        return feed.traced_table.conform(
            union_all([unchanged_df, self.changes(feed, load_time)])
        )

    def _with_outcome(self, feed: Feed) -> DataFrame:
        """Return the overwritten target rows, each with its `_outcome`."""
        if feed not in self._overwrites:
            self._overwrites[feed] = self._replay.judge(
                self.candidates[feed], feed
            ).filter(_IS_OVERWRITTEN_SQL)
        return self._overwrites[feed]
