"""Compute, in one batch, the result of applying many reports in order.

A replay reduces each key's history to a few steps, as defined in the `steps` module. It stays
parallel even for a hot key that appears in most reports and accounts for much of the stored table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimdock.feeds import Feed, GreatestWins, UpdateRule
from claimdock.operators.claims import (
    ARRIVAL_ORDER,
    CLAIM_KEYS,
    SHEET_ROW_KEYS,
    filter_by_feed,
    build_view_exprs,
)
from claimdock.operators.skew import (
    join_group_aggregates,
    count_before,
    max_before,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from claimdock.operators.steps import (
    SINGLE_TRANSITION_SQL,
    condensed_run,
    entry,
    apply_run,
    trail,
)
from claimdock.runtime import (
    BYTES_PER_ID,
    broadcast_if_few_rows,
    broadcast_if_small,
    materialize,
    new_shared_path,
    force_shuffle_join,
    spill,
    union_all,
)
from claimdock.session import MAX_BROADCAST_BYTES, REPLAY_BLOCK_SIZE

_ORDER_COLUMNS = [*ARRIVAL_ORDER, "row_idx"]
#: Runs shorter than this are cheaper to apply directly than to condense first.
_SHORT_RUN_LENGTH = 8
#: Number of blocks a sequential replay processes per pass over its keys. Each pass is a Spark job.
_BLOCKS_PER_PASS = 4
#: In-memory size of a transition, excluding its key and its two copies of the sender.
_BYTES_PER_TRANSITION = 256


def create_replay(versions: DataFrame, rule: UpdateRule) -> Replay:
    """Create the replay for `rule`. `versions` is a claim view with at most one row per report and complete key."""
    if isinstance(rule, GreatestWins):
        return RankedReplay(versions, rule)
    return (GuardedReplay if rule.first_writers else SequentialReplay)(versions, rule)


class Replay(ABC):
    """Base class for applying each key's versions to any rows already stored for that key."""

    def __init__(self, versions: DataFrame, rule: UpdateRule):
        self._rule = rule
        self._spark = versions.sparkSession
        version_structs = versions.selectExpr(
            *CLAIM_KEYS, f"struct({', '.join([*_ORDER_COLUMNS, *rule.reads])}) stamp"
        )
        self._stamp_type = version_structs.schema["stamp"].dataType.simpleString()
        self._longest, self._size, n_keys = _compute_history_stats(versions)
        summary = self._summarize(version_structs)
        broadcast_limit = MAX_BROADCAST_BYTES.of(self._spark)
        #: One row per key, with its `history` condensed to a few steps where the rule allows. It is
        #: broadcast if the versions are small enough, so a small load never shuffles a large table.
        self.summary = (
            F.broadcast(summary)
            if self._size <= broadcast_limit
            else force_shuffle_join(summary)
        )
        only_hashes_fit = n_keys * BYTES_PER_ID <= broadcast_limit < self._size
        self._hashes = (
            summary.selectExpr("feed", "xxhash64(key) AS _hash")
            if only_hashes_fit
            else None
        )

    @abstractmethod
    def _summarize(self, version_structs: DataFrame) -> DataFrame:
        """Build the `summary` from the `stamp` struct of every version."""

    @abstractmethod
    def writes(self, stored: DataFrame) -> DataFrame:
        """Return the versions that are written to the rows in `stored`, or to the row of a new key.

        `rows_written` counts the affected rows. For a new key, `inserted` flags the first version
        and `new_row` flags the last version written.
        """

    def candidates(self, rows: DataFrame, feed: Feed) -> DataFrame:
        """Prefilter stored `rows`, without a shuffle, to a superset of those whose key has a version.

        A load that is too large to broadcast may still have few enough keys to broadcast their hashes.
        In that case, only rows with a matching hash reach the exact join with the `summary`.
        """
        if self._hashes is None:
            return rows
        key_hashes = F.broadcast(filter_by_feed(self._hashes, feed).select("_hash"))
        return rows.join(
            key_hashes,
            F.expr(f"xxhash64({build_view_exprs(feed)['key']}) = _hash"),
            "left_semi",
        )

    def judge(self, rows: DataFrame, feed: Feed) -> DataFrame:
        """Add the final state `_outcome` and a `_reported` flag to stored rows already passed to `writes`."""
        view_exprs = build_view_exprs(feed)
        histories = filter_by_feed(self.summary, feed).selectExpr(
            "key AS _key", "history AS _history"
        )
        final_state = apply_run(
            self._rule, self.held_row(view_exprs), F.col("_history")
        )
        joined = rows.join(histories, F.expr(f"{view_exprs['key']} = _key"), "left")
        outcomes = joined.withColumns(
            {"_reported": F.isnotnull("_key"), "_outcome": final_state}
        )
        return outcomes.drop("_key", "_history")

    def held_row(self, column_exprs: Mapping[str, str] | None = None) -> Column:
        """Build the state struct of a stored row. `column_exprs` supplies SQL for differently named columns."""
        field_exprs = [
            *["NULL"] * len(_ORDER_COLUMNS),
            *((column_exprs or {}).get(c, c) for c in self._rule.reads),
        ]
        return F.expr(f"CAST(({', '.join(field_exprs)}) AS {self._stamp_type})")


class RankedReplay(Replay):
    """Replay for `GreatestWins` rules, where only versions that set a new running maximum are written."""

    def _summarize(self, version_structs: DataFrame) -> DataFrame:
        value = F.struct(f"stamp.{self._rule.column}")
        ranked = with_running_aggregates(
            version_structs, CLAIM_KEYS, ["stamp"], best=max_before(value)
        )
        is_new_max = F.isnull("best") | self._rule.allows(F.col("best"), F.col("stamp"))
        self._records = materialize(ranked.filter(is_new_max))
        latest = self._records.groupBy(*CLAIM_KEYS).agg(F.max("stamp").alias("stamp"))
        return materialize(
            latest.selectExpr(*CLAIM_KEYS, f"array({SINGLE_TRANSITION_SQL}) AS history")
        )

    def writes(self, stored: DataFrame) -> DataFrame:
        """Use a running sum to count the lower-valued stored rows that each new maximum overwrites."""
        stored_counts = (
            stored.join(self.summary, CLAIM_KEYS, "left_semi")
            .selectExpr(
                *CLAIM_KEYS, f"{self._rule.column} AS value", "true AS is_stored"
            )
            .groupBy(*CLAIM_KEYS, "value", "is_stored")
            .count()
        )
        new_maxima = self._records.selectExpr(
            "*", f"stamp.{self._rule.column} value", "false is_stored"
        )
        running_counts = with_running_aggregates(
            union_all([new_maxima, stored_counts]),
            CLAIM_KEYS,
            ["value", "is_stored"],
            below=sum_before(F.col("count")),
            above=sum_after(F.col("count")),
            rungs_left=sum_after(F.lit(1)),
        )
        return running_counts.filter(
            "NOT is_stored AND (below > 0 OR above = 0)"
        ).selectExpr(
            "feed",
            "stamp.report_id",
            "stamp.row_idx",
            "greatest(below, 1) AS rows_written",
            "below = 0 AND best IS NULL AS inserted",
            "below = 0 AND rungs_left = 0 AS new_row",
        )


class GuardedReplay(Replay):
    """Replay that folds versions in order, because a guard makes each write depend on the previous one.

    Long histories are tree-reduced: they are split into blocks that are condensed to one step each in
    parallel, until every key has one run of at most a block. To recover the effect of each version,
    stored rows are replayed through that run, then in parallel through each block that changed them.
    """

    def _summarize(self, version_structs: DataFrame) -> DataFrame:
        block_size = REPLAY_BLOCK_SIZE.of(self._spark)
        if block_size < 2:
            raise ValueError(f"{REPLAY_BLOCK_SIZE.key} must be at least 2")
        steps, self._levels = self._shorten(
            version_structs.selectExpr("*", f"{SINGLE_TRANSITION_SQL} AS step"),
            block_size,
        )
        condensed = F.when(
            F.size("run") >= min(_SHORT_RUN_LENGTH, block_size),
            F.array(condensed_run(self._rule)),
        )
        self._runs = materialize(
            _collect_runs(steps, "condensed").withColumn("gist", condensed)
        )
        return self._runs.selectExpr(*CLAIM_KEYS, "nvl(gist, run) AS history")

    def writes(self, stored: DataFrame) -> DataFrame:
        states = self._runs.join(self._walkers(stored), CLAIM_KEYS, "left")
        changes = self._walk(
            states, "IF(rows IS NULL, trail[size(run)].report_id, NULL) ends_at"
        )
        if self._levels:
            expanded = changes.filter("condensed")
            for blocks in reversed(self._levels):
                runs = blocks.selectExpr(
                    *CLAIM_KEYS, "step[0].report_id AS step_id", "run"
                )
                expanded = self._walk(
                    expanded.join(force_shuffle_join(runs), [*CLAIM_KEYS, "step_id"]),
                    "ends_at",
                )
            changes = changes.filter("NOT condensed").unionByName(expanded)
        return (
            changes.selectExpr("*", "result.report_id", "result.row_idx")
            .groupBy("key", *SHEET_ROW_KEYS)
            .agg(
                F.expr("sum(nvl(rows, 1)) AS rows_written"),
                F.expr("any(held IS NULL) AS inserted"),
                F.expr("any(report_id <=> ends_at) AS new_row"),
            )
            .drop("key")
        )

    def _shorten(
        self, steps: DataFrame, block_size: int
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Condense each history to at most `block_size` steps. Return the steps and each level's blocks."""
        levels: list[DataFrame] = []
        if self._longest <= block_size:
            return steps.withColumn("condensed", F.lit(False)), levels
        hot_keys = materialize(
            steps.groupBy(*CLAIM_KEYS).count().filter(F.col("count") > block_size)
        )
        hot_keys = broadcast_if_few_rows(hot_keys)
        regular_steps = steps.join(hot_keys, CLAIM_KEYS, "left_anti")
        hot_steps = steps.join(hot_keys, CLAIM_KEYS, "left_semi")
        hot_steps = with_running_aggregates(
            hot_steps, CLAIM_KEYS, ["stamp"], place=count_before()
        )
        while self._longest > block_size ** (len(levels) + 1):
            blocks = _collect_runs(
                hot_steps.withColumn("place", F.expr(f"place DIV {block_size}")),
                "place",
            )
            hot_steps = materialize(
                blocks.withColumn("step", condensed_run(self._rule))
            )
            levels.append(hot_steps)
        regular_steps = regular_steps.selectExpr(
            *CLAIM_KEYS, "step", "false AS condensed"
        )
        return (
            regular_steps.unionByName(
                hot_steps.selectExpr(*CLAIM_KEYS, "step", "true AS condensed")
            ),
            levels,
        )

    def _walkers(self, stored: DataFrame) -> DataFrame:
        """Return a representative state (`held`) and count (`rows`) per group of equivalent stored rows.

        A key's rows are equivalent if the same version is the first to overwrite them, or if none does.
        """
        return (
            stored.select(*CLAIM_KEYS, self.held_row().alias("held"))
            .join(self.summary, CLAIM_KEYS)
            .withColumn("entry", entry(self._rule))
            .groupBy(*CLAIM_KEYS, "entry")
            .agg(F.expr("min(held) AS held"), F.expr("count(*) AS rows"))
        )

    def _walk(self, states: DataFrame, passthrough_sql: str) -> DataFrame:
        """Return one row per step of `run` that changes the state, from `held` to `result`."""
        transitions_sql = """inline(transform(run, (step, n) -> struct(
            step[0].report_id AS step_id, trail[n] AS held, trail[n + 1] AS result)))"""
        return (
            states.withColumn("trail", trail(self._rule))
            .selectExpr(
                *CLAIM_KEYS, "condensed", "rows", "run", "trail", passthrough_sql
            )
            .selectExpr("* EXCEPT (run, trail)", transitions_sql)
            .filter("held.report_id IS DISTINCT FROM result.report_id")
        )


class SequentialReplay(Replay):
    """Replay that applies histories block by block, because runs under an arbitrary guard cannot be condensed.

    Only row states are carried between blocks, and states that have become equal are processed once.
    Memory use is bounded by the block size, and run time is linear in the longest history.
    """

    def _summarize(self, version_structs: DataFrame) -> DataFrame:
        self._block = _BLOCKS_PER_PASS * REPLAY_BLOCK_SIZE.of(self._spark)
        indexed = with_running_aggregates(
            version_structs,
            CLAIM_KEYS,
            ["stamp"],
            place=count_before(),
            later=sum_after(F.lit(1)),
        )
        runs = indexed.groupBy(
            *CLAIM_KEYS, F.expr(f"place DIV {self._block} AS block")
        ).agg(
            F.expr(f"sort_array(collect_list({SINGLE_TRANSITION_SQL})) AS run"),
            F.expr("min(later) = 0 AS finished"),
        )
        self._runs = spill(runs, "block")
        return self._runs.filter("block = 0").select(*CLAIM_KEYS)

    def writes(self, stored: DataFrame) -> DataFrame:
        initial_states = stored.select(
            *CLAIM_KEYS, self.held_row().alias("start")
        ).join(self.summary, CLAIM_KEYS, "left_semi")
        initial_states = initial_states.groupBy(*CLAIM_KEYS, "start").count()
        states = self._runs.filter("block = 0").join(initial_states, CLAIM_KEYS, "left")
        states = spill(
            states.selectExpr(
                *CLAIM_KEYS, "start", "start AS held", "nvl(count, 1) AS rows"
            )
        )
        checkpoint_dir = new_shared_path(self._spark, "replay")

        def checkpoint(df: DataFrame, name: str, block_idx: int) -> DataFrame:
            df.write.parquet(path := f"{checkpoint_dir}/{name}/block={block_idx}")
            return self._spark.read.schema(df.schema).parquet(path)

        for block_idx in range(max(1, -(-self._longest // self._block))):
            block_results = checkpoint(
                self._walk(states, block_idx), "walks", block_idx
            )
            next_states = join_group_aggregates(
                states, block_results.drop("rows"), [*CLAIM_KEYS, "held"]
            )
            next_states = next_states.selectExpr(
                *CLAIM_KEYS, "start", "result AS held", "rows", "finished"
            )
            next_states = checkpoint(next_states, "moves", block_idx)
            states = next_states.filter("NOT finished").drop("finished")

        block_results = self._spark.read.schema(block_results.schema).parquet(
            f"{checkpoint_dir}/walks"
        )
        self._ends = (
            self._spark.read.schema(next_states.schema)
            .parquet(f"{checkpoint_dir}/moves")
            .filter("finished")
        )
        written_versions = block_results.selectExpr(
            "feed", "held", "rows", "posexplode(written) AS (turn, version)"
        )
        new_rows = self._ends.filter("start IS NULL").selectExpr(
            "feed", "held AS version", "true AS new_row"
        )
        return (
            union_all([written_versions, new_rows])
            .groupBy("feed", "version.report_id", "version.row_idx")
            .agg(
                F.expr("sum(rows) AS rows_written"),
                F.expr("any(held IS NULL AND turn = 0) AS inserted"),
                F.expr("any(new_row IS TRUE) AS new_row"),
            )
        )

    def judge(self, rows: DataFrame, feed: Feed) -> DataFrame:
        view_exprs = build_view_exprs(feed)
        final_states = filter_by_feed(self._ends, feed).selectExpr(
            "key AS _key", "start AS _start", "held AS _outcome"
        )
        join_condition = F.expr(f"{view_exprs['key']} = _key") & (
            self.held_row(view_exprs) == F.col("_start")
        )
        outcomes = rows.join(final_states, join_condition, "left").withColumn(
            "_reported", F.isnotnull("_key")
        )
        return outcomes.drop("_key", "_start")

    def _walk(self, states: DataFrame, block_idx: int) -> DataFrame:
        """Apply one block to each distinct `held` state, returning the `written` versions and the `result`."""
        distinct_states = states.groupBy(*CLAIM_KEYS, "held").agg(
            F.sum("rows").alias("rows")
        )
        runs = broadcast_if_small(
            self._runs.filter(F.col("block") == block_idx), self._size
        )
        written_sql = "filter(trail, (row, n) -> n > 0 AND NOT row.report_id <=> get(trail, n - 1).report_id)"
        replayed = distinct_states.join(runs, CLAIM_KEYS).withColumn(
            "trail", trail(self._rule)
        )
        return replayed.selectExpr(
            *CLAIM_KEYS,
            "held",
            "rows",
            "finished",
            f"{written_sql} AS written",
            "element_at(trail, -1) AS result",
        )


def _collect_runs(steps: DataFrame, group_col: str) -> DataFrame:
    """Collect steps into a sorted `run` per key and `group_col`. Callers must limit each group to one block."""
    return steps.groupBy(*CLAIM_KEYS, group_col).agg(
        F.expr("sort_array(collect_list(step)) AS run")
    )


def _compute_history_stats(versions: DataFrame) -> tuple[int, int, int]:
    """Return the maximum history length, the size in bytes of all versions as transitions, and the key count."""
    size_sql = (
        "octet_length(array_join(key, '')) + 2 * octet_length(nvl(mail_sender, ''))"
    )
    key_stats = versions.groupBy(*CLAIM_KEYS).agg(
        F.expr("count(*) AS length"),
        F.expr(f"sum({size_sql} + {_BYTES_PER_TRANSITION}) AS size"),
    )
    return key_stats.selectExpr(
        "nvl(max(length), 0)", "nvl(sum(size), 0)", "count(*)"
    ).first()
