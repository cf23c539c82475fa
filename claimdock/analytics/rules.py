"""Analyze the impact of an update rule change on the claim tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.feeds import Feed, UpdateRule
from claimdock.functions.sql import literal
from claimdock.operators.claims import (
    HAS_COMPLETE_KEY,
    latest_per_key,
    filter_by_feed,
    filter_by_position,
    build_view_exprs,
)
from claimdock.operators.upsert import Upsert
from claimdock.runtime import run_concurrently, force_shuffle_join, spill, union_all
from claimdock.tables import MONEY_TOTAL

_DIFF_OUTPUT_COLUMNS = ("report_id", "mail_sender", "mail_time", "amount")


def compare_rules(
    staged: DataFrame, target_tables: Mapping[Feed, DataFrame], **rules: UpdateRule
) -> DataFrame:
    """Return the rows whose final state differs when `staged` is upserted under two named `rules`.

    Each existing row (including each duplicate) and each new complete key is compared on its fields, sender
    and mail time. The output has `feed`, `key`, the `report_id`, `mail_sender`, `mail_time` and `amount`
    prefixed with each rule's name, the `differing_columns` count, and `amount_change` (second minus first).
    """
    spark, staged = staged.sparkSession, spill(staged)
    latest_rows = spill(latest_per_key(staged, list(target_tables)))
    upsert_jobs = [
        partial(Upsert, staged, target_tables, rule, latest_rows)
        for rule in rules.values()
    ]
    upserts = dict(zip(rules, run_concurrently(spark, upsert_jobs)))
    new_rows = run_concurrently(spark, [upsert.new_rows for upsert in upserts.values()])
    state_jobs = [
        partial(
            _compute_final_states, feed, filter_by_feed(staged, feed), upserts, new_rows
        )
        for feed in target_tables
    ]
    return union_all(
        _diff_states(states, feed, *rules)
        for feed, states in zip(target_tables, run_concurrently(spark, state_jobs))
    )


def _compute_final_states(
    feed: Feed,
    staged: DataFrame,
    upserts: Mapping[str, Upsert],
    new_rows: Sequence[DataFrame],
) -> DataFrame:
    """Compute final row states under each rule, fetching values only for rows whose last writers differ."""
    first_col, second_col = writer_cols = [
        f"_{rule_name}_writer" for rule_name in upserts
    ]
    existing = next(iter(upserts.values())).candidates[feed]
    inserts = []
    for writer_col, upsert, inserted in zip(writer_cols, upserts.values(), new_rows):
        existing = upsert.with_last_writer(feed, existing, writer_col)
        inserted = filter_by_feed(inserted, feed).filter(HAS_COMPLETE_KEY)
        inserts.append(
            inserted.selectExpr("key", f"struct(report_id, row_idx) AS {writer_col}")
        )
    existing_states = existing.selectExpr(
        f"{_state_expr(feed, 'bigint(NULL)')} AS kept", *writer_cols
    )
    writer_pairs = union_all(
        [
            existing_states,
            inserts[0].join(force_shuffle_join(inserts[1]), "key").drop("key"),
        ]
    )
    diff_rows = spill(writer_pairs.filter(f"{first_col} IS DISTINCT FROM {second_col}"))
    source_rows = filter_by_position(
        staged,
        diff_rows.selectExpr(
            f"inline(array_compact(array({first_col}, {second_col})))"
        ),
    )
    states = spill(
        source_rows.selectExpr(
            "struct(report_id, row_idx) AS writer", f"{_state_expr(feed)} AS state"
        )
    )
    for rule_name, writer_col in zip(upserts, writer_cols):
        rule_states = force_shuffle_join(states.toDF(writer_col, rule_name))
        diff_rows = diff_rows.join(rule_states, writer_col, "left").withColumn(
            rule_name, F.coalesce(rule_name, "kept")
        )
    return diff_rows


def _diff_states(
    states: DataFrame, feed: Feed, first_rule: str, second_rule: str
) -> DataFrame:
    equality_checks = ", ".join(
        f"{first_rule}.fields.`{name}` <=> {second_rule}.fields.`{name}`"
        for name in feed.types
    )
    same_mail = " AND ".join(
        f"{first_rule}_{name} <=> {second_rule}_{name}"
        for name in ("mail_sender", "mail_time")
    )
    return states.selectExpr(
        f"{literal(feed.name)} AS feed",
        f"{first_rule}.key",
        *(
            f"{rule}.{name} AS {rule}_{name}"
            for rule in (first_rule, second_rule)
            for name in _DIFF_OUTPUT_COLUMNS
        ),
        f"size(array_remove(array({equality_checks}), true)) AS differing_columns",
        f"CAST(nvl({second_rule}.amount, 0) - nvl({first_rule}.amount, 0) AS {MONEY_TOTAL}) AS amount_change",
    ).filter(f"differing_columns > 0 OR NOT ({same_mail})")


def _state_expr(feed: Feed, report_id_expr: str = "report_id") -> str:
    view_exprs = build_view_exprs(feed)
    fields = ", ".join(f"`{name}`" for name in feed.types)
    return f"""struct({report_id_expr} AS report_id, mail_sender, mail_time, {view_exprs["amount"]} AS amount,
                      {view_exprs["key"]} AS key, struct({fields}) AS fields)"""
