"""Exact Jaccard set similarity join that avoids an all-pairs comparison.

It uses the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008): with each set's members ordered by ascending frequency, two similar sets must share a member
in their prefixes. Very frequent members sort last and so generate no candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimdock.operators.skew import (
    join_group_aggregates,
    count_before,
    with_group_size,
    with_running_aggregates,
)
from claimdock.runtime import materialize

#: Set size and a 128-bit hash, used to detect identical sets.
SET_FINGERPRINT = ["size", "low_bits", "high_bits"]

_COPIES_PER_TILE = 256


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with at least `threshold` similarity, given rows of (set_id, member).

    Returns (set_a, set_b, shared, similarity) with the lower ID first. Identical sets are deduplicated
    before comparison, so a large group of duplicates only adds the cost of its output rows.
    """
    members = materialize(members.select("set_id", "member").distinct())
    sets = materialize(_with_canonical_ids(members, min_size))
    canonical_sets = sets.filter("set_id = original")
    self_pairs = canonical_sets.filter("copies > 1").selectExpr(
        "set_id AS small", "set_id AS large", "size AS shared", "1d AS similarity"
    )
    canonical_members = members.join(canonical_sets.select("set_id", "size"), "set_id")
    return _expand_to_duplicate_sets(
        _find_similar_pairs(canonical_members, threshold).unionByName(self_pairs), sets
    )


def set_fingerprint(member_col: str) -> list[Column]:
    """Return the aggregates that compute the `SET_FINGERPRINT` of a group's distinct `member_col` values."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), member_col)) for seed in (1, 2))
    return [
        column.alias(name)
        for name, column in zip(SET_FINGERPRINT, (F.count("*"), *hashes))
    ]


def _with_canonical_ids(members: DataFrame, min_size: int) -> DataFrame:
    """Return each set's `size`, with the lowest ID (`original`) and count (`copies`) of its identical sets."""
    sets = (
        members.groupBy("set_id")
        .agg(*set_fingerprint("member"))
        .filter(F.col("size") >= min_size)
    )
    canonical_ids = sets.groupBy(*SET_FINGERPRINT).agg(
        F.expr("min(set_id) AS original"), F.expr("count(*) AS copies")
    )
    return join_group_aggregates(sets, canonical_ids, SET_FINGERPRINT).select(
        "set_id", "size", "original", "copies"
    )


def _find_similar_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    ranked = with_running_aggregates(
        with_group_size(members, ["member"], "holders"),
        ["set_id"],
        ["holders", "member"],
        rank=count_before(),
    )
    shared_members = materialize(ranked.filter("holders > 1"))

    def select_prefix(min_overlap: Fraction, side: str) -> DataFrame:
        """Select each set's prefix: the members with at least `min_overlap` of the set at or after them."""
        in_prefix = f"(size - rank) * {min_overlap.denominator} >= size * {min_overlap.numerator}"
        return shared_members.filter(in_prefix).selectExpr(
            "member", f"set_id AS {side}", f"size AS {side}_size"
        )

    def build_threshold_predicate(numerator: str, denominator: str) -> str:
        return f"{numerator} * {threshold.denominator} >= ({denominator}) * {threshold.numerator}"

    candidates = (
        select_prefix(2 * threshold / (1 + threshold), "small")
        .join(select_prefix(threshold, "large"), "member")
        .filter("(small_size, small) < (large_size, large)")
        .filter(build_threshold_predicate("small_size", "large_size"))
        .drop("member")
        .distinct()
    )
    union_size_sql = "small_size + large_size - shared"
    return (
        candidates.join(shared_members.selectExpr("set_id AS small", "member"), "small")
        .join(
            shared_members.selectExpr("set_id AS large", "member"),
            ["large", "member"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(F.expr("count(*) AS shared"))
        .filter(build_threshold_predicate("shared", union_size_sql))
        .selectExpr(
            "small", "large", "shared", f"shared / ({union_size_sql}) AS similarity"
        )
    )


def _expand_to_duplicate_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of canonical sets to pairs of their duplicates, salting by `tile` to spread the work."""
    tile_count_sql = f"ceil(copies / {_COPIES_PER_TILE})"
    large_tiles = sets.filter("set_id = original").selectExpr(
        "original AS large", f"explode(sequence(0, {tile_count_sql} - 1)) AS tile"
    )
    large_duplicates = sets.selectExpr(
        "original AS large",
        f"pmod(xxhash64(set_id), {tile_count_sql}) AS tile",
        "set_id AS b",
    )
    return (
        pairs.join(large_tiles, "large")
        .join(sets.selectExpr("original AS small", "set_id AS a"), "small")
        .join(large_duplicates, ["large", "tile"])
        .filter("small != large OR a < b")
        .selectExpr(
            "least(a, b) AS set_a", "greatest(a, b) AS set_b", "shared", "similarity"
        )
    )
