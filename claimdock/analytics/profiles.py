"""Profiling of accepted rows: distinct claims, amounts, frequent keys and near-duplicate reports.

The input `rows` are the claim view of accepted rows, as returned by `build_view_from_rows`.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.feeds import Feed
from claimdock.functions.sql import literals, case_on_column
from claimdock.functions.times import truncate_to_month
from claimdock.operators.claims import HAS_COMPLETE_KEY
from claimdock.operators.similarity import find_similar_sets
from claimdock.runtime import materialize
from claimdock.tables import MONEY, Table

#: HyperLogLog sketches of claim numbers. Any subset of rows can be merged to estimate a distinct count.
CLAIM_SKETCHES = Table.of(
    "claim_sketches",
    feed="string",
    sender="string",
    arrival_month="date",
    row_count="bigint",
    sketch="binary",
)

#: 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
#: A KLL sketch of this size has a normalized rank error of at most about 0.07%.
_KLL_K = 4096


def build_claim_sketches(rows: DataFrame) -> DataFrame:
    """Build the `CLAIM_SKETCHES` rows, one per feed, sender and arrival month."""
    return (
        rows.filter("key[0] IS NOT NULL")
        .withColumns(
            {
                "sender": F.lower("mail_sender"),
                "arrival_month": truncate_to_month("arrived_at"),
            }
        )
        .groupBy("feed", "sender", "arrival_month")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"hll_sketch_agg(key[0], {_HLL_LG_CONFIG_K}) sketch"),
        )
    )


def estimate_distinct_claims(sketches: DataFrame) -> DataFrame:
    """Estimate each feed's distinct claims by sender and month, by sender, and overall."""
    group_keys = ["feed", "sender", "arrival_month"]
    return sketches.groupingSets(
        [group_keys, group_keys[:2], group_keys[:1]], *group_keys
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("claims"),
    )


def estimate_amount_percentiles(
    rows: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles by feed and month.

    The sketch stores integer cents, so every estimate is an amount that occurs in the data.
    """
    monthly_sketches = (
        rows.filter("amount IS NOT NULL")
        .groupBy("feed", truncate_to_month("arrived_at").alias("arrival_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"kll_sketch_agg_bigint(bigint(amount * 100), {_KLL_K}) AS cents"),
            F.max("amount").alias("max_amount"),
        )
    )
    percentile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(cents, {p / 100}d) * 0.01 AS {MONEY}) AS p{p}"
        for p in percentiles
    )
    return monthly_sketches.selectExpr(
        "feed", "arrival_month", "row_count", *percentile_exprs, "max_amount"
    )


def find_frequent_key_values(
    rows: DataFrame, feeds: Sequence[Feed], min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Find each key column's values that occur in at least `min_share` of a feed's rows. Counts are exact."""
    key_values = rows.selectExpr("feed", "posexplode_outer(key) AS (part, key_value)")
    value_counts = materialize(
        key_values.groupBy(*key_values.columns).agg(F.count("*").alias("occurrences"))
    )
    feed_counts = (
        value_counts.filter("part = 0")
        .groupBy("feed")
        .agg(F.sum("occurrences").alias("feed_rows"))
    )
    column_name_expr = case_on_column(
        "feed", {feed.name: f"array({literals(feed.keys)})[part]" for feed in feeds}
    )
    # `feed_counts` has one row per declared feed, so it is safe to broadcast.
    return (
        value_counts.filter("key_value IS NOT NULL")
        .join(F.broadcast(feed_counts), "feed")
        .filter(
            f"occurrences * {min_share.denominator} >= feed_rows * {min_share.numerator}"
        )
        .selectExpr(
            "feed",
            f"{column_name_expr} AS column_name",
            "key_value",
            "occurrences",
            "feed_rows",
        )
    )


def find_near_duplicate_reports(
    rows: DataFrame, threshold: Fraction = Fraction(4, 5), min_keys: int = 5
) -> DataFrame:
    """Find all report pairs within a feed whose sets of complete keys meet the similarity `threshold`."""
    members = rows.filter(HAS_COMPLETE_KEY).selectExpr(
        "struct(report_id, feed) AS set_id", "struct(key, feed) AS member"
    )
    return find_similar_sets(members, threshold, min_keys).selectExpr(
        "set_a.report_id AS report_a",
        "set_b.report_id AS report_b",
        "set_a.feed",
        "shared AS shared_keys",
        "similarity",
    )
