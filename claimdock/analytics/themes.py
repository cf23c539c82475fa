"""Classify the free-text reasons for goodwill payments by theme."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.functions.money import safe_divide, sum_or_zero
from claimdock.functions.sql import literal
from claimdock.functions.text import extract_terms
from claimdock.operators.skew import join_group_aggregates
from claimdock.runtime import materialize

#: Common reasons for goodwill payments in motor insurance, mapped to their keywords.
KNOWN_THEMES = {
    "late notification": ("报案", "时限", "逾期", "超时"),
    "missing documents": ("票据", "发票", "照片", "材料", "单证", "资料", "证明"),
    "customer retention": ("续保", "重点客户", "老客户", "大客户", "渠道"),
    "complaint": ("投诉", "不接受", "不满", "信访"),
    "repair price dispute": ("工时", "配件", "差价", "价格"),
    "water damage": ("进水", "涉水", "积水", "水淹", "暴雨"),
    "liability and third parties": ("责任", "对方", "无力赔偿", "逃逸"),
    "litigation and mediation": ("诉讼", "诉前", "调解", "和解", "法院", "仲裁"),
}
NO_REASON = "no reason given"
OTHER_THEME = "other"


def summarize_reason_themes(
    payments: DataFrame,
    themes: Mapping[str, Sequence[str]] = KNOWN_THEMES,
    min_payments: int = 5,
) -> DataFrame:
    """Return the payment count, total paid and most frequent reason per theme. Each row is counted once.

    A reason is assigned to the known theme with the most keyword matches, with ties broken by the
    earliest match. Unmatched reasons are grouped by their most common shared term as 'other: <term>',
    so a new theme appears automatically once at least `min_payments` payments mention it.
    """
    reasons = materialize(
        payments.selectExpr(
            r"IF(discuss_reson RLIKE '(?U)\\S', discuss_reson, NULL) reason", "*"
        )
        .groupBy("reason")
        .agg(F.count("*").alias("payments"), F.sum("tr_amount").alias("paid"))
        .withColumns(
            {
                "theme": F.expr(_known_theme_expr(themes)),
                "digest": F.sha2("reason", 256),
            }
        )
    )
    shared_terms = _find_shared_terms(reasons.filter("theme IS NULL"), min_payments)
    theme = F.coalesce("theme", F.concat_ws(": ", F.lit(OTHER_THEME), "term")).alias(
        "theme"
    )
    return (
        reasons.join(shared_terms, "digest", "left")
        .groupBy(theme)
        .agg(
            F.sum("payments").alias("payments"),
            F.count("reason").alias("distinct_reasons"),
            F.expr("min_by(reason, struct(-payments, reason)) AS typical_reason"),
            sum_or_zero("paid").alias("paid"),
        )
        .withColumn("all_paid", reasons.select(F.sum("paid")).scalar())
        .withColumn("paid_share", safe_divide("paid", "all_paid"))
        .drop("all_paid")
    )


def _known_theme_expr(themes: Mapping[str, Sequence[str]]) -> str:
    def score_expr(theme: str, keywords: Sequence[str]) -> str:
        pattern = literal("|".join(map(re.escape, keywords)))
        return f"""IF(reason RLIKE {pattern}, named_struct(
            'mentions', regexp_count(reason, {pattern}),
            'earliness', -regexp_instr(reason, {pattern}),
            'theme', {literal(theme)}), NULL)"""

    scores = ", ".join(
        score_expr(theme, keywords) for theme, keywords in themes.items()
    )
    best_theme = f"array_max(array({scores})).theme" if themes else "NULL"
    return f"IF(reason IS NULL, {literal(NO_REASON)}, {best_theme})"


def _find_shared_terms(reasons: DataFrame, min_payments: int) -> DataFrame:
    """Map each reason's `digest` to its most common `term` mentioned by at least `min_payments` payments."""
    reason_terms = reasons.selectExpr(
        "digest", "payments", f"explode({extract_terms('reason')}) AS term"
    )
    term_counts = reason_terms.groupBy("term").agg(F.sum("payments").alias("mentions"))
    return (
        join_group_aggregates(
            reason_terms,
            term_counts.filter(F.col("mentions") >= min_payments),
            ["term"],
        )
        .groupBy("digest")
        .agg(F.expr("min_by(term, struct(-mentions, term)) AS term"))
    )
