"""Detect reports with exactly the same claim keys as an earlier report (resends and corrections)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.feeds import Feed
from claimdock.functions.sql import case_on_column
from claimdock.operators.accounting import REPORT_KEYS, get_report_feeds
from claimdock.operators.claims import ARRIVAL_ORDER, HAS_COMPLETE_KEY, latest_per_key
from claimdock.operators.similarity import SET_FINGERPRINT, set_fingerprint
from claimdock.operators.skew import count_before, first_before, with_running_aggregates
from claimdock.runtime import materialize


def find_duplicate_reports(
    reports: DataFrame,
    staged: DataFrame,
    feeds: Sequence[Feed],
    ignore_columns: Sequence[str] = ("serial_no",),
) -> DataFrame:
    """Compare each report with the first report in its feed that has the same set of complete keys.

    `copy_no` is the report's 0-based arrival position within its group. `changed_keys` counts the keys whose
    latest row differs from the first report's in a column not in `ignore_columns`. A report with no complete
    key forms its own group. Key sets and rows are compared by hash, and each report is compared with only
    one other, so large groups add no extra cost.
    """

    def row_hash_expr(feed: Feed) -> str:
        string_casts = ", ".join(
            f"string(`{name}`)" for name in feed.types if name not in ignore_columns
        )
        return f"unhex(sha2(to_json(array({string_casts})), 256))"

    hashed = staged.withColumn(
        "content",
        F.expr(case_on_column("feed", {f.name: row_hash_expr(f) for f in feeds})),
    )
    latest_rows = materialize(
        latest_per_key(hashed, feeds, "content").filter(HAS_COMPLETE_KEY)
    )
    key_sets = latest_rows.groupBy("feed", *ARRIVAL_ORDER).agg(*set_fingerprint("key"))
    group_keys = ["feed", *SET_FINGERPRINT]
    ranked = with_running_aggregates(
        key_sets,
        group_keys,
        ARRIVAL_ORDER,
        copy_no=count_before(),
        first=first_before(ARRIVAL_ORDER),
    )
    ranked = materialize(
        ranked.selectExpr(*REPORT_KEYS, "size", "copy_no", "first.report_id AS first")
    )

    originals = latest_rows.selectExpr(
        "report_id AS first", "feed", "key", "content AS original"
    )
    compared = latest_rows.join(ranked.filter("copy_no > 0"), REPORT_KEYS).join(
        originals, ["first", "feed", "key"]
    )
    change_counts = compared.groupBy(*REPORT_KEYS).agg(
        F.expr("count_if(content != original) AS changed")
    )
    return (
        get_report_feeds(reports, feeds)
        .join(ranked, REPORT_KEYS, "left")
        .join(change_counts, REPORT_KEYS, "left")
        .selectExpr(
            *REPORT_KEYS,
            "nvl(size, 0) AS key_count",
            "nvl(first, report_id) AS first_report_id",
            "nvl(copy_no, 0) AS copy_no",
            "nvl(changed, 0) AS changed_keys",
        )
    )
